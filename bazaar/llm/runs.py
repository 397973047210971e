"""Periodic runs: stretches of a text in which the same few words come again and again.

The words of many texts are compressed together with a Re-Pair grammar: pairs of neighbouring symbols that occur more than
once become nonterminals, round after round, the more frequent of two overlapping pairs first.  What is left of each text
is paired up until one symbol stands for the whole text.  A run lies across the middle of the smallest nonterminal that
holds it, so it is enough to look for runs across the middle of each nonterminal, once, however often it occurs.  They
are copied to all places where the nonterminal stands, and parts of longer runs are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.arrays import gather, in_slices, starts_of, text_sizes
from bazaar.llm.spans import split_words

#: A run repeats its period at least so often, and has at least so many words.
TIMES, SHORTEST = 4, 6
#: Text bytes that share a grammar, about; a longer text has one of its own.
BLOCK = 1 << 22
SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _counted_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair a number for its kind, and how often that kind occurs."""
    kind = np.unique((left << 32) | right, return_inverse=True)[1]
    return kind, np.bincount(kind)[kind]


def _best_of_overlapping(at: np.ndarray, kind: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Which of the pairs at the places ``at`` to replace: more frequent than the pairs that they overlap.

    In a row of equal overlapping pairs, as in a a a a, it is every other one.
    """
    weight = (times << 32) | kind
    touches = np.diff(at) == 1
    new = np.r_[True, ~touches | (weight[1:] != weight[:-1])]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(at)] - 1
    before, after = first - 1, np.minimum(last + 1, len(at) - 1)
    lower_before = (first == 0) | ~np.r_[False, touches][first] | (weight[before] < weight[first])
    lower_after = (last == len(at) - 1) | ~np.r_[touches, False][last] | (weight[after] < weight[last])
    group = np.cumsum(new) - 1
    return (lower_before & lower_after)[group] & ((np.arange(len(at)) - first[group]) % 2 == 0)


class Grammar:
    """Symbols that stand for the words of some texts, fewer after each round."""

    def __init__(self, words: np.ndarray, row: np.ndarray):
        self.symbols = words.astype(np.int64)
        self.starts = np.arange(len(words))
        self.row = row
        self.made = int(self.symbols.max(initial=-1)) + 1
        # Whether the pair from here on may occur elsewhere; a pair that occurs once never comes to occur twice.
        self.maybe = np.r_[row[1:] == row[:-1], False] if len(words) else np.zeros(0, bool)

    def rounds(self, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per round, for every nonterminal occurrence: its number, first word, middle and end."""
        while len(self.symbols):
            at = np.flatnonzero(self.maybe)
            kind, times = _counted_pairs(self.symbols[at], self.symbols[at + 1])
            self.maybe[at[times < 2]] = False
            at, kind, times = (x[times > 1] for x in (at, kind, times))
            if len(at):
                take = _best_of_overlapping(at, kind, times)
                at, kind = at[take], np.unique(kind[take], return_inverse=True)[1]
            else:
                # No pair is left twice: pair up the rest of each text.
                fresh = np.r_[True, self.row[1:] != self.row[:-1]]
                place = np.arange(len(self.row)) - np.maximum.accumulate(np.where(fresh, np.arange(len(self.row)), 0))
                at = np.flatnonzero((place[:-1] % 2 == 0) & ~fresh[1:])
                kind = np.arange(len(at))
                if not len(at):
                    return
            ends = np.r_[self.starts[1:], n_words]
            yield kind, self.starts[at], self.starts[at + 1], ends[at + 1]
            self._replace(at, kind, repeated=len(times) > 0)

    def _replace(self, at: np.ndarray, kind: np.ndarray, repeated: bool) -> None:
        self.symbols[at] = self.made + kind
        self.made += int(kind.max()) + 1
        keep = np.ones(len(self.symbols), bool)
        keep[at + 1] = False
        self.maybe[at] = repeated
        self.maybe[at[at > 0] - 1] = repeated
        self.symbols, self.starts, self.row, self.maybe = (
            x[keep] for x in (self.symbols, self.starts, self.row, self.maybe))
        if len(self.maybe):
            self.maybe &= np.r_[self.row[1:] == self.row[:-1], False]


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many items from the start on are equal."""
    size, done = 64, 0
    while done < len(a):
        other = np.flatnonzero(a[done:done + size] != b[done:done + size])
        if len(other):
            return done + int(other[0])
        done, size = done + size, size * 4
    return len(a)


def _periods(words: np.ndarray, pairs: np.ndarray, middle: np.ndarray, most: np.ndarray,
             side: int) -> tuple[np.ndarray, np.ndarray]:
    """Nonterminals and periods for which two periods to one side of the middle are equal, as far as a few words tell.

    ``side`` is 0 for the words after the middle and -1 for those before it.
    """
    node = np.repeat(np.arange(len(middle)), most)
    period = np.arange(len(node)) - np.repeat(starts_of(most), most) + 1
    first = middle[node] if side == 0 else middle[node] - 2
    step = period if side == 0 else -period
    hit = pairs[first] == pairs[first + step]
    node, period = node[hit], period[hit]
    for share in (1, 2, 4):
        inside = period - 1 if share == 1 else period // share
        first = middle[node] + inside if side == 0 else middle[node] - 1 - inside
        hit = words[first] == words[first + (period if side == 0 else -period)]
        node, period = node[hit], period[hit]
    return node, period


def crossing_runs(words: np.ndarray, pairs: np.ndarray, starts: np.ndarray, middles: np.ndarray,
                  ends: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Runs across the middle of each stretch of words: its number, first word, length and period."""
    found = []
    longest = (ends - starts) // TIMES
    for side, room in ((0, ends - middles), (-1, middles - starts)):
        # At least half of a run lies on one side.
        most = np.where((room >= SHORTEST // 2) & (ends - starts >= SHORTEST), np.minimum(longest, room // 2), 0)
        node, period = _periods(words, pairs, middles, most, side)
        for edge in np.split(np.arange(len(node)), np.flatnonzero(np.diff(node)) + 1) if len(node) else []:
            x, left = int(node[edge[0]]), period[edge]
            start, middle, end = int(starts[x]), int(middles[x]), int(ends[x])
            while len(left):
                q, left = int(left[0]), left[1:]
                anchor = middle if side == 0 else middle - q
                right = _same(words[anchor:end - q], words[anchor + q:end])
                back = _same(words[start:anchor][::-1], words[start + q:anchor + q][::-1])
                first, last = anchor - back, anchor + right + q
                if last - first >= max(SHORTEST, TIMES * q):
                    found.append((x, first, last - first, q))
                    # Multiples of the period give the same run where it is long enough.
                    reach = last - middle if side == 0 else middle - first
                    left = left[(left % q != 0) | (2 * left > reach)]
    return sorted(set(found))


def find_runs(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of all runs, by first word and period.

    ``words`` numbers the words of all texts, equal words alike; ``row`` is the text of each word.
    """
    n = len(words)
    pairs = np.r_[(words[:-1].astype(np.int64) << 32) | words[1:], -1] if n else np.zeros(0, np.int64)
    parts = [np.zeros((0, 3), np.int64)]
    for kind, starts, middles, ends in Grammar(words, row).rounds(n):
        once = np.unique(kind, return_index=True)[1]
        runs = crossing_runs(words, pairs, starts[once], middles[once], ends[once])
        if runs:
            rule, first, length, period = np.array(runs).T
            times = np.bincount(rule, minlength=len(once))
            each, base = times[kind], np.repeat(starts, times[kind])
            pick = lambda x: gather(x, starts_of(times)[kind], each)
            first = pick(first - starts[once][rule]) + base
            parts.append(np.stack([first, first + pick(length), pick(period)], axis=1))
    first, end, period = np.concatenate(parts).T
    # Merge parts into the whole run, which is among them: drop what a neighbouring word goes on with.
    new_text = np.r_[True, row[1:] != row[:-1], True][:n + 1]
    before, after = np.maximum(first - 1, 0), np.minimum(end, n - 1)
    whole = (new_text[first] | (words[before] != words[before + period])) & (
        new_text[end] | (words[after] != words[end - period]))
    first, end, period = first[whole], end[whole], period[whole]
    # Of the periods of one stretch the smallest counts.
    order = np.lexsort((period, end, first))
    first, end, period = first[order], end[order], period[order]
    least = np.r_[True, (first[1:] != first[:-1]) | (end[1:] != end[:-1])][:len(first)]
    first, end, period = first[least], end[least], period[least]
    order = np.lexsort((period, first))
    return first[order], end[order], period[order]


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for rows in in_slices(batch, text_sizes(batch), BLOCK):
            spans = split_words(rows["text"])
            words = np.unique(spans.hashes(None)[0], return_inverse=True)[1]
            first, end, period = find_runs(words, spans.row)
            counts = np.bincount(spans.row, minlength=len(rows))
            before = starts_of(counts)
            change = np.bincount(first + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
            keep = np.cumsum(change)[:len(words)] == 0
            owner = spans.row[first]
            changed = set(owner.tolist())
            collapsed = []
            for i, text in enumerate(rows["text"].cast(pa.binary())):
                parts = (text.as_py() or b"").split()
                collapsed.append(b" ".join(
                    compress(parts, keep[before[i]:before[i] + counts[i]].tolist()) if i in changed else parts))
            values = pa.StructArray.from_arrays(
                [pa.array(first - before[owner]), pa.array(end - first), pa.array(period)], fields=list(kind.value_type))
            edges = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(rows)))]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(counts), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values, type=kind),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``runs`` and ``collapsed``, the text with each run cut to its first period.

    Words are split at ASCII white space and compared exactly.  A run is a stretch of at least 6 words that repeats
    its smallest period at least four times and goes on as far as it can; ``runs`` has the start (from 0), length and
    period of each, in words, by start and period.  ``collapsed`` joins the words that are left by one space.

    Null and blank texts have no words.  Rows with null or repeated ids are handled one by one, and other columns are left
    out.  Memory is bounded by a few million bytes of text, or by the longest text if that is larger.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_runs_of_texts, SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = periodic_runs(docs).withColumn("best", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("-1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
