"""Language-model scoring with a Katz backoff model learnt from the corpus.

Tokens are words with A-Z lower-cased, one start before and one end after each text.  An n-gram that the model has seen has
its Good-Turing discounted share of what follows its first words.  Any other word is scored with one word of context less,
times the backoff weight of the longer context, which hands out exactly what the discounts have left over.

The corpus is cut into chunks of whole texts.  Every chunk sends its distinct n-grams to hash partitions, which add up the
counts and answer in the same order.  In the same way chunks find the sums behind the backoff weights, for those contexts
that more than one of them has.  After that each chunk has all that its own texts need, so there is no table of the whole
model that anything must hold, and a frequent n-gram is one row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.arrays import in_slices, starts_of, text_sizes
from bazaar.llm.hashing import word_hashes
from bazaar.llm.tables import stored

#: Stands for the end of a text.  Words have their highest bit set.
END = np.int64(-1)
#: Words in the longest n-grams.
ORDER = 3
#: Added to each count of a word, also to that of the one place for all unseen words.
EXTRA = 0.1
#: Counts up to here are discounted.
RARE = 5
#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK = 1 << 23
#: The lowest bits of an n-gram's key tell its length less one; STARTS marks contexts of nothing but starts.
KIND, STARTS = np.uint64(7), 7
#: Bytes of a key that are sent.  The partition stands for its highest bits.
SENT = 6
#: Hash partitions are asked in so many turns, so that only a part of all keys is on disk at a time.
TURNS = 2
#: Sums of probabilities are rounded to so many parts, which take half the space.
PRECISION = 2.0 ** 40

_CHUNKS = "chunk bigint, doc_ids array<bigint>, learnt array<boolean>, sizes array<int>, words binary, places binary"
_ASKED = "bucket int, chunk bigint, keys binary, numbers array<binary>"
_ANSWERS = "bucket int, chunk bigint, numbers array<binary>, totals array<bigint>"


def tokens(text: str | None) -> np.ndarray:
    return np.append((word_hashes(text) | np.uint64(1 << 63)).view(np.int64), END)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and the number of the value at each place."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][:len(values)]
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return ordered[new], numbers


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts as places in a list of the chunk's distinct words, frequent ones first."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows in in_slices(batch, text_sizes(batch), CHUNK):
                found = [tokens(text) for text in rows["text"].to_pylist()]
                words, places = _distinct(np.concatenate(found))
                order = np.argsort(-np.bincount(places), kind="stable")
                rank = np.empty(len(order), np.int32)
                rank[order] = np.arange(len(order), dtype=np.int32)
                yield pa.RecordBatch.from_pylist([{
                    "chunk": chunk, "doc_ids": rows["doc_id"].to_pylist(), "learnt": rows["learnt"].to_pylist(),
                    "sizes": [len(part) for part in found], "words": words[order].tobytes(),
                    "places": packed(rank[places])}], schema=pa.schema([
                        ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learnt", pa.list_(pa.bool_())),
                        ("sizes", pa.list_(pa.int32())), ("words", pa.binary()), ("places", pa.binary())]))
                chunk += 1

    return docs.mapInArrow(pack, _CHUNKS)


def _mixed(context: np.ndarray, word: np.ndarray, kind: int) -> np.ndarray:
    """Keys of the n-grams of ``kind + 1`` words that end with ``word`` after ``context``."""
    key = (context * np.uint64(0x9E3779B97F4A7C15)) ^ word
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    key ^= key >> np.uint64(29)
    return (key & ~KIND) | np.uint64(kind)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values from 0 on: a place where each one stands, and the number at every place."""
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 64:
        _, places, numbers = np.unique(values, return_index=True, return_inverse=True)
        return places, numbers
    # Sorting value and place in one integer is several times faster.
    ordered = np.sort(values << np.uint64(bits) | np.arange(len(values), dtype=np.uint64))
    places = (ordered & np.uint64((1 << bits) - 1)).astype(np.int64)
    ordered >>= np.uint64(bits)
    new = np.r_[True, ordered[1:] != ordered[:-1]][:len(values)]
    numbers = np.empty(len(values), np.int64)
    numbers[places] = np.cumsum(new) - 1
    return places[new], numbers


class Chunk:
    """The n-grams of a chunk's texts.

    ``keys`` has each distinct one.  For each token, ``grams[k]`` is the place there of the n-gram of ``k + 1`` words that
    ends with it, and ``contexts[k]`` that of the ``k`` words before it.
    ``counts`` are those in texts to learn from; ``asked`` is 1 for n-grams in other texts, which alone need backoff weights.
    """

    def __init__(self, row: dict, order: int):
        self.doc_ids = row["doc_ids"]
        sizes = np.array(row["sizes"], np.int64)
        self.firsts = starts_of(sizes)
        learnt = np.array(row["learnt"], bool)
        self.learnt = np.repeat(learnt, sizes)
        words, found = np.frombuffer(row["words"], np.uint64), unpacked(row["places"], np.int32).astype(np.int64)
        # Contexts of nothing but starts come first, then words, pairs and so on.
        starts = _mixed(np.arange(order, dtype=np.uint64), np.uint64(0), STARTS)
        keys, self.grams, self.contexts = [starts, _mixed(np.uint64(0), words, 0)], [found + order], [None]
        for k in range(1, order):
            context = np.r_[0, self.grams[-1][:-1]]
            context[self.firsts] = k
            known = np.concatenate(keys)
            places, numbers = _numbered(context.astype(np.uint64) * np.uint64(len(words)) + found.astype(np.uint64))
            keys.append(_mixed(known[context[places]], words[found[places]], k))
            self.contexts.append(context)
            self.grams.append(numbers + len(known))
        self.keys = np.concatenate(keys)
        self.texts_learnt = int(learnt.sum())
        self.asked = np.zeros(len(self.keys), np.int64)
        self.asked[:order] = not learnt.all()
        for gram in self.grams:
            self.asked[gram[~self.learnt]] = 1

    @cached_property
    def counts(self) -> np.ndarray:
        counts = np.bincount(np.concatenate([gram[self.learnt] for gram in self.grams]), minlength=len(self.keys))
        counts[:len(self.grams)] = self.texts_learnt
        return counts

    def backoff_parts(self, times: np.ndarray, plain: np.ndarray, discount: np.ndarray) -> np.ndarray:
        """Of each n-gram as a context, summed over the words that follow it here: their probabilities, and those with one
        word of context less.

        ``times`` are the counts of ``keys`` in the corpus and ``plain`` the probabilities of the tokens by themselves.  A
        word that follows n times adds an n-th of its probability each time.
        """
        parts = np.zeros((2, len(self.keys)))
        shorter = plain[self.learnt]
        for k in range(1, len(self.grams)):
            context, n = self.contexts[k][self.learnt], times[self.grams[k][self.learnt]]
            seen = seen_share(n, times[context], discount[k])
            parts[0] += np.bincount(context, seen / n, len(self.keys))
            parts[1] += np.bincount(context, shorter / n, len(self.keys))
            shorter = seen
        return np.round(parts * PRECISION) / PRECISION

    def probabilities(self, times: np.ndarray, plain: np.ndarray, discount: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        """Of every token, after the words before it: from single words up to the longest n-grams."""
        result = plain
        for k in range(1, len(self.grams)):
            context, n = self.contexts[k], times[self.grams[k]]
            follows = times[context]
            result = np.where(follows == 0, result, np.where(
                n > 0, seen_share(n, follows, discount[k]), result * backoff[context]))
        return result


def seen_share(n: np.ndarray, follows: np.ndarray, discount: np.ndarray) -> np.ndarray:
    """The probability of words that have followed their context ``n`` of ``follows`` times.

    As with single words, there is room for an unseen one after every context, also where no count is discounted.
    """
    return discount[np.minimum(n, RARE + 1)] * n / (follows + EXTRA)


def backoff_weight(parts: np.ndarray) -> np.ndarray:
    """What is left over after a context, by what its followers leave over with one word of context less."""
    return (1 - parts[0]) / np.maximum(1 - parts[1], 1 / PRECISION)


def packed(numbers: np.ndarray) -> bytes:
    """Compressed, with bytes of the same significance together, since most numbers are small."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _dealt(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash partition of each key, and the places of the keys in order of it."""
    bucket = (keys >> np.uint64(64 - bits)).astype(np.uint16)
    return bucket, np.argsort(bucket, kind="stable")


def _ask(chunk: int, keys: np.ndarray, numbers: list[np.ndarray], bits: int, turn: int) -> pa.Table:
    """One row for each hash partition of this turn, with its part of the keys and of their numbers."""
    mine = np.flatnonzero((keys >> np.uint64(64 - bits)).astype(np.uint16) % TURNS == turn)
    bucket, order = _dealt(keys[mine], bits)
    edges, order = np.r_[0, np.cumsum(np.bincount(bucket, minlength=1 << bits))], mine[order]
    # Two bytes at a time are copied faster than single ones.
    sent = keys[order].astype("<u8").view(np.uint16).reshape(-1, 4)[:, :SENT // 2]
    numbers = [part[order] for part in numbers]
    used = np.flatnonzero(np.diff(edges))
    parts = [slice(edges[b], edges[b + 1]) for b in used]
    return pa.table([pa.array(used, pa.int32()), pa.array([chunk] * len(used), pa.int64()),
                     pa.array([sent[part].tobytes() for part in parts], pa.binary()),
                     pa.array([[packed(x[part]) for x in numbers] for part in parts], pa.list_(pa.binary()))],
                    names=["bucket", "chunk", "keys", "numbers"])


def _asked(rows: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys of a hash partition, the place of each one that was sent, where each chunk's part ends, and the
    numbers added up by key."""
    parts = [np.frombuffer(x, np.uint8).reshape(-1, SENT) for x in rows["keys"].to_pylist()]
    keys = np.zeros((sum(map(len, parts)), 8), np.uint8)
    keys[:, :SENT] = np.concatenate(parts)
    keys, at = _distinct(keys.view("<u8").ravel())
    sent = zip(*rows["numbers"].to_pylist())
    sums = [np.bincount(at, np.concatenate([unpacked(x, dtype) for x in column])).astype(dtype) for column in sent]
    return keys, at, np.cumsum([len(part) for part in parts])[:-1], sums


def _answer(rows: pa.Table, numbers: list[np.ndarray], ends: np.ndarray, totals: list | None = None) -> pa.Table:
    parts = zip(*(np.split(column, ends) for column in numbers))
    return pa.table([rows["bucket"], rows["chunk"],
                     pa.array([[packed(x) for x in part] for part in parts], pa.list_(pa.binary())),
                     pa.array([totals] + [None] * (len(rows) - 1), pa.list_(pa.int64()))],
                    names=["bucket", "chunk", "numbers", "totals"])


def _count(rows: pa.Table) -> pa.Table:
    """Answer with twice the count of each n-gram, plus one if several chunks have it and one of them asks for its weight.

    The first row also has totals: of all words, then of each length of n-grams how many occur once, twice and so on.
    """
    keys, at, ends, (counts, asked) = _asked(rows, np.int64)
    kind = (keys & KIND).astype(np.int64)
    totals = np.bincount((RARE + 3) * kind + np.minimum(counts, RARE + 2), minlength=8 * (RARE + 3))
    return _answer(rows, [(2 * counts + ((np.bincount(at) > 1) & (asked > 0)))[at]], ends,
                   [int(counts[kind == 0].sum()), *totals.tolist()])


def _weigh(rows: pa.Table) -> pa.Table:
    """Answer with the backoff weights of those contexts for which a chunk needs them: its last number is then 1."""
    _, at, ends, parts = _asked(rows, np.float64)
    needed = np.concatenate([unpacked(x[-1], np.float64) for x in rows["numbers"].to_pylist()]) > 0
    return _answer(rows, [backoff_weight(np.array(parts[:2]))[at[needed]]], np.r_[0, np.cumsum(needed)][ends])


def _answers(rows: pa.Table, keys: np.ndarray, bits: int, dtype: type) -> np.ndarray:
    """What all hash partitions have answered about a chunk's ``keys``, in the order of the keys."""
    found = sorted((row["bucket"], row["numbers"][0]) for row in rows.to_pylist())
    result = np.zeros(len(keys), dtype)
    result[_dealt(keys, bits)[1]] = np.concatenate([np.zeros(0, dtype), *(unpacked(x, dtype) for _, x in found)])
    return result


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's discount of each count from 0 to RARE, then 1; from how many n-grams occur once, twice and so on.

    Where a small corpus gives no usable Good-Turing estimate, half an occurrence is taken off each n-gram instead.
    """
    n = np.array([counts_of_counts.get(r, 0) for r in range(RARE + 2)], float)
    r = np.arange(1, RARE + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        good_turing = (r + 1) * n[2:] / (n[1:-1] * r)
        common = (RARE + 1) * n[-1] / n[1]
        discount = (good_turing - common) / (1 - common)
    usable = np.isfinite(discount) & (discount > 0) & (discount < 1)
    return np.concatenate([[1.0], np.where(usable, discount, 1 - 0.5 / r), [1.0]])


def score_texts(docs: DataFrame, learnt: Column, order: int = ORDER) -> DataFrame:
    """Per row ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows for which ``learnt`` is true, and knows n-grams of up to ``order`` words, seven at most.
    ``n_known`` counts the tokens that it has seen, ``train_tokens`` all that it has learnt from.  Both scores are log10
    probabilities of the whole text: of its words one by one, and by the Katz model.

    A null text counts as empty, and so has only its end.  Repeated rows and rows without a doc_id are scored and learnt from
    one by one.  If there is nothing to learn from, all words are equally unlikely.
    """
    chunks = stored(_chunks(docs.select("doc_id", "text", F.coalesce(learnt, F.lit(False)).alias("learnt"))), "chunks",
                    free_shuffles=True)
    # About half as many n-grams in a partition as in a chunk.
    bits = min(max(chunks.count() * 2 - 1, 1).bit_length(), 16)

    def answered(ask: Callable[[int], DataFrame], answer: Callable[[pa.Table], pa.Table], name: str) -> DataFrame:
        return reduce(DataFrame.unionAll, [
            stored(ask(turn).groupBy("bucket").applyInArrow(answer, _ANSWERS), name, free_shuffles=True)
            for turn in range(TURNS)])

    def ask_counts(turn: int) -> DataFrame:
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    chunk = Chunk(row, order)
                    yield from _ask(row["chunk"], chunk.keys, [chunk.counts, chunk.asked], bits, turn).to_batches()

        return chunks.mapInArrow(ask, _ASKED)

    counts = answered(ask_counts, _count, "counts")
    totals = counts.where("totals is not null").select(F.posexplode("totals").alias("place", "n"))
    totals = {row["place"]: row["n"] for row in totals.groupBy("place").agg(F.sum("n").alias("n")).collect()}
    total = totals.get(0, 0)
    types = [[totals.get(1 + (RARE + 3) * k + r, 0) for r in range(RARE + 3)] for k in range(order)]
    distinct = sum(types[0][1:])
    discount = [discounts(dict(enumerate(n))) for n in types]

    def prepared(rows: pa.Table, answers: pa.Table) -> tuple:
        chunk = Chunk(rows.to_pylist()[0], order)
        answer = _answers(answers, chunk.keys, bits, np.int64)
        times = answer >> 1
        plain = (times[chunk.grams[0]] + EXTRA) / (total + EXTRA * (distinct + 1))
        is_context = np.zeros(len(times), bool)
        for context in chunk.contexts[1:]:
            is_context[context] = True
        shared = np.flatnonzero(is_context & (answer & 1 == 1) & (times > 0))
        return chunk, times, plain, chunk.backoff_parts(times, plain, discount), shared

    def ask_weights(turn: int) -> DataFrame:
        def ask(rows: pa.Table, answers: pa.Table) -> pa.Table:
            chunk, _, _, parts, shared = prepared(rows, answers)
            numbers = [*parts[:, shared], chunk.asked[shared].astype(float)]
            return _ask(rows["chunk"][0].as_py(), chunk.keys[shared], numbers, bits, turn)

        return with_answers(counts).applyInArrow(ask, _ASKED)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        weighed = answers["weights"]
        chunk, times, plain, parts, shared = prepared(rows, answers.filter(pc.invert(weighed)))
        backoff = backoff_weight(parts)
        needed = shared[chunk.asked[shared] > 0]
        backoff[needed] = _answers(answers.filter(weighed), chunk.keys[needed], bits, np.float64)
        katz = chunk.probabilities(times, plain, discount, backoff)
        known = (times[chunk.grams[0]] > 0).astype(np.int64)
        add = lambda values: pa.array(np.add.reduceat(values, chunk.firsts))
        return pa.table([pa.array(chunk.doc_ids, pa.int64()), add(np.ones(len(known), np.int64)), add(known),
                         pa.array([total] * len(chunk.firsts), pa.int64()), add(np.log10(plain)), add(np.log10(katz))],
                        names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def with_answers(answers: DataFrame):
        return chunks.groupBy("chunk").cogroup(answers.drop("totals").groupBy("chunk"))

    weights = answered(ask_weights, _weigh, "backoff-weights")
    answers = counts.withColumn("weights", F.lit(False)).unionAll(weights.withColumn("weights", F.lit(True)))
    return with_answers(answers).applyInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def held_out(doc_id: Column, folds: int = 10) -> Column:
    """Documents that the model does not learn from, a fixed tenth."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, ~held_out(F.col("doc_id"))).withColumn("held_out", held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
