"""Byte-level BPE encoding and decoding, with texts cut at forced boundaries.

A merge can only ever produce a token of the vocabulary.  So where two neighbouring bytes never stand next to each
other inside any token, no merge crosses them and the text can be cut there.  The fragments are encoded independently
and their ids concatenated.  Fragments repeat a great deal, so each task keeps the ids of those that it met.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.arrays import gather, in_slices, list_column, starts_of, text_sizes

#: How the vocabulary's own pre-tokenizer splits a text; no merge crosses these splits either.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII texts, for which Python's own module is faster.
ASCII_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: White space with the text that follows it.  What WORDS does in such a stretch depends on nothing outside it.
STRETCHES = re.compile(r"\s*\S+|\s+")
#: Encoded stretches that a task keeps, and the length up to which it keeps them; when full, it starts over.
REMEMBERED, SHORT = 400_000, 60
#: Bytes of text to work on at once, and new stretches to encode at once, about a kilobyte of memory each.
CHUNK, LEARNT = 1 << 21, 1 << 15


def byte_symbols() -> dict[str, int]:
    """The vocabulary file's printable stand-in for each byte: itself if printable, else the next code from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, source: str):
        data = json.loads(source)
        symbols = byte_symbols()
        model = data["model"]
        ids = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        strings = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.size = max(strings) + 1
        self.lengths = np.array([len(strings.get(i, b"")) for i in range(self.size)])
        self.bytes = np.frombuffer(b"".join(strings.get(i, b"") for i in range(self.size)), np.uint8)
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)])
        # Byte pairs that stand together inside some token; any other pair is a forced boundary.
        self.joined = np.zeros((256, 256), bool)
        for token in ids:
            self.joined[list(token[:-1]), list(token[1:])] = True
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        sides = [[ids[bytes(symbols[c] for c in side)] for side in pair] for pair in pairs]
        keys = np.array([left * self.size + right for left, right in sides])
        made = np.array([ids[bytes(symbols[c] for c in left + right)] for left, right in pairs])
        order = np.argsort(keys)
        self.pairs, self.ranks, self.made = keys[order], order, made[order]
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._known: dict[str, bytes] = {}

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each word has.

        All fragments between boundaries are merged side by side.  In each step every fragment merges its pair of the
        lowest rank, wherever it occurs; fragments without a pair to merge are done and leave.
        """
        raw = np.frombuffer(b"".join(words), np.uint8)
        word_starts = starts_of(np.fromiter(map(len, words), np.int64, len(words)))
        first = np.r_[True, ~self.joined[raw[:-1], raw[1:]]]
        first[word_starts] = True
        done = np.full(len(raw), -1)
        ids, place = self.byte_ids[raw], np.arange(len(raw))
        while len(ids):
            key = np.r_[ids[:-1] * self.size + ids[1:], -1]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            found = (self.pairs[at] == key) & ~np.r_[first[1:], True]
            rank = np.where(found, self.ranks[at], self.size)
            starts = np.flatnonzero(first)
            sizes = np.diff(np.r_[starts, len(ids)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            ended = lowest == self.size
            done[place[ended]] = ids[ended]
            merge = (rank == lowest) & ~ended
            # In a run like "aaa" the pairs overlap: every other one counts, from the left.
            overlap = np.flatnonzero(merge[1:] & merge[:-1]) + 1
            for i in overlap.tolist():
                merge[i] &= not merge[i - 1]
            ids[merge] = self.made[at[merge]]
            stay = ~ended & ~np.r_[False, merge[:-1]]
            ids, place, first = ids[stay], place[stay], first[stay]
        kept = done >= 0
        return done[kept], np.add.reduceat(kept, word_starts, dtype=np.int64)

    def _learn(self, stretches: list[str]) -> None:
        """Encode stretches and remember their ids as 32-bit integers; a special token's string stands for it."""
        words, counts, special = [], [], {}
        for n, stretch in enumerate(stretches):
            if "<" in stretch and self._special.search(stretch):
                special[n] = stretch
                stretch = ""
            found = (ASCII_WORDS if stretch.isascii() else WORDS).findall(stretch)
            words += found
            counts.append(len(found))
        ids, sizes = self.encode_words([w.encode() for w in words]) if words else (np.zeros(0, int), np.zeros(0, int))
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum([0, *counts])].tolist()
        data = ids.astype(np.int32).tobytes()
        self._known.update((s, data[4 * a:4 * b]) for s, a, b in zip(stretches, ends, ends[1:]))
        for stretch in special.values():
            parts, start = [], 0
            for found in self._special.finditer(stretch):
                parts += [self.encode([stretch[start:found.start()]])[0], np.int32(self.special[found[0]]).tobytes()]
                start = found.end()
            self._known[stretch] = b"".join([*parts, self.encode([stretch[start:]])[0]])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, as 32-bit integers."""
        stretches = [STRETCHES.findall(text) for text in texts]
        new = list(set().union(*stretches).difference(self._known))
        if new and len(self._known) + len(new) > REMEMBERED:
            self._known = {}
            new = list(set().union(*stretches))
        for start in range(0, len(new), LEARNT):
            self._learn(new[start:start + LEARNT])
        ids = [b"".join(map(self._known.__getitem__, parts)) for parts in stretches]
        for stretch in new:
            if len(stretch) > SHORT:
                del self._known[stretch]
        return ids

    def forget(self) -> None:
        """Free what was kept of encoded texts."""
        self._known = {}

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of consecutive runs of ids; bytes that are no valid UTF-8 become the replacement character."""
        lengths = self.lengths[ids]
        data = gather(self.bytes, starts_of(self.lengths)[ids], lengths).tobytes()
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)]].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> ByteBpe:
    return ByteBpe(source)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; ``path`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _encoded(bpe: ByteBpe, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    try:
        for batch in batches:
            for rows in in_slices(batch, text_sizes(batch), CHUNK):
                ids = bpe.encode([text or "" for text in rows["text"].to_pylist()])
                lists = list_column(np.frombuffer(b"".join(ids), np.int32), np.array([len(x) // 4 for x in ids]))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], lists], names=["doc_id", "ids"])
    finally:
        # The Python worker lives on after its task, and later steps need the memory.
        bpe.forget()


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text; a null text counts as empty and has no ids.

    ``vocabulary`` is the content of the vocabulary file, which has a fixed size and goes to every executor once.
    Rows are encoded where they are read, without a shuffle; repeated doc_ids stay separate rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encoded(_vocabulary(shared.value), batches)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text that each row's ``ids`` stand for, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(shared.value)
        for batch in batches:
            for rows in in_slices(batch, np.diff(batch["ids"].offsets.to_numpy()), CHUNK // 2):
                texts = bpe.decode(rows["ids"].flatten().to_numpy(), np.diff(rows["ids"].offsets.to_numpy()))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, decoded string")


def token_digests(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: token count and digests of the ids and the decoded text."""
    vocabulary = read_vocabulary(vocabulary_path)
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
