"""Token files: documents as token ids, compressed with a Re-Pair grammar and readable at any document.

Documents are put in order of doc_id and cut into shards, one per task.  A shard is written in blocks of whole documents,
one row per block of a Parquet folder, so that Spark's commit protocol covers lost executors and repeated tasks:

- ``shard``, ``block``: place in the order of documents
- ``doc_ids``, ``counts``: documents of the block and how many ids each has
- ``ends``: where each document's symbols end
- ``left``, ``right``: the grammar; nonterminal ``base + i`` stands for the symbols ``left[i], right[i]``
- ``lengths``: how many ids each nonterminal expands to
- ``base``: the first nonterminal; smaller symbols are ids
- ``symbols``: all documents' symbols as little-endian unsigned integers of ``width`` bytes

Grammar rules never span two documents, so any document can be decoded from its own symbols and the rules.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.arrays import gather, in_slices, starts_of, text_sizes
from bazaar.llm.bpe import byte_symbols
from bazaar.session import scratch_folder

#: Text bytes of a block, and how often a pair must occur in a block to become a rule.
BLOCK, FREQUENT = 1 << 22, 48
ROUNDS = 6
#: Encoded words and runs that a task keeps, some 200 bytes each; when full, it starts over.
REMEMBERED, SHORT = 1_000_000, 60

SCHEMA = ("shard int, block int, doc_ids array<bigint>, counts array<int>, ends array<int>, left array<int>, "
          "right array<int>, lengths array<int>, base int, width int, symbols binary")


def _sorted_places(keys: np.ndarray, places: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys at ``places``, which have up to ``bits`` bits, in ascending order, and the place of each."""
    keys, shift = keys[places], len(keys).bit_length()
    if bits + shift > 64:
        order = np.argsort(keys)
        return keys[order], places[order]
    # Sorting key and place in one integer is several times faster.
    ordered = np.sort(keys << np.uint64(shift) | places.astype(np.uint64))
    return ordered >> np.uint64(shift), (ordered & np.uint64((1 << shift) - 1)).astype(np.int64)


def compress(ids: np.ndarray, counts: np.ndarray) -> dict:
    """Re-Pair: replace frequent pairs by nonterminals, round after round, until no pair is frequent.

    ``ids`` are non-negative integers below 2**31, ``counts`` says how many each document has.  A round takes all pairs
    that are frequent at that time; where two overlap, the left one is replaced.
    """
    base = int(ids.max(initial=0)) + 1
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(counts)[counts > 0] - 1] = True
    left, right, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.ones(0, np.int64)]
    made = base
    # Symbols of two bytes have room for so many rules.
    room = (1 << 16) - base if base < 60_000 else 1 << 20
    for _ in range(ROUNDS):
        bits = int(made - 1).bit_length()
        keys = (symbols[:-1].astype(np.uint64) << np.uint64(bits)) | symbols[1:]
        ordered, places = _sorted_places(keys, np.flatnonzero(~last[:-1]), 2 * bits)
        if not len(ordered):
            break
        edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True])
        times = np.diff(edges)
        frequent = np.flatnonzero(times >= FREQUENT)
        room_left = room - (made - base)
        if len(frequent) > room_left:
            frequent = np.sort(frequent[np.argsort(-times[frequent], kind="stable")[:room_left]])
        if not len(frequent):
            break
        rules = ordered[edges[frequent]]
        a, b = (rules >> np.uint64(bits)).astype(np.int64), (rules & np.uint64((1 << bits) - 1)).astype(np.int64)
        # The sorted order tells where each rule's pairs stand, so that none has to be looked up.
        number, rule_at = np.full(len(times), -1, np.int32), np.full(len(symbols), -1, np.int32)
        number[frequent] = np.arange(len(frequent))
        rule_at[places] = np.repeat(number, times)
        at = np.flatnonzero(rule_at >= 0)
        rule = rule_at[at]
        # In a run of overlapping pairs take every other one, from the left.
        begins = np.r_[True, np.diff(at) != 1]
        run_start = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        take = (np.arange(len(at)) - run_start) % 2 == 0
        at, rule = at[take], rule[take]
        known = np.concatenate(lengths)
        size = lambda s: np.where(s < base, 1, known[np.maximum(s - base, 0)] if len(known) else 1)
        lengths.append(size(a) + size(b))
        left.append(a)
        right.append(b)
        symbols[at] = made + rule
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        made += len(rules)
    ends = np.zeros(len(counts), np.int64)
    ends[counts > 0] = np.flatnonzero(last) + 1
    width = 2 if made <= 1 << 16 else 4
    return {"ends": np.maximum.accumulate(ends) if len(ends) else ends, "left": np.concatenate(left),
            "right": np.concatenate(right), "lengths": np.concatenate(lengths), "base": base, "width": width,
            "symbols": symbols.astype(f"<u{width}").tobytes()}


def expand(symbols: np.ndarray, base: int, left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for, whatever part of a block they are."""
    sizes = np.r_[np.ones(base, np.int64), lengths]
    starts = starts_of(sizes)
    # What every symbol expands to: each rule joins two earlier expansions.
    table = np.r_[np.arange(base), np.zeros(int(lengths.sum()), np.int64)]
    for i, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        at, middle, end = starts[base + i], starts[base + i] + sizes[a], starts[base + i] + sizes[base + i]
        table[at:middle] = table[starts[a]:starts[a] + sizes[a]]
        table[middle:end] = table[starts[b]:starts[b] + sizes[b]]
    return gather(table.astype("<u4"), starts[symbols], sizes[symbols])


#: How a lower-cased text falls into runs that are encoded one by one, in the form of a tokenizers file.
CLIP_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters beyond ASCII that no step before that changes, save for their case, and whose kind no Unicode version changed:
#: Latin, Cyrillic, punctuation and Chinese.
_LATER = "\u00a1-\u012f\u0131-\u017f\u0400-\u045f\u2010-\u2027\u2030-\u205e\u4e00-\u9fa5"
_UNUSUAL = re.compile(f"[^\\x00-\\x7f{_LATER}]")
_LETTERS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u012f\u0131-\u017f\u0430-\u045f\u4e00-\u9fa5"
_NUMBERS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
#: CLIP_RUNS for texts of such characters only.
_RUNS, _ASCII_RUNS = (
    re.compile(f"[{letters}]+|[{numbers}]|'(?:[stmd]|re|ve|ll)|[^{letters}{numbers} \\t-\\r]+")
    for letters, numbers in ((_LETTERS, _NUMBERS), ("a-z", "0-9")))


def _has_clip_runs(source: str) -> bool:
    """Whether a tokenizers file lower-cases texts, cuts them into CLIP_RUNS and encodes the bytes of each."""
    data = json.loads(source)
    normal, cut = ((data[part] or {}).get(steps, []) for part, steps in (
        ("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
    space = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    return normal == [{"type": "NFC"}, space, {"type": "Lowercase"}] and len(cut) == 2 and (
        cut[0] == {"type": "Split", "pattern": {"Regex": CLIP_RUNS}, "behavior": "Removed", "invert": True}) and (
        cut[1]["type"] == "ByteLevel" and not cut[1]["add_prefix_space"] and not cut[1]["use_regex"])


class _Runs(dict):
    """The ids of runs, as 32-bit integers; a run that is not there yet is encoded when it is looked up."""

    def __init__(self, model: Any, symbols: dict[int, str]):
        super().__init__()
        self._model, self._symbols, self._long = model, symbols, []

    def __missing__(self, run: str) -> bytes:
        symbols = run if run.isalpha() and run.isascii() else run.encode().decode("latin-1").translate(self._symbols)
        ids = self[run] = array("I", [token.id for token in self._model.tokenize(symbols)]).tobytes()
        if len(run) > SHORT:
            self._long.append(run)
        return ids

    def forget_long(self) -> None:
        for run in self._long:
            self.pop(run, None)
        self._long.clear()


class WordIds:
    """Ids of whole texts by a tokenizers file that drops white space, so that every word can be encoded by itself.

    Where the file cuts words into CLIP_RUNS, most texts are cut here.  Runs repeat more often than words with their capitals
    and punctuation do, and the vocabulary's merges are all that a new run still needs.
    """

    def __init__(self, source: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _has_clip_runs(source)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._words: dict[str, bytes] = {}
        self._known = _Runs(self._tokenizer.model, {byte: symbol for symbol, byte in byte_symbols().items()})

    def _has_plain_runs(self, text: str) -> bool:
        return self._cuts and (text.isascii() or not _UNUSUAL.search(text)) and not any(
            token in text for token in self._special)

    def _encoded_words(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self._words
        new = list(set(words).difference(known))
        for start in range(0, len(new), 4096):
            part = new[start:start + 4096]
            found = self._tokenizer.encode_batch_fast(part, add_special_tokens=False)
            known.update((word, array("I", e.ids).tobytes()) for word, e in zip(part, found))
        ids = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > SHORT:
                del known[word]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        ids = []
        for text in texts:
            if self._has_plain_runs(text):
                runs = (_ASCII_RUNS if text.isascii() else _RUNS).findall(text.lower())
                ids.append(b"".join(map(self._known.__getitem__, runs)))
            else:
                ids.append(self._encoded_words(text))
            if len(self._known) + len(self._words) > REMEMBERED:
                self._known.clear()
                self._words.clear()
        self._known.forget_long()
        return ids


@lru_cache(maxsize=2)
def _word_ids(source: str) -> WordIds:
    return WordIds(source)


def text_encoder(spark: SparkSession, tokenizer: str, end_id: int) -> Callable[[], Callable[[list[str]], list[bytes]]]:
    """Makes, on an executor, a function from texts to ids with ``end_id`` after each text.

    ``tokenizer`` is the content of a tokenizers file, which has a fixed size and goes to every executor once.
    """
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], np.uint32).tobytes()
    return lambda: lambda texts: [ids + end for ids in _word_ids(shared.value).encode(texts)]


def write_token_files(docs: DataFrame, path: str, encoder: Callable) -> None:
    """Encode whole texts and write them to the new folder ``path``, in ascending order of doc_id.

    A null doc_id comes first, equal doc_ids in order of their texts, and a null text counts as empty.  An empty table
    gives a folder without blocks.  Memory is bounded by a block, or by the longest document if that is larger.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange(
        _partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, shard, block = encoder(), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in in_slices(batch, text_sizes(batch), BLOCK):
                ids = encode([text or "" for text in rows["text"].to_pylist()])
                counts = np.array([len(x) // 4 for x in ids])
                packed = compress(np.frombuffer(b"".join(ids), np.uint32), counts)
                arrays = {"doc_ids": rows["doc_id"].to_pylist(), "counts": counts.tolist()} | {
                    k: packed[k].tolist() for k in ("ends", "left", "right", "lengths")}
                yield pa.RecordBatch.from_pylist(
                    [{"shard": shard, "block": block} | packed | arrays], schema=_ARROW)
                block += 1

    ordered.mapInArrow(pack, SCHEMA).write.parquet(path)


_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", _LONGS), ("counts", _INTS),
                    ("ends", _INTS), ("left", _INTS), ("right", _INTS), ("lengths", _INTS), ("base", pa.int32()),
                    ("width", pa.int32()), ("symbols", pa.binary())])


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 4 bytes each).

    Only the shards' totals, one number per writing task, are added up in one place.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    totals = blocks.groupBy("shard", "block").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("n"))
    shards = totals.groupBy("shard").agg(F.sum("n").alias("n"))
    before_shard = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    shards = shards.select("shard", before_shard.alias("before"))
    before_block = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    offsets = totals.select("shard", "block", before_block.alias("inside")).join(F.broadcast(shards), "shard").select(
        "shard", "block", (F.col("before") + F.col("inside")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                left, right, lengths, ends, counts = (
                    row[k].values.to_numpy().astype(np.int64) for k in ("left", "right", "lengths", "ends", "counts"))
                symbols = np.frombuffer(row["symbols"].as_py(), f"<u{row['width'].as_py()}")
                docs, done, at = row["doc_ids"].values, 0, 0
                # Some documents at a time: each can be decoded by itself.
                for part in in_slices(pa.record_batch([docs], ["doc_id"]), counts, BLOCK // 4):
                    n = len(part)
                    end = int(ends[done + n - 1])
                    data = expand(symbols[at:end], row["base"].as_py(), left, right, lengths).tobytes()
                    sizes = counts[done:done + n]
                    cuts = np.r_[0, np.cumsum(4 * sizes)].astype(np.int32)
                    ids = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
                    inside = pa.array(starts_of(sizes) + int(counts[:done].sum()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["shard"].as_py()] * n, pa.int32()),
                         pa.array([row["block"].as_py()] * n, pa.int32()), part["doc_id"], inside, ids],
                        names=["shard", "block", "doc_id", "inside", "ids"])
                    done, at = done + n, end

    docs = blocks.mapInArrow(unpack, "shard int, block int, doc_id bigint, inside bigint, ids binary")
    return docs.join(offsets, ["shard", "block"]).select(
        "doc_id", (F.col("start") + F.col("inside")).alias("start"), "ids")


def stored_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None,
                        end_id: int = 2) -> DataFrame:
    """Write all documents as token files and read them back: position, count and checksum of each one's ids."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = text_encoder(spark, f.read(), end_id)
    path = scratch_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, encoder)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
