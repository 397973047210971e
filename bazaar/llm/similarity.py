"""N-gram Jaccard join: groups of documents that share most of their five-word runs.

A document is the set of its distinct shingles.  Two documents link when their intersection is at least 80 % of their
union, so each holds at least 80 % of the other's shingles: a T-occurrence problem over inverted lists.

1. Documents with equal sets form a class; one document stands for it.
2. A class stays a candidate only if enough of its shingles occur elsewhere, counted over all documents.
3. Candidates that share one of their rarest shingles, the short lists, come into one block.
4. In a block, DivideSkip finds all partners of a document: its short lists are merged and counted, and only documents
   that occur often enough are looked up in its long lists by binary search.

All thresholds follow from the similarity, so no link is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.arrays import gather, in_slices, list_column, text_sizes
from bazaar.llm.components import components
from bazaar.llm.hashing import shingle_hashes, word_hashes
from bazaar.llm.tables import numbered, stored

WORDS = 5
#: Linked when PERCENT of the union, at least, is shared.
PERCENT = 80
#: Text bytes to work on at once, and documents of a block that one task takes from each part of it.
CHUNK, PART = 1 << 23, 1000
#: Up to so many candidate ids are sent to every executor; beyond, documents are shuffled to them.
BROADCAST_ROWS = 500_000


def shingles(text: str | None) -> np.ndarray:
    return shingle_hashes(word_hashes(text), WORDS)


def _class_key(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def needed(size):
    """The least overlap of a set of this size with a set that it links with."""
    return -(-PERCENT * size // 100)


def shingle_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``class``, equal for documents with equal sets."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in in_slices(batch, text_sizes(batch), CHUNK):
                found = [shingles(text) for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(map(len, found), pa.int64()), pa.array(map(_class_key, found), pa.int64())],
                    names=["doc_id", "n_shingles", "class"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id bigint, n_shingles bigint, class bigint")


def _shared_shingles(docs: DataFrame) -> DataFrame:
    """``class`` and ``shared``: at least how many shingles of its smaller half, by hash, other classes hold there too.

    Of two linked sets, the smaller halves have at least 30 % of the larger set in common: 80 % are shared, and at most
    50 % lie in a larger half.  So half the postings suffice to tell who may have partners.  Postings travel packed by
    ranges of hashes.  A shingle that several classes of one batch hold is sent once for all of them.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * tasks

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in in_slices(batch, text_sizes(batch), CHUNK):
                sets = {}
                for text in rows["text"].to_pylist():
                    found = shingles(text)
                    if len(found):
                        sets.setdefault(_class_key(found), found[:(len(found) + 1) // 2])
                if not sets:
                    continue
                hashes = np.concatenate(list(sets.values()))
                owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets.values()])
                order = np.argsort(hashes, kind="stable")
                ordered = hashes[order]
                begins = np.r_[True, ordered[1:] != ordered[:-1]]
                single = begins & np.r_[begins[1:], True]
                keys = np.array(list(sets), np.int64)
                shared = np.bincount(owner[order[~single]], minlength=len(sets))
                # The first of several owners is named as class 0, which stands for more than one.
                first = np.flatnonzero(begins)
                named = np.where(single[first], keys[owner[order[first]]], 0)
                sent = ordered[first]
                edges = np.searchsorted(sent, np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets))
                counts = np.diff(np.r_[0, edges, len(sent)])
                own = np.zeros(buckets, np.int64)
                own[int(keys[0]) % buckets] = len(sets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(buckets, dtype=np.int32)), list_column(sent.view(np.int64), counts),
                     list_column(named, counts), list_column(keys, own), list_column(shared.astype(np.int64), own)],
                    names=["bucket", "hashes", "classes", "counted", "shared"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task gets whole buckets, one after the other.
        def result(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            flat = lambda name: np.concatenate([part[name].flatten().to_numpy() for part in parts])
            hashes, classes = flat("hashes"), flat("classes")
            order = np.lexsort((classes, hashes))
            hashes, classes = hashes[order], classes[order]
            fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (classes[1:] != classes[:-1])] & (len(hashes) > 0)
            # Several classes of one batch stay several, whoever else sends the same.
            hashes, classes = hashes[fresh[:len(hashes)]], classes[fresh[:len(classes)]]
            same = hashes[1:] == hashes[:-1]
            met = (np.r_[False, same] | np.r_[same, False])[:len(hashes)] & (classes != 0)
            found, times = np.unique(classes[met], return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.r_[found, flat("counted")]), pa.array(np.r_[times, flat("shared")])],
                names=["class", "shared"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            ids = batch["bucket"].to_numpy()
            edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
            for start, end in zip(edges, edges[1:]):
                if end == start:
                    continue
                if held and held[-1]["bucket"][0].as_py() != ids[start]:
                    yield result(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield result(held)

    postings = docs.select("doc_id", "text").mapInArrow(
        post, "bucket int, hashes array<bigint>, classes array<bigint>, counted array<bigint>, shared array<bigint>")
    together = postings.repartition(tasks, "bucket").sortWithinPartitions("bucket")
    return together.mapInArrow(count, "class bigint, shared bigint").groupBy("class").agg(F.sum("shared").alias("shared"))


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc`` and its sorted ``hashes`` for the documents whose ids ``wanted`` lists."""
    ids = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in in_slices(batch, text_sizes(batch), CHUNK):
                found = [shingles(text).view(np.int64) for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], list_column(np.concatenate(found), np.array([len(x) for x in found]))],
                    names=["doc", "hashes"])

    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(
        build, "doc bigint, hashes array<bigint>").dropDuplicates(["doc"])


def _blocks(sets: DataFrame) -> DataFrame:
    """``doc`` and ``block``: documents that share one of their rarest shingles are in one block, with all they reach.

    Of its n shingles, a document shares at least T with any partner, so one of its n - T + 1 rarest is among them.
    """
    postings = sets.select("doc", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    lists = postings.groupBy("hash").agg(F.count("*").alias("length")).where("length > 1")
    shared = postings.join(lists, "hash").groupBy("doc", "n").agg(
        F.sort_array(F.collect_list(F.struct("length", "hash"))).alias("lists"))
    # Shingles that no other document has are the rarest; they come before those listed here.
    short = F.size("lists") - F.ceil(F.col("n") * PERCENT / 100).cast("int") + 1
    keys = stored(shared.where(short > 0).select(
        "doc", F.explode(F.slice("lists", F.lit(1), short)["hash"]).alias("hash")), "short-lists")
    heads = keys.groupBy("hash").agg(F.min("doc").alias("head"))
    linked = components(keys.join(heads, "hash").select(F.col("doc").alias("a"), F.col("head").alias("b")))
    return linked.select(F.col("node").alias("doc"), F.col("component").alias("block"))


class Lists:
    """Inverted lists of the sets numbered in ``members``."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members, self.sizes = members, np.array([len(sets[m]) for m in members])
        hashes = np.concatenate([sets[m] for m in members])
        order = np.argsort(hashes, kind="stable")
        self.docs = np.repeat(np.arange(len(members)), self.sizes)[order]
        ordered = hashes[order]
        self.starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        self.hashes, self.lengths = ordered[self.starts], np.diff(np.r_[self.starts, len(ordered)])
        # List and document as one number, ascending, for binary search in any list.
        self.places = np.repeat(np.arange(len(self.starts)), self.lengths) * len(members) + self.docs

    def partners(self, query: np.ndarray) -> np.ndarray:
        """The members that link with ``query``, by DivideSkip."""
        at = np.minimum(np.searchsorted(self.hashes, query), len(self.hashes) - 1)
        lists = at[self.hashes[at] == query]
        least = int(needed(len(query)))
        if len(lists) < least:
            return self.members[:0]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        # Set the longest lists aside: the more, the fewer rows are merged and the more documents are looked up.
        aside = int(least / (0.01 * np.log2(self.lengths[lists[-1]] + 1) + 1))
        aside = min(aside, least - 1)
        short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
        counts = np.bincount(gather(self.docs, self.starts[short], self.lengths[short]), minlength=len(self.members))
        found = np.flatnonzero(counts >= least - aside)
        both = counts[found]
        for some in np.array_split(long, max(1, len(long) * len(found) >> 20)) if len(found) else []:
            probes = (some[:, None] * len(self.members) + found).ravel()
            hit = self.places[np.minimum(np.searchsorted(self.places, probes), len(self.places) - 1)] == probes
            both = both + hit.reshape(len(some), len(found)).sum(0)
        union = len(query) + self.sizes[found] - both
        return self.members[found[100 * both >= PERCENT * union]]


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of the first set that it reaches by links.

    Partners are searched only among sets not reached yet, so a large group of alike sets costs little more than reading
    it, not a comparison for each pair.
    """
    root, open_ = np.arange(len(sets)), np.ones(len(sets), bool)
    lists = Lists(sets, np.arange(len(sets)))
    left = len(sets)
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        open_[seed], queue, left = False, [seed], left - 1
        while queue and left:
            found = lists.partners(sets[queue.pop()])
            found = found[open_[found]]
            root[found], open_[found] = seed, False
            queue += found.tolist()
            left -= len(found)
            if left and 2 * left < len(lists.members):
                lists = Lists(sets, np.flatnonzero(open_))
    return root


def _search(groups: DataFrame, *keys: str) -> DataFrame:
    """Links ``a``, ``b`` that join what is linked within each group of ``doc`` and ``hashes``."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc").sort_values("doc")
        docs = rows["doc"].to_numpy()
        roots = linked_sets([np.asarray(x, np.int64) for x in rows["hashes"]])
        return pd.DataFrame({"a": docs, "b": docs[roots]})[roots != np.arange(len(docs))]

    return groups.groupBy(*keys).applyInPandas(search, "a bigint, b bigint")


def _links(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links between candidates, enough to join all that are linked.

    A block of more than PART documents is cut into parts.  Each part is searched together with the first one, which joins
    a large group of alike documents.  After that only documents outside the block's largest group can have links that are
    still missing; they are searched against all parts.
    """
    placed = numbered(blocks, "block", "doc")
    firsts = placed.groupBy("block").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    parts = stored(placed.join(firsts, "block").select(
        "doc", "block", F.expr(f"int((position - first) div {PART})").alias("part"),
        F.expr(f"int((n - 1) div {PART})").alias("last")), "parts")
    rows = sets.join(parts, "doc")
    # The first part goes to every group of its block.
    to = F.when((F.col("part") == 0) & (F.col("last") > 0), F.sequence(F.lit(1), F.col("last"))).otherwise(F.array("part"))
    found = stored(_search(rows.withColumn("group", F.explode(to)), "block", "group"), "found-links")
    large = parts.where("last > 1")
    if large.isEmpty():
        return found
    joined = large.join(components(found), large["doc"] == F.col("node"), "left").select(
        "doc", "block", "part", "last", F.coalesce("component", "doc").alias("component"))
    sizes = joined.groupBy("block", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("block").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    rest = numbered(joined.join(main, "block").where("component != main").select("doc", "block", "last"), "block", "doc")
    firsts = rest.groupBy("block").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    rest = stored(rest.join(firsts, "block").select(
        "doc", "block", "last", F.expr(f"int((position - first) div {PART})").alias("outside"), F.expr(
            f"int((n - 1) div {PART})").alias("most")), "outside")
    if rest.isEmpty():
        return found
    groups = rest.groupBy("block").agg(F.first("most").alias("most"))
    whole = large.where("part > 0").join(groups, "block").select(
        "doc", "block", F.col("part").alias("group"), F.explode(F.sequence(F.lit(0), "most")).alias("outside"))
    some = rest.select("doc", "block", F.explode(F.sequence(F.lit(1), "last")).alias("group"), "outside")
    more = _search(sets.join(whole.unionByName(some), "doc"), "block", "group", "outside")
    return found.unionByName(more)


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that it reaches by links.

    A text of one to four words is one shingle; a null or blank text has none and links with nothing.  Repeated rows stay.
    A row without a doc_id gets the component of other documents with its text, if there are any.
    """
    classes = stored(shingle_classes(docs), "shingle-classes")
    known = classes.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("head"), F.first("n_shingles").alias("n"))
    shared = _shared_shingles(docs)
    candidates = stored(known.join(shared, "class").where("10 * shared >= 3 * n and head is not null").select(
        F.col("head").alias("doc_id")), "candidates")
    sets = stored(_sets_of(docs, candidates), "shingle-sets")
    blocks = stored(_blocks(sets), "blocks")
    found = components(_links(sets, blocks))
    heads = known.join(found, F.col("head") == F.col("node"), "left").select(
        "class", F.coalesce("component", "head").alias("component"))
    return classes.join(heads, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of each group of similar documents, that with the smallest doc_id, with all its columns.

    Repeated rows, rows that share a doc_id and rows without one are compared like any others; a row without a doc_id stays
    only if its group has no other.  Null and blank texts are similar to nothing, so all of them stay.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "documents")
    found = similar_documents(rows.select(F.col("row").alias("doc_id"), "document.text"))
    ids = rows.select("row", F.col("document.doc_id").alias("id"))
    first = F.min(F.struct(F.isnull("id").alias("without"), "id", "row"))["row"]
    kept = found.join(ids, F.col("doc_id") == F.col("row")).groupBy("component_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
