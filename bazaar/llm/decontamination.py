"""Benchmark decontamination by winnowing: find the words of documents that stand in benchmark items.

The fingerprint of a window of ten words is the smallest hash of the five-word runs in it.  Neighbouring windows mostly
share theirs, so a document keeps few fingerprints, and yet any ten words that it shares with an item give both the same
one.  Only where fingerprints meet are the windows themselves compared, word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW, GRAM = 10, 5
GRAMS = WINDOW - GRAM + 1
#: Up to so many distinct windows the benchmark is sent to every executor; beyond, both sides are shuffled.
BROADCAST_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other non-ASCII characters, with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), NOT_WORD), "")


def _upto(n: Column) -> Column:
    """0 to n - 1, empty if n is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``prints``: for each window of ten words the smallest hash of its five-word runs."""
    # Each lambda names its array more than once, which keeps Spark from computing the array anew for each element.
    hashed = docs.withColumn("hashes", F.transform(_upto(F.size("words") - (GRAM - 1)), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(GRAM)])))
    return hashed.withColumn("prints", F.transform(_upto(F.size("words") - (WINDOW - 1)), lambda i: F.least(
        *[F.get("hashes", i + k) for k in range(GRAMS)]))).drop("hashes")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _spread(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def find_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every place where a window of an item stands in a document: ``doc_key``, ``start``, ``end``, ``items``.

    ``docs`` has doc_key and words, ``items`` has item_id and words.  An item's windows are all its runs of ten words; an
    item of fewer words is one window, and one without words has none.  Such short windows are no runs of ten words, so
    they are looked up at every place of a document; without short items this costs nothing.
    """
    parts = F.transform(_upto(F.greatest(F.size("words") - (WINDOW - 1), F.least(F.size("words"), F.lit(1)))),
                        lambda i: F.slice("words", i + 1, WINDOW))
    windows = items.select("item_id", F.explode(F.array_distinct(parts)).alias("window"))
    windows = stored(windows.groupBy(_joined(F.col("window")).alias("window"), F.size("window").alias("n")).agg(
        F.collect_set("item_id").alias("items")), "benchmark-windows")
    sizes = {row["n"]: row["rows"] for row in windows.groupBy("n").agg(F.count("*").alias("rows")).collect()}
    long = windows.where(F.col("n") == WINDOW)
    found = []
    if WINDOW in sizes:
        known = with_fingerprints(long.select(F.split("window", " ").alias("words")))
        known = _spread(known.select(F.get("prints", F.lit(0)).alias("print")).distinct(), sizes[WINDOW])
        # A run of windows with one fingerprint is looked up once, at its first window.  It is at most GRAMS long, or
        # else, in repetitive text, looked up again at each further window.
        hashed = with_fingerprints(docs)
        starts = F.filter(_upto(F.size("prints")), lambda i: (i == 0) | (
            F.get("prints", i) != F.get("prints", i - 1)) | F.coalesce(
            F.get("prints", i) == F.get("prints", F.when(i >= GRAMS, i - GRAMS)), F.lit(False)))
        runs = hashed.select("doc_key", F.explode(F.transform(starts, lambda i: F.struct(
            F.get("prints", i).alias("print"), i.alias("start"),
            F.slice("words", i + 1, WINDOW + GRAMS - 1).alias("near")))).alias("run")).select("doc_key", "run.*")
        hits = runs.join(known, "print")
        near = hits.select("doc_key", "start", "near", F.explode(
            _upto(F.size("near") - (WINDOW - 1))).alias("offset"))
        candidates = near.select("doc_key", (F.col("start") + F.col("offset")).alias("start"),
                                 _joined(F.slice("near", F.col("offset") + 1, WINDOW)).alias("window"))
        found.append(candidates.join(_spread(long.drop("n"), sizes[WINDOW]), "window").withColumn("n", F.lit(WINDOW)))
    for n in sorted(set(sizes) - {WINDOW}):
        places = docs.select("doc_key", F.explode(F.transform(_upto(F.size("words") - (n - 1)), lambda i: F.struct(
            i.alias("start"), _joined(F.slice("words", i + 1, n)).alias("window")))).alias("place"))
        found.append(places.select("doc_key", "place.*").join(
            _spread(windows.where(F.col("n") == n), sizes[n]), "window"))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_key bigint, start int, end int, items array<string>")
    rows = [df.select("doc_key", "start", (F.col("start") + F.col("n")).alias("end"),
                      F.col("items").cast("array<string>").alias("items")) for df in found]
    whole = rows[0]
    for more in rows[1:]:
        whole = whole.unionByName(more)
    return whole


def doc_key() -> Column:
    """Tells documents apart even where a doc_id is null or repeated; equal rows share it, and their results."""
    return F.xxhash64("doc_id", "text")


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document with a window of some item: ``doc_key``, ``n_hit`` (words inside any window) and ``items`` (sorted).

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text.  Null, empty and wordless texts match nothing, and
    items with equal texts are all named.  Other columns are ignored.
    """
    words = docs.select(doc_key().alias("doc_key"), words_of(F.col("text")).alias("words"))
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", words_of(F.col("text")).alias("words"))
    found = find_windows(words, items).groupBy("doc_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"), F.collect_set("items").alias("items"))
    # Spans in order of their starts: each adds the words beyond the reach of those before it.
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    covered = F.aggregate("spans", start, lambda done, span: F.struct(
        (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["reach"]))).alias("words"),
        F.greatest(done["reach"], span["end"]).alias("reach")))
    return found.select("doc_key", covered["words"].cast("long").alias("n_hit"),
                        F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any window of a benchmark item, with all their columns."""
    rows = docs.select(doc_key().alias("doc_key"), F.struct("*").alias("document"))
    return rows.join(contaminated_words(docs, benchmark), "doc_key", "left_anti").select("document.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which items of the benchmark stand in each document, and how many of its words they cover."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = contaminated_words(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    counted = docs.select("doc_id", doc_key().alias("doc_key"),
                          F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "doc_key", "left").select(
        "doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
