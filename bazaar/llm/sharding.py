"""Sharding by proportional interleaving: every shard gets the mixture of sources of the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from bazaar.llm.tables import numbered, stored
from bazaar.session import scratch_folder

#: Bytes of text in one file, about.
FILE = 1 << 25


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> DataFrame:
    """Write the rows of ``docs`` to the new folder ``path``, one subfolder for each ``shard``, and return them as read back.

    Rows of each source are shuffled by a seeded hash and ranked.  A row's fraction is its rank over its source's row
    count, so all sources spread evenly over 0 to 1.  Sorted by fraction, the rows are cut into runs: shards differ by
    one row at most, and each source's rows by about one per shard.

    The columns ``shard`` and ``slot``, the row's place in its shard, both from 0 on, are added or replaced.  Files of a shard
    follow each other in slot order.  A null source is a source of its own, and repeated rows are all written.
    """
    docs = docs.drop("shard", "slot")
    # Only small rows are ranked.  Whole rows then find their places by two hashes of all columns; equal rows share theirs.
    values = [value for column in docs.schema for value in (docs[column.name].isNull(), _as_text(column))]
    # Longer than any other column's name, so that they are new.
    keys = [f"{max([*docs.columns, ''], key=len)}_key{k}" for k in (1, 2)]
    keyed = docs.withColumns({key: F.xxhash64(F.lit(k), *values) for k, key in enumerate(keys)})
    rows = stored(keyed.select("doc_id", "source", F.octet_length("text").cast("long").alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id").alias("draw"), *keys), "shard-rows")
    shuffled = numbered(rows, "source", "draw", "doc_id", *keys)
    sources = shuffled.groupBy(F.col("source").alias("_source")).agg(
        F.min("position").alias("first"), F.count("*").alias("n"))
    fraction = (F.col("position") - F.col("first") + 0.5) / F.col("n")
    ranked = shuffled.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "draw", "doc_id", *keys, fraction.alias("fraction"))
    places = numbered(ranked, "fraction", "draw", "doc_id", *keys).groupBy(*keys).agg(
        F.collect_list("position").alias("_positions"))

    total, size = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    total, files = max(total, 1), size // (shards * FILE) + 1
    placed = keyed.dropDuplicates(keys).join(places, keys).select(*docs.columns, F.explode("_positions").alias("_position"))
    placed = placed.withColumn("shard", F.expr(f"int(_position * {shards} div {total})")).withColumn(
        "slot", F.expr(f"_position - (shard * {total}L + {shards - 1}) div {shards}")).drop("_position")
    file = F.expr(f"int(shard * {files} + slot * {files} div {total // shards + 1})")
    placed.repartitionById(shards * files, file).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd")
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def _as_text(column: StructField) -> Column:
    """A text for each value of the column, different for different values."""
    if isinstance(column.dataType, (ArrayType, MapType, StructType)):
        return F.to_json(F.col(f"`{column.name}`"), {"ignoreNullFields": "false"})
    return F.col(f"`{column.name}`").cast("string")


def interleave(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` in shards in a new shared folder; see ``write_shards``."""
    return write_shards(docs, scratch_folder(docs.sparkSession, "shards"), shards, seed)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most, which is the law ``rows``.

    ``size`` is the UTF-8 bytes of the text plus 1; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    return interleave(spark.read.parquet(f"{folder}/documents.parquet"), 16).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
