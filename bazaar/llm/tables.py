"""Intermediate tables in the shared folder, and row numbers over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import scratch_folder

#: monotonically_increasing_id() has the partition above this many bits and the row's place in it below.
ROW_BITS = 33
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Python workers get whole texts in batches of so many bytes; by rows alone, ten thousand long texts come at once.
BATCH_BYTES, BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", 1 << 23


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: cuts the lineage and survives lost executors.

    With ``free_shuffles``, Spark deletes the shuffle files of ``df`` as soon as it is written, not when the driver next
    collects garbage.
    """
    spark, path = df.sparkSession, scratch_folder(df.sparkSession, name)
    before = {key: spark.conf.get(key) for key in (FREE_SHUFFLES, BATCH_BYTES)}
    spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before[FREE_SHUFFLES] == "true").lower())
    spark.conf.set(BATCH_BYTES, str(BATCH))
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, each row's place from 0 on in ascending ``order``, nulls first.

    Rows are range-partitioned and sorted in parallel.  One number per partition is added up in one place.  ``order``
    should tell all rows apart, so that no value gathers in one partition.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_row", ROW_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    place = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return ordered.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn("position", place).drop(
        "_part", "_before", "_row")
