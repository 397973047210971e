"""Seller statistics kept current from the seller-line change feed.

The change feed holds seller lines as they stood after each change, with a
``change_seq``.  A line's current version is its row with the highest
``change_seq``; the stored seller-line table ranks below every change.  So a
late row only wins if its seq is higher, and a repeated delivery changes
nothing: the merge is idempotent and order-free.

The stream keeps its state in two tables of Parquet folders, one for each micro-batch:

* the line versions that came, and the negated ones that they replaced, so that sums over all rows are those of the
  current lines;
* the totals of the sellers that changed, which is also the sink.

A micro-batch joins its lines with what earlier ones wrote and adds its differences, all with Spark's own expressions.  It
writes only its changes, and now and then the whole state, so that later ones need not read further back.  The
stored seller lines enter the stream first, as the oldest versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.functions.money import ratio6
from bazaar.operators.analytics import LINE_STATUSES, seller_measures
from bazaar.sources import schemas as S

LINE_COLUMNS = S.SHOPKEEPER_ORDERS.names


def latest_versions(changes: DataFrame) -> DataFrame:
    """Each line's row with the highest ``change_seq`` (copies of one seq are identical)."""
    return (changes.groupBy("id")
            .agg(F.max_by(F.struct(*LINE_COLUMNS, "change_seq"), "change_seq").alias("v"))
            .select("v.*"))


def merge_line_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert change rows into the seller-line table; each line keeps its highest-seq version.

    ``lines`` may carry a ``change_seq`` column from an earlier merge; rows
    without one rank below every change.
    """
    base = lines.select(*LINE_COLUMNS, (F.col("change_seq") if "change_seq" in lines.columns
                                        else F.lit(None).cast("bigint")).alias("change_seq"))
    newest = latest_versions(changes.select(*LINE_COLUMNS, "change_seq"))
    both = base.unionByName(newest)
    rank = F.coalesce(F.col("change_seq"), F.lit(-1).cast("bigint"))
    return (both.groupBy("id").agg(F.max_by(F.struct(*LINE_COLUMNS, "change_seq"), rank).alias("v"))
            .select("v.*"))


def write_merged_lines(lines: DataFrame, changes: DataFrame, path: str) -> int:
    """Merge ``changes`` into the last version written under ``path`` and return the highest applied seq.

    ``lines`` is where the first version starts; later calls go on from what was written.  Each change is compared with
    its own line's ``change_seq``, so late rows count and repeated ones change nothing.  Each version is a new folder
    with a row in ``<path>/applied``, written last, so a run that breaks off leaves the version before it in place.
    """
    spark = lines.sparkSession
    base = path.rstrip("/")
    last = _last_version(spark, f"{base}/applied")
    current = lines if last is None else spark.read.parquet(last["lines"])
    if last is not None:
        known = current.select("id", F.col("change_seq").alias("_known"))
        newer = changes.join(known, "id", "left").where(
            F.col("_known").isNull() | (F.col("change_seq") > F.col("_known")))
        if newer.isEmpty():
            return last["seq"]
    version = 0 if last is None else last["version"] + 1
    folder = f"{base}/lines-{version}"
    merge_line_changes(current, changes).write.mode("overwrite").parquet(folder)
    top = spark.read.parquet(folder).agg(F.coalesce(F.max("change_seq"), F.lit(-1))).first()[0]
    spark.createDataFrame([(top, version, folder)], APPLIED).coalesce(1).write.mode("append").json(f"{base}/applied")
    return top


APPLIED = "seq long, version long, lines string"


def read_merged_lines(spark: SparkSession, path: str) -> DataFrame:
    """The last version that ``write_merged_lines`` wrote under ``path``."""
    return spark.read.parquet(_last_version(spark, f"{path.rstrip('/')}/applied")["lines"])


def _last_version(spark: SparkSession, path: str) -> Row | None:
    try:
        return spark.read.schema(APPLIED).json(path).orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stats_from_lines(lines: DataFrame) -> DataFrame:
    """Per seller with lines: distinct orders, revenue, units, average order value, line counts by status."""
    m = seller_measures(lines.select("shopkeeper_id", "order_id", "subtotal", "quantity", "status"))
    return m.select(
        "shopkeeper_id", F.col("total_orders").cast("bigint"),
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.col("items_sold").cast("bigint"),
        ratio6(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        *[F.col(f"{st}_orders").cast("bigint").alias(f"{st}_orders") for st in LINE_STATUSES])


STATUS_COLUMNS = [f"{st}_orders" for st in LINE_STATUSES]
#: What a line adds to its seller's totals; money is counted in cents.
SUMS = ["lines_n", "cents", "items_sold", *STATUS_COLUMNS]
_SUMS = ", ".join(f"{name} bigint" for name in SUMS)
VERSION = ["change_seq", "shopkeeper_id", "order_id", *SUMS]
VERSIONS = f"id bigint, change_seq bigint, shopkeeper_id string, order_id string, {_SUMS}"
TOTALS = f"shopkeeper_id string, total_orders bigint, {_SUMS}"
#: Every so many micro-batches write the whole state and not only what changed.
FULL_EVERY = 50


def line_versions(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Every row of both, stored lines as the oldest versions, with what it adds to its seller's totals."""
    both = lines.select(*LINE_COLUMNS, F.lit(-1).cast("bigint").alias("change_seq")).unionByName(
        changes.select(*LINE_COLUMNS, "change_seq"))
    return both.select(
        "id", "change_seq", "shopkeeper_id", "order_id", F.lit(1).cast("bigint").alias("lines_n"),
        (F.col("subtotal") * 100).cast("bigint").alias("cents"), F.col("quantity").cast("bigint").alias("items_sold"),
        *[F.when(F.col("status") == status, 1).otherwise(0).cast("bigint").alias(name)
          for status, name in zip(LINE_STATUSES, STATUS_COLUMNS)])


def _earlier(spark: SparkSession, folder: str, batch: int, schema: str) -> DataFrame:
    """What the micro-batches before ``batch`` wrote, from the last whole state on."""
    schema = f"{schema}, batch bigint"
    if batch == 0:
        return spark.createDataFrame([], schema).where("false")
    first = (batch - 1) // FULL_EVERY * FULL_EVERY
    return spark.read.schema(schema).option("basePath", folder).parquet(
        *[f"{folder}/batch={n}" for n in range(first, batch)])


def _touched(rows: DataFrame, by: DataFrame, *keys: str) -> DataFrame:
    """The ``rows`` whose ``keys`` are also in ``by``; nulls are equal."""
    others = by.select(*[F.col(key).alias(f"_{key}") for key in keys])
    return rows.join(others, reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]), "left_semi")


def _moves(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Of each line with a newer version in ``rows``: that version, and the one it replaces with negated sums."""
    version = F.struct(*VERSION)
    both = rows.select("id", version.alias("new")).unionByName(
        _touched(earlier.where("lines_n > 0"), rows, "id").select("id", version.alias("old")), allowMissingColumns=True)
    newest = both.groupBy("id").agg(F.max("new").alias("new"), F.max("old").alias("old")).where(
        "old is null or new.change_seq > old.change_seq")
    gone = F.struct(*[(-F.col(f"old.{name}") if name in SUMS else F.col(f"old.{name}")).alias(name) for name in VERSION])
    return newest.select("id", F.inline(F.array_compact(F.array("new", F.when(F.col("old").isNotNull(), gone)))))


def _differences(moves: DataFrame, earlier: DataFrame) -> DataFrame:
    """What ``moves`` add to each seller's totals; an order counts while it has lines."""
    pair = ["shopkeeper_id", "order_id"]
    both = moves.select(*pair, *SUMS).unionByName(
        _touched(earlier, moves, *pair).select(*pair, F.col("lines_n").alias("before")), allowMissingColumns=True)
    orders = both.groupBy(*pair).agg(F.coalesce(F.sum("before"), F.lit(0)).alias("before"), *[
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in SUMS])
    came = (F.col("before") + F.col("lines_n") > 0).cast("bigint") - (F.col("before") > 0).cast("bigint")
    return orders.groupBy("shopkeeper_id").agg(F.sum(came).alias("total_orders"), *[F.sum(name).alias(name) for name in SUMS])


def apply_versions(rows: DataFrame, batch: int, versions: str, sink: str) -> None:
    """Bring the state in the folders ``versions`` and ``sink`` from micro-batch ``batch - 1`` to ``batch``.

    It reads only what earlier micro-batches wrote, so that a repeated one writes the same again.
    """
    spark, whole = rows.sparkSession, batch > 0 and batch % FULL_EVERY == 0
    names = ["total_orders", *SUMS]
    earlier = _earlier(spark, versions, batch, VERSIONS).drop("batch")
    totals = _earlier(spark, sink, batch, TOTALS).groupBy("shopkeeper_id").agg(
        F.max_by(F.struct(*names), "batch").alias("v")).select("shopkeeper_id", "v.*")
    rows = rows.persist()
    # Once they are counted, their size is known, and joins with few rows leave the state where it is.
    rows.count()
    moves = _moves(rows, earlier).persist()
    moves.count()
    current = moves
    if whole:
        current = earlier.unionByName(moves).where("lines_n > 0").groupBy("id").agg(
            F.max(F.struct(*VERSION)).alias("v")).select("id", "v.*")
    current.write.mode("overwrite").parquet(f"{versions}/batch={batch}")
    changed = _differences(moves, earlier).withColumn("changed", F.lit(True))
    new = changed.unionByName(totals, allowMissingColumns=True).groupBy("shopkeeper_id").agg(
        *[F.sum(name).alias(name) for name in names], F.max("changed").alias("changed"))
    (new if whole else new.where("changed")).drop("changed").write.mode("overwrite").parquet(f"{sink}/batch={batch}")
    moves.unpersist()
    rows.unpersist()


def start_seller_stats(lines: DataFrame, changes: DataFrame, sink: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the table of seller statistics under ``sink`` current, every 30 seconds unless ``trigger`` says otherwise.

    ``lines`` streams the stored seller lines and ``changes`` the change feed.  They may arrive in any order, late or repeated.
    Each micro-batch writes the sellers that changed to a folder of its own, so a repeated micro-batch changes nothing.  A new
    query with the same ``checkpoint``, which also holds the line versions, goes on where the last one stopped.
    """
    versions, table = f"{checkpoint.rstrip('/')}/line-versions", sink.rstrip("/")
    return (line_versions(lines, changes).writeStream.outputMode("append")
            .foreachBatch(lambda rows, batch: apply_versions(rows, batch, versions, table))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def read_seller_stats(spark: SparkSession, sink: str) -> DataFrame:
    """Current statistics of all sellers that have lines, from the table that ``start_seller_stats`` keeps."""
    rows = spark.read.schema(f"{TOTALS}, batch bigint").parquet(sink)
    latest = rows.groupBy("shopkeeper_id").agg(F.max_by(F.struct("total_orders", *SUMS), "batch").alias("v")).select(
        "shopkeeper_id", "v.*").where("lines_n > 0")
    revenue = (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    return latest.select("shopkeeper_id", "total_orders", revenue.alias("total_revenue"), "items_sold",
                         ratio6(revenue, F.col("total_orders")).alias("avg_order_value"), *STATUS_COLUMNS)


def line_stream(spark: SparkSession, path: str) -> DataFrame:
    """The stored seller lines, one Parquet file or a folder of them, as a stream."""
    path = path.rstrip("/")
    # A stream takes a single file only by a pattern; this one matches nothing else.
    return spark.readStream.schema(S.SHOPKEEPER_ORDERS.schema).parquet(f"{path[:-1]}[{path[-1]}]")


def change_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The change feed folder as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(S.LINE_CHANGES.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)
