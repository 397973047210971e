"""The seller-stats stream ends where the batch merge ends, across several micro-batches and a restart."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bazaar.sources import schemas as S
from bazaar.sources.tables import Shop, table_path
from bazaar.streaming.seller_stats import (change_stream, line_stream, merge_line_changes, read_seller_stats,
                                           start_seller_stats, stats_from_lines)
from compare import norm


def collect(df):
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def run_stream(spark, table, feed, work):
    query = start_seller_stats(line_stream(spark, table), change_stream(spark, os.path.join(feed, "*"), max_files=1),
                               os.path.join(work, "stats"), os.path.join(work, "checkpoint"), {"availableNow": True})
    query.awaitTermination()
    return read_seller_stats(spark, os.path.join(work, "stats"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_equals_batch_after_restart_and_replay(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    shop, work = Shop.load(spark, folder), tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    table, feed, changes = table_path(folder, "shopkeeper_orders"), os.path.join(work, "feed"), shop.line_changes
    # The higher half of the changes first: every row of the second delivery is late.
    cut = changes.agg(F.percentile_approx("change_seq", 0.5)).first()[0]
    changes.filter(F.col("change_seq") > cut).repartition(2).write.parquet(os.path.join(feed, "part1"))
    run_stream(spark, table, feed, work)
    # A new query goes on with the new files only; some rows come once more.
    changes.filter((F.col("change_seq") <= cut) | (F.col("change_seq") % 3 == 0)).write.parquet(os.path.join(feed, "part2"))
    want = collect(stats_from_lines(merge_line_changes(shop.shopkeeper_orders, changes)))
    assert collect(run_stream(spark, table, feed, work)) == want
    # Forget that the last micro-batch ended, as after a crash: it runs again and changes nothing.
    commits = os.path.join(work, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.rename(os.path.join(commits, name), os.path.join(work, f"commit-{name}"))
    assert collect(run_stream(spark, table, feed, work)) == want
    assert os.path.exists(os.path.join(commits, str(last)))


def test_state_is_read_from_the_last_whole_one_on(spark, monkeypatch):
    from bazaar.streaming import seller_stats

    monkeypatch.setattr(seller_stats, "FULL_EVERY", 2)
    work = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    # Made-up lines that change seller, order and status; later micro-batches bring older changes too.
    line = lambda seq, i: (i, f"ORD{(i + seq) % 7}", "P1", f"S{(i * seq) % 4}", "C1", i % 5 + 1, Decimal(2), Decimal(2 * (i % 5 + 1)),
                           ("pending", "shipped", None)[seq % 3], None)
    schema = S.SHOPKEEPER_ORDERS.schema
    stored = spark.createDataFrame([line(0, i) for i in range(20)], schema)
    changes = spark.createDataFrame([(*line(seq, seq * 5 % 23), seq) for seq in range(1, 60)],
                                    StructType([*schema.fields, StructField("change_seq", LongType())]))
    rows = seller_stats.line_versions(stored, changes)
    for batch in range(5):
        part = rows.where(F.when(F.col("change_seq") < 0, 0).otherwise(F.col("change_seq") * 2 % 5) == batch)
        seller_stats.apply_versions(part, batch, f"{work}/versions", f"{work}/stats")
    want = collect(stats_from_lines(merge_line_changes(stored, changes)))
    assert collect(read_seller_stats(spark, f"{work}/stats")) == want
    # The fifth micro-batch wrote everything: one version of each line, and every seller.
    lines = spark.read.parquet(f"{work}/versions/batch=4")
    assert lines.count() == rows.select("id").distinct().count()
    assert spark.read.parquet(f"{work}/stats/batch=4").where("lines_n > 0").count() == len(want)


def test_merge_is_idempotent(spark):
    shop = Shop.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    once = merge_line_changes(shop.shopkeeper_orders, shop.line_changes)
    twice = merge_line_changes(once, shop.line_changes)
    assert collect(once) == collect(twice)


def test_written_merge_records_the_applied_seq_and_skips_it_on_rerun(spark):
    from bazaar.streaming.seller_stats import read_merged_lines, write_merged_lines

    shop = Shop.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    base = os.path.join(tempfile.mkdtemp(prefix="merge-", dir="/tmp"), "lines")
    changes = shop.line_changes
    top = changes.agg(F.max("change_seq")).first()[0]
    assert write_merged_lines(shop.shopkeeper_orders, changes, base) == top
    first = read_merged_lines(spark, base)
    assert collect(first.drop("change_seq")) == collect(merge_line_changes(shop.shopkeeper_orders, changes)
                                                        .drop("change_seq"))
    # A rerun with the same feed finds nothing above the recorded seq and keeps the same lines.
    assert write_merged_lines(first, changes, base) == top
    assert collect(read_merged_lines(spark, base)) == collect(first)


def test_late_changes_and_later_calls_keep_all_changes(spark):
    from bazaar.streaming.seller_stats import read_merged_lines, write_merged_lines

    shop = Shop.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    base = os.path.join(tempfile.mkdtemp(prefix="merge-", dir="/tmp"), "lines")
    changes = shop.line_changes
    # The higher half first: every row of the second delivery is late.  Both calls pass the original table.
    middle = changes.approxQuantile("change_seq", [0.5], 0.0)[0]
    write_merged_lines(shop.shopkeeper_orders, changes.where(F.col("change_seq") > middle), base)
    write_merged_lines(shop.shopkeeper_orders, changes.where(F.col("change_seq") <= middle), base)
    assert collect(read_merged_lines(spark, base)) == collect(merge_line_changes(shop.shopkeeper_orders, changes))
