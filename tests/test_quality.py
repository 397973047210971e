"""Snapshot checks on made-up tables: what they find, and that no task gets all keys."""

from pyspark.sql import functions as F

from bazaar.operators import quality
from bazaar.sources import schemas as S
from bazaar.sources.tables import Shop


def test_foreign_keys_are_joined_in_all_partitions(spark):
    def table(t, rows):
        return spark.range(rows).select(*[F.col("id").cast("string").try_cast(c.dtype).alias(c.name) for c in t.columns])

    shop = Shop.of(**{t.name: table(t, 60 if t.name == "order_items" else 50) for t in S.SHOP_TABLES})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.check_foreign_keys(shop)
        rows = {(r.table_name, r.row_key, r.column_name) for r in found.collect()}
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    columns = [column for child, column, *_ in S.FOREIGN_KEYS if child == "order_items"]
    assert rows == {("order_items", str(i), column) for i in range(50, 60) for column in columns}
    # Only the few orphans may come together in one task.
    assert plan.count("SortMergeJoin") == len(S.FOREIGN_KEYS)
    assert plan.count("AQEShuffleRead coalesced") <= 1
