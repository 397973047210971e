"""The seller dashboard, refreshed for every seller at once.

One row per seller: the statistics tile, the five newest listings, one page of
orders with the total count, and the work queue of orders awaiting the seller's
next step (count plus the same page).  Every list is cut to a fixed
length with a per-seller ``row_number`` limit before it is collected, so a
seller with a very large share of the orders never gathers them into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators import analytics, catalog, orders
from bazaar.sources.tables import Shop


def _page(df: DataFrame, order: list, page: int, size: int, fields: list[str], name: str) -> DataFrame:
    """Per seller: page ``page``, from 1 on, of ``size`` rows by ``order`` as an array, plus the total row count."""
    w = Window.partitionBy("shopkeeper_id").orderBy(*order)
    rows = (df.withColumn("_pos", F.row_number().over(w))
            .filter(F.col("_pos").between((page - 1) * size + 1, page * size))
            .groupBy("shopkeeper_id")
            .agg(F.array_sort(F.collect_list(F.struct("_pos", *fields))).alias(name)))
    counts = df.groupBy("shopkeeper_id").agg(F.count(F.lit(1)).alias(f"{name}_total"))
    return counts.join(rows, "shopkeeper_id", "left").withColumn(
        name, F.transform(name, lambda s: s.dropFields("_pos")))


def seller_dashboard(shop: Shop, recent: int = 5, page_size: int = 10, page: int = 1) -> DataFrame:
    """Dashboard data for every seller: stats, recent listings, and a page of orders and of next actions."""
    stats = analytics.seller_stats(shop)
    listing = (catalog.recent_seller_products(shop, recent)
               .groupBy("shopkeeper_id")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "p_id", "pname", "quantity", "price")))
                    .alias("recent_products")))
    so = orders.seller_order_rows(shop)
    newest = [F.col("created_at").desc_nulls_last(), F.asc("order_id")]
    order_page = _page(so, newest, page, page_size,
                       ["order_id", "overall_status", "created_at", "customer_name", "total_quantity",
                        "shopkeeper_total"], "orders")
    nxt = F.lit(None).cast("string")
    for cur, to in orders.NEXT_STATUS.items():
        nxt = F.when(F.col("overall_status") == cur, F.lit(to)).otherwise(nxt)
    queue = so.withColumn("next_status", nxt).filter(F.col("next_status").isNotNull())
    action_page = _page(queue, newest, page, page_size, ["order_id", "overall_status", "next_status"],
                        "next_actions")
    empty_orders = F.array().cast(order_page.schema["orders"].dataType.simpleString())
    empty_actions = F.array().cast(action_page.schema["next_actions"].dataType.simpleString())
    return (stats.join(listing, "shopkeeper_id", "left")
            .join(order_page, "shopkeeper_id", "left")
            .join(action_page, "shopkeeper_id", "left")
            .select(F.struct(*[c for c in stats.columns if c != "shopkeeper_id"]).alias("stats"), "*")
            .select("shopkeeper_id", "stats",
                    F.coalesce("recent_products", F.array().cast(listing.schema["recent_products"].dataType
                                                                 .simpleString())).alias("recent_products"),
                    F.coalesce("orders_total", F.lit(0)).cast("bigint").alias("orders_total"),
                    F.coalesce("orders", empty_orders).alias("orders"),
                    F.coalesce("next_actions_total", F.lit(0)).cast("bigint").alias("next_actions_total"),
                    F.coalesce("next_actions", empty_actions).alias("next_actions")))
