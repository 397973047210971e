"""Sales analytics: category revenue, seller and platform statistics, leaderboards.

Revenue has three meanings, kept apart on purpose:

* line revenue over **all** statuses, cancelled included (``category_sales``,
  ``seller_stats``, ``daily_stats``, the leaderboards);
* header totals of orders that are **not cancelled** (``platform_stats``);
* **delivered** seller lines (``seller_sales_report`` in ``reports``).

Date parameters are optional inclusive days on the order header's
``created_at``; they become timestamp-range filters pushed into the scan.

Plan shape: lines are joined to products first (broadcast when small, a
skew-split sort-merge join otherwise), then semi-joined to headers on
``order_id``; grouping by ``(order_id, key)`` reuses that ``order_id``
partitioning, so a distinct order count costs no extra shuffle, and the final
per-key aggregate sees one pre-aggregated row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import day_range
from bazaar.functions.money import money_sum, ratio6
from bazaar.sources.tables import Shop

LINE_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")


def _headers_in_range(shop: Shop, start=None, end=None) -> DataFrame:
    headers = shop.order_headers
    cond = day_range("created_at", start, end)
    return headers if cond is None else headers.filter(cond)


def _category_lines(shop: Shop, start=None, end=None) -> DataFrame:
    """Order lines whose product and order header exist, tagged with the product category."""
    items = shop.order_items.select("order_id", "product_id", "quantity", "subtotal")
    products = shop.products.select(F.col("p_id").alias("product_id"), "category")
    headers = _headers_in_range(shop, start, end).select("order_id")
    return (items.join(products, "product_id", "inner")
            .join(headers, "order_id", "left_semi"))


def category_sales(shop: Shop, start=None, end=None) -> DataFrame:
    """Distinct orders, units and revenue per product category, highest revenue first.

    Categories are taken exactly as stored.  Lines of any status count.
    """
    per_order = (_category_lines(shop, start, end)
                 .groupBy("order_id", "category")
                 .agg(F.sum("quantity").alias("q"), F.sum("subtotal").alias("s")))
    return (per_order.groupBy("category")
            .agg(F.count("order_id").alias("orders_count"),
                 F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("items_sold"),
                 money_sum("s").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), F.asc("category")))


def category_sketches(shop: Shop, precision: int = 14) -> DataFrame:
    """Units, revenue and a mergeable sketch of the orders, per order day and category.

    This is the table to store: one row per day and category, however many orders there are.  A sketch takes up to
    ``2 ** precision`` bytes, and estimates are off by about ``1 / sqrt(2 ** precision)``.  Orders without a date have a NULL day.
    """
    days = shop.order_headers.select("order_id", F.to_date("created_at").alias("day"))
    products = shop.products.select(F.col("p_id").alias("product_id"), "category")
    lines = shop.order_items.join(products, "product_id").join(days, "order_id")
    return lines.groupBy("day", "category").agg(
        F.hll_sketch_agg("order_id", F.lit(precision)).alias("orders"), F.sum("quantity").cast("bigint").alias("items_sold"),
        F.sum("subtotal").cast("decimal(20,2)").alias("revenue"))


def category_sales_approx(sketches: DataFrame, start=None, end=None) -> DataFrame:
    """``category_sales`` with estimated order counts, from the rows of ``category_sketches`` alone.

    A date range reads only the days within it.  A category with a single order reports 1.
    """
    within = day_range("day", start, end)
    return ((sketches if within is None else sketches.filter(within)).groupBy("category")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).cast("double").alias("orders_count_approx"),
                 F.coalesce(F.sum("items_sold"), F.lit(0)).cast("bigint").alias("items_sold"),
                 money_sum("revenue").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), F.asc("category")))


def seller_measures(lines: DataFrame) -> DataFrame:
    """Per seller: distinct orders, revenue, units and per-status line counts.

    Two-level aggregation: per (seller, order) first, so a seller that owns a
    large share of the lines is spread over many tasks by its orders.
    """
    per_order = (lines.groupBy("shopkeeper_id", "order_id")
                 .agg(F.sum("subtotal").alias("s"), F.sum("quantity").alias("q"),
                      *[F.count_if(F.col("status") == st).alias(st) for st in LINE_STATUSES]))
    return (per_order.groupBy("shopkeeper_id")
            .agg(F.count("order_id").alias("total_orders"),
                 F.sum("s").alias("total_revenue"),
                 F.sum("q").alias("items_sold"),
                 *[F.sum(st).alias(f"{st}_orders") for st in LINE_STATUSES]))


def seller_stats(shop: Shop, seller: str | None = None) -> DataFrame:
    """Dashboard statistics for every seller (or one).

    ``total_orders`` counts distinct orders; revenue and units cover all line
    statuses; the five status counters count **lines**.  A seller without lines
    gets zeros for the measures and NULL counters.
    """
    sellers = shop.shopkeepers.select(F.col("id").alias("shopkeeper_id"))
    lines = shop.shopkeeper_orders.select("shopkeeper_id", "order_id", "subtotal", "quantity", "status")
    if seller is not None:
        sellers = sellers.filter(F.col("shopkeeper_id") == seller)
        lines = lines.filter(F.col("shopkeeper_id") == seller)
    m = seller_measures(lines)
    joined = sellers.join(m, "shopkeeper_id", "left")
    total_orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(20,2)")
    return joined.select(
        "shopkeeper_id",
        total_orders.alias("total_orders"),
        revenue.alias("total_revenue"),
        F.coalesce(F.col("items_sold"), F.lit(0)).cast("bigint").alias("items_sold"),
        ratio6(revenue, total_orders).alias("avg_order_value"),
        *[F.col(f"{st}_orders").cast("bigint").alias(f"{st}_orders") for st in LINE_STATUSES],
    )


def platform_stats(shop: Shop) -> DataFrame:
    """One row of headline numbers; revenue excludes cancelled orders only."""
    def metric(df: DataFrame, **aggs) -> DataFrame:
        return df.agg(*[c.cast("decimal(38,2)").alias(k) for k, c in aggs.items()]) \
            .select(F.explode(F.map_from_arrays(F.array(*[F.lit(k) for k in aggs]),
                                                F.array(*[F.col(k) for k in aggs]))).alias("metric", "value"))

    sk = shop.shopkeepers
    parts = [
        metric(sk, total_shopkeepers=F.count(F.lit(1)),
               pending_shopkeepers=F.count_if(F.col("status") == "pending"),
               approved_shopkeepers=F.count_if(F.col("status") == "approved")),
        metric(shop.customers, total_customers=F.count(F.lit(1))),
        metric(shop.products, total_products=F.count(F.lit(1))),
        metric(shop.order_headers, total_orders=F.count(F.lit(1)),
               total_revenue=F.coalesce(F.sum(F.when(F.col("status") != "cancelled", F.col("total_amount"))),
                                        F.lit(0))),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = ["total_shopkeepers", "pending_shopkeepers", "approved_shopkeepers", "total_customers",
              "total_products", "total_orders"]

    def pick(k):
        return F.max(F.when(F.col("metric") == k, F.col("value")))

    return stacked.agg(*[pick(k).cast("bigint").alias(k) for k in counts],
                       pick("total_revenue").cast("decimal(20,2)").alias("total_revenue"))


def daily_stats(shop: Shop, start=None, end=None, n: int = 30) -> DataFrame:
    """Orders, revenue (all statuses) and mean order value for the latest ``n`` days with orders."""
    headers = _headers_in_range(shop, start, end).filter(F.col("created_at").isNotNull())
    return (headers.groupBy(F.to_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("orders_count"),
                 money_sum("total_amount").alias("daily_revenue"),
                 F.avg("total_amount").cast("decimal(14,6)").alias("avg_order_value"))
            .orderBy(F.desc("date"))
            .limit(n))


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top ``n`` rows by ``order`` with a 1-based ``rank``; the window sees only ``n`` rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(shop: Shop, start=None, end=None, n: int = 10) -> DataFrame:
    """Best sellers by units, with shop name and revenue; lines of any status count."""
    headers = _headers_in_range(shop, start, end).select("order_id")
    sold = (shop.order_items.select("order_id", "product_id", "quantity", "subtotal")
            .join(headers, "order_id", "left_semi")
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("total_sold"), F.sum("subtotal").alias("total_revenue")))
    products = shop.products.select(F.col("p_id").alias("product_id"), "pname", "category", "image",
                                    F.col("shopkeeper_id"))
    sellers = shop.shopkeepers.select(F.col("id").alias("shopkeeper_id"), "shop_name")
    rows = (sold.join(products, "product_id").join(sellers, "shopkeeper_id")
            .select(F.col("product_id").alias("p_id"), "pname", "category", "image", "shop_name",
                    F.col("total_sold").cast("bigint").alias("total_sold"),
                    F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue")))
    ranked = _ranked(rows, [F.desc("total_sold"), F.asc("p_id")], n)
    return ranked.select("rank", "p_id", "pname", "category", "image", "shop_name", "total_sold",
                         "total_revenue").orderBy("rank")


def top_customers(shop: Shop, start=None, end=None, n: int = 10) -> DataFrame:
    """Customers by total spent (all statuses), with contact fields and order count."""
    spend = (_headers_in_range(shop, start, end)
             .groupBy(F.col("customer_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("orders_count"), F.sum("total_amount").alias("total_spent")))
    rows = (shop.customers.select("id", "full_name", "email", "mobile").join(spend, "id")
            .select("id", "full_name", "email", "mobile", F.col("orders_count").cast("bigint"),
                    F.col("total_spent").cast("decimal(20,2)").alias("total_spent")))
    ranked = _ranked(rows, [F.desc("total_spent"), F.asc("id")], n)
    return ranked.select("rank", "id", "full_name", "email", "mobile", "orders_count",
                         "total_spent").orderBy("rank")


def top_sellers(shop: Shop, start=None, end=None, n: int = 10, fanout: bool = False) -> DataFrame:
    """Seller leaderboard: sales counted once per line, distinct orders, all listings.

    ``fanout=True`` reproduces the inflated figure of a join on the seller
    alone: each sale counted once per listing of the seller.
    """
    lines = shop.shopkeeper_orders.select("shopkeeper_id", "order_id", "subtotal")
    if start is not None or end is not None:
        lines = lines.join(_headers_in_range(shop, start, end).select("order_id"), "order_id", "left_semi")
    per_order = lines.groupBy("shopkeeper_id", "order_id").agg(F.sum("subtotal").alias("s"))
    sales = per_order.groupBy(F.col("shopkeeper_id").alias("id")).agg(
        F.count("order_id").alias("orders_count"), F.sum("s").alias("sales"))
    listings = shop.products.groupBy(F.col("shopkeeper_id").alias("id")).agg(F.count(F.lit(1)).alias("pc"))
    rows = (shop.shopkeepers.select("id", "shop_name", "full_name", "email")
            .join(sales, "id")
            .join(listings, "id", "left")
            .withColumn("products_count", F.coalesce(F.col("pc"), F.lit(0)).cast("bigint")))
    total = F.col("sales")
    if fanout:
        total = total * F.greatest(F.col("products_count"), F.lit(1))
    rows = (rows.withColumn("total_sales", total.cast("decimal(20,2)"))
            .filter(F.col("total_sales") > 0)
            .select("id", "shop_name", "full_name", "email", F.col("orders_count").cast("bigint"),
                    "products_count", "total_sales"))
    ranked = _ranked(rows, [F.desc("total_sales"), F.asc("id")], n)
    return ranked.select("rank", "id", "shop_name", "full_name", "email", "orders_count", "products_count",
                         "total_sales").orderBy("rank")


def advanced_stats(shop: Shop, start=None, end=None) -> DataFrame:
    """The admin analytics page as one frame: five sections under one order-date range.

    Each row is ``(section, position, row)`` with the section's row as JSON,
    so the five differently-shaped results travel together.
    """
    sections = {
        "daily_stats": (daily_stats(shop, start, end), [F.desc("date")]),
        "top_products": (top_products(shop, start, end), [F.asc("rank")]),
        "top_customers": (top_customers(shop, start, end), [F.asc("rank")]),
        "top_sellers": (top_sellers(shop, start, end), [F.asc("rank")]),
        "category_sales": (category_sales(shop, start, end), [F.desc("total_revenue"), F.asc("category")]),
    }
    out = None
    for name, (df, order) in sections.items():
        part = df.select(F.lit(name).alias("section"),
                         F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                         F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
