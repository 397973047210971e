"""Questions about the shop as a whole: what is bought together, who comes back, how fast orders move, who is one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.graphs import linked_groups
from bazaar.functions.windows import preceding_sums
from bazaar.sources.tables import Shop

#: Products of one order that one task pairs with as many others, about.
CHUNK = 500
REACHED = ("processing", "shipped", "delivered", "cancelled")


def bought_together(shop: Shop, chunk: int = CHUNK) -> DataFrame:
    """Pairs of products that one order holds, with how many orders hold both, each of them, and the lift.

    A lift above 1 means that the two are bought together more often than chance would have it.  Orders with very many
    products are cut into chunks, and every chunk meets every other one in a group of its own.
    """
    items = shop.order_items.select("order_id", "product_id").distinct()
    sizes = items.groupBy("order_id").agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks")).where("chunks > 1")
    placed = items.join(sizes, "order_id", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("product_id"), "chunks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    left = placed.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("i"), other.alias("j"))
    right = placed.select("order_id", F.col("product_id").alias("product_b"), other.alias("i"), F.col("own").alias("j"))
    pairs = left.join(right, ["order_id", "i", "j"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    orders = items.groupBy("product_id").agg(F.count("*").alias("n"))
    total = items.agg(F.count_distinct("order_id").cast("double").alias("total"))
    return (pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .crossJoin(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))


def linked_accounts(shop: Shop) -> DataFrame:
    """Accounts that share an email or phone number, directly or through other accounts, with their group.

    Emails compare without case and outer spaces, phone numbers by their last ten digits.  Accounts with the same email or
    number are linked to the first of them only, so a number that many share makes no more links than it has accounts.
    """
    tables = (("admin", shop.admins), ("customer", shop.customers), ("shopkeeper", shop.shopkeepers))
    accounts = reduce(DataFrame.union, [table.select(F.lit(role).alias("role"), "id", "email", "mobile") for role, table in tables])
    digits = F.regexp_replace(F.substring_index("mobile", "ext", 1), "[^0-9]", "")
    # The id comes first, so that the smallest node has the smallest id.
    node = F.concat("id", F.lit("\u0000"), "role")
    accounts = accounts.select(
        node.alias("node"), F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email"),
        F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))).alias("phone"))
    links = []
    for key in ("email", "phone"):
        known = accounts.where(F.col(key).isNotNull()).select("node", key)
        first = known.groupBy(key).agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
        links.append(known.join(first, key).select("a", F.col("node").alias("b")))
    groups = linked_groups(links[0].union(links[1]))
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    part = lambda column, i: F.split_part(column, F.lit("\u0000"), F.lit(i))
    return groups.join(sizes, "root").select(
        part("root", 1).alias("group_id"), part("node", 2).alias("role"), part("node", 1).alias("account_id"), "group_size")


def fulfilment_times(shop: Shop) -> DataFrame:
    """Per seller and status, how many hours after the order it was reached: median, 90th percentile and longest.

    A status counts from the first event that an admin or the seller logged.  Percentiles are exact values that occur.  They
    come from running counts over split ranges of time, so a seller with a large share of all orders is spread over many tasks.
    """
    placed = shop.order_headers.select("order_id", F.col("created_at").alias("placed_at"))
    orders = shop.shopkeeper_orders.select("shopkeeper_id", "order_id").distinct().join(placed, "order_id")
    events = shop.order_status_history.where(F.col("status").isin(*REACHED) & F.col("created_at").isNotNull())
    by_admin = events.where("updated_by = 'admin'").groupBy("order_id", "status").agg(F.min("created_at").alias("at"))
    by_seller = events.where("shopkeeper_id is not null").groupBy("shopkeeper_id", "order_id", "status").agg(
        F.min("created_at").alias("at"))
    reached = (orders.join(by_admin, "order_id").unionByName(orders.join(by_seller, ["shopkeeper_id", "order_id"]))
               .groupBy("shopkeeper_id", "order_id", "status").agg(F.min("at").alias("at"), F.min("placed_at").alias("placed_at")))
    span = "extract({} FROM at - placed_at)"
    seconds = F.expr(" + ".join(f"{span.format(part)} * {size}" for part, size in (
        ("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))))
    counts = reached.where("placed_at is not null").select(
        F.concat_ws("\u0000", "status", "shopkeeper_id").alias("key"), (seconds * 1000000).cast("bigint").alias("micros")).groupBy(
        "key", "micros").agg(F.count("*").alias("n"))
    totals = counts.groupBy("key").agg(F.sum("n").alias("total"), F.max("micros").alias("longest"))
    running = preceding_sums(counts, "key", "micros", {"before": F.col("n")}, range_width=3600 * 10 ** 6).join(totals, "key")
    upto = F.col("before") + F.col("n")
    first = lambda share: F.min(F.when(upto * 100 >= F.col("total") * share, F.col("micros"))) / (3600.0 * 10 ** 6)
    return running.groupBy("key").agg(
        F.max("total").alias("orders_count"), first(50).alias("median_hours"), first(90).alias("p90_hours"),
        (F.max("longest") / (3600.0 * 10 ** 6)).alias("max_hours")).select(
        F.split_part("key", F.lit("\u0000"), F.lit(2)).alias("shopkeeper_id"),
        F.split_part("key", F.lit("\u0000"), F.lit(1)).alias("status"), "orders_count", "median_hours", "p90_hours", "max_hours")


def buyer_retention(shop: Shop) -> DataFrame:
    """Buyers grouped by the month of their first order: how many order again in each later month, and for how much."""
    month = F.trunc("created_at", "month")
    monthly = shop.order_headers.where(F.col("created_at").isNotNull()).groupBy("customer_id", month.alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("spent"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    later = monthly.join(first, "customer_id").withColumn("months_since", (
        F.year("month") * 12 + F.month("month") - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int"))
    cells = later.groupBy("cohort_month", "months_since").agg(
        F.count("*").alias("buyers"), F.sum("orders").alias("orders_count"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "buyers", "orders_count", "revenue",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"))
