"""Carts and orders as buyers and sellers see them, for every account at once.

A page that one buyer or seller would load becomes a frame keyed by that
account; the optional ``customer`` / ``seller`` argument filters it to one.
Lines are pre-aggregated per order before they meet the headers, so each join
sees one row per key on at least one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import net_price
from bazaar.functions.text import contains_literal
from bazaar.sources.tables import Shop


def cart_lines(shop: Shop, customer: str | None = None) -> DataFrame:
    """Cart rows priced at current product prices, newest first.

    Rows of missing products are dropped.  ``final_price`` and ``subtotal``
    are exact and unrounded (``decimal(20,6)`` and ``decimal(31,6)``).
    """
    cart = shop.cart
    if customer is not None:
        cart = cart.filter(F.col("customer_id") == F.lit(customer))
    products = shop.products.select(F.col("p_id").alias("product_id"), "pname", "price", "discount", "category",
                                    F.col("quantity").alias("available_stock"), "image")
    final_price = net_price("price", "discount")
    return (cart.join(products, "product_id", "inner")
            .select("cart_id", "customer_id", "product_id", "quantity", "added_at", "pname", "price", "discount",
                    "category", "available_stock",
                    final_price.cast("decimal(20,6)").alias("final_price"),
                    (final_price * F.col("quantity")).cast("decimal(31,6)").alias("subtotal"),
                    F.concat(F.lit("/uploads/"), F.col("image")).alias("image_url"))
            .orderBy(F.desc("added_at"), F.asc("cart_id")))


def cart_summary(shop: Shop, customer: str | None = None) -> DataFrame:
    """Per buyer: units, amount at current prices (unrounded) and lines; zeros for an empty cart."""
    lines = cart_lines(shop, customer)
    per = (lines.groupBy("customer_id")
           .agg(F.sum("quantity").alias("ti"), F.sum("subtotal").alias("ta"), F.count(F.lit(1)).alias("ic")))
    buyers = shop.customers.select(F.col("id").alias("customer_id"))
    if customer is not None:
        buyers = buyers.filter(F.col("customer_id") == F.lit(customer))
    return buyers.join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("ti"), F.lit(0)).cast("bigint").alias("total_items"),
        F.coalesce(F.col("ta"), F.lit(0)).cast("decimal(38,6)").alias("total_amount"),
        F.coalesce(F.col("ic"), F.lit(0)).cast("bigint").alias("items_count"))


def cart_count(shop: Shop, customer: str | None = None) -> DataFrame:
    """Cart badge: units in each buyer's cart, with no product lookup; 0 when empty."""
    per = shop.cart.groupBy("customer_id").agg(F.sum("quantity").alias("n"))
    buyers = shop.customers.select(F.col("id").alias("customer_id"))
    if customer is not None:
        buyers = buyers.filter(F.col("customer_id") == F.lit(customer))
    return buyers.join(per, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))


def _line_counts(shop: Shop) -> DataFrame:
    return shop.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items_count"))


def customer_order_history(shop: Shop, customer: str | None = None) -> DataFrame:
    """Every order header with its line count and the buyer's total number of orders, newest first.

    The per-buyer order count is an aggregate joined back rather than a window,
    so a buyer with a large share of the orders is combined map-side and the
    join can be split by adaptive skew handling.
    """
    h = shop.order_headers
    if customer is not None:
        h = h.filter(F.col("customer_id") == F.lit(customer))
    per_buyer = h.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders"))
    return (h.join(_line_counts(shop), "order_id", "left").join(per_buyer, "customer_id", "left")
            .select("order_id", "customer_id", "total_amount", "status", "payment_status", "shipping_address",
                    "created_at", F.coalesce(F.col("items_count"), F.lit(0)).cast("bigint").alias("items_count"),
                    F.coalesce(F.col("total_orders"), F.lit(1)).cast("bigint").alias("total_orders"))
            .orderBy(F.asc("customer_id"), F.col("created_at").desc_nulls_last(), F.asc("order_id")))


ORDER_LINE = "struct<order_item_id:bigint,product_id:string,pname:string,image:string,category:string," \
             "quantity:int,unit_price:decimal(10,2),subtotal:decimal(10,2)>"


def customer_order_detail(shop: Shop, keys: DataFrame) -> DataFrame:
    """Order pages for (order_id, customer_id) requests; only an owner's request yields a row.

    Lines whose product no longer exists are left out; ``lines`` is sorted by
    ``order_item_id`` and empty when the order has none.
    """
    keys = keys.select("order_id", "customer_id").distinct()
    owned = shop.order_headers.join(keys, ["order_id", "customer_id"], "inner")
    products = shop.products.select(F.col("p_id").alias("product_id"), "pname", "image", "category")
    lines = (shop.order_items.join(owned.select("order_id").distinct(), "order_id", "left_semi")
             .join(products, "product_id", "inner")
             .groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct("order_item_id", "product_id", "pname", "image", "category",
                                                       "quantity", "unit_price", "subtotal"))).alias("lines")))
    out = owned.join(lines, "order_id", "left")
    arr = F.coalesce(F.col("lines"), F.array().cast(f"array<{ORDER_LINE}>"))
    return out.select("order_id", "customer_id", "status", "payment_status", "total_amount", "created_at",
                      F.size(arr).cast("int").alias("items_count"), arr.alias("lines"))


def _seller_order_groups(shop: Shop, seller: str | None = None, status: str | None = None) -> DataFrame:
    lines = shop.shopkeeper_orders.select("shopkeeper_id", "order_id", "product_id", "quantity", "subtotal", "status")
    if seller is not None:
        lines = lines.filter(F.col("shopkeeper_id") == F.lit(seller))
    if status is not None and status != "" and status != "all":
        lines = lines.filter(F.col("status") == F.lit(status))
    return (lines.groupBy("shopkeeper_id", "order_id")
            .agg(F.count_distinct("product_id").alias("products_count"),
                 F.sum("quantity").alias("total_quantity"), F.sum("subtotal").alias("shopkeeper_total")))


def seller_orders(shop: Shop, seller: str | None = None, status: str | None = None) -> DataFrame:
    """The rows of ``seller_order_rows``, newest first."""
    return seller_order_rows(shop, seller, status).orderBy(
        F.col("created_at").desc_nulls_last(), F.asc("order_id"), F.asc("shopkeeper_id"))


def seller_order_rows(shop: Shop, seller: str | None = None, status: str | None = None) -> DataFrame:
    """One row per seller and order, unsorted: header, buyer contact and the seller's own quantities and total.

    The status filter tests each **line's** status before grouping.  Orders
    without a header, or whose buyer row is missing, are left out.
    """
    g = _seller_order_groups(shop, seller, status)
    h = shop.order_headers.select("order_id", F.col("status").alias("overall_status"), "payment_status",
                                  "created_at", "shipping_address", "customer_id")
    c = shop.customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"),
                              F.col("email").alias("customer_email"), F.col("mobile").alias("customer_mobile"))
    return (g.join(h, "order_id", "inner").join(c, "customer_id", "inner")
            .select("shopkeeper_id", "order_id", "overall_status", "payment_status", "created_at", "shipping_address",
                    "customer_name", "customer_email", "customer_mobile",
                    F.col("products_count").cast("bigint"), F.col("total_quantity").cast("bigint"),
                    F.col("shopkeeper_total").cast("decimal(20,2)")))


def search_seller_orders(orders: DataFrame, term: str = "") -> DataFrame:
    """Seller orders whose id, buyer name or buyer email holds ``term`` literally, ignoring case."""
    if term == "":
        return orders
    return orders.filter(contains_literal(["order_id", "customer_name", "customer_email"], term))


SELLER_LINE = "struct<id:bigint,product_id:string,pname:string,image:string,quantity:int," \
              "unit_price:decimal(10,2),subtotal:decimal(10,2),status:string>"


def seller_order_detail(shop: Shop, keys: DataFrame | None = None) -> DataFrame:
    """Order detail for a seller: header, buyer, and only that seller's lines, with counts and total.

    ``keys`` holds (shopkeeper_id, order_id) requests; by default every pair
    the seller sells into.  A pair with no line of that seller yields nothing.
    """
    products = shop.products.select(F.col("p_id").alias("product_id"), "pname", "image")
    lines = shop.shopkeeper_orders
    if keys is not None:
        lines = lines.join(keys.select("shopkeeper_id", "order_id").distinct(), ["shopkeeper_id", "order_id"],
                           "left_semi")
    g = (lines.join(products, "product_id", "left")
         .groupBy("shopkeeper_id", "order_id")
         .agg(F.count(F.lit(1)).alias("items_count"), F.sum("quantity").alias("total_quantity"),
              F.sum("subtotal").alias("seller_total"),
              F.array_sort(F.collect_list(F.struct("id", "product_id", "pname", "image", "quantity", "unit_price",
                                                   "subtotal", "status"))).alias("lines")))
    h = shop.order_headers.select("order_id", "status", "payment_status", "total_amount", "created_at",
                                  "shipping_address", "customer_id")
    c = shop.customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"),
                              F.col("email").alias("customer_email"))
    return (g.join(h, "order_id", "inner").join(c, "customer_id", "left")
            .select("shopkeeper_id", "order_id", "status", "payment_status", "total_amount", "created_at",
                    "shipping_address", "customer_name", "customer_email",
                    F.col("items_count").cast("bigint"), F.col("total_quantity").cast("bigint"),
                    F.col("seller_total").cast("decimal(20,2)"), F.col("lines").cast(f"array<{SELLER_LINE}>")))


# The next status a seller may set, keyed by the order header's status.
NEXT_STATUS = {"pending": "processing", "processing": "shipped"}


def seller_next_actions(orders: DataFrame) -> DataFrame:
    """Work queue over seller orders: the next status each order's **header** status allows."""
    nxt = F.lit(None).cast("string")
    for cur, to in NEXT_STATUS.items():
        nxt = F.when(F.col("overall_status") == cur, F.lit(to)).otherwise(nxt)
    return (orders.select("shopkeeper_id", "order_id", "overall_status", nxt.alias("next_status"))
            .filter(F.col("next_status").isNotNull()))
