"""Admin reports: enriched, searchable, filterable listings of every table, plus paging.

Each report returns the whole relation sorted newest first; ``paginate`` cuts
a page out of any of them.  Filters are ANDed, and an empty value or ``all``
switches one off.  ``search`` is a case-insensitive ``LIKE '%term%'`` over
named columns, with ``%`` and ``_`` in the term acting as wildcards.

Correlated counts and sums of the original pages are written as one
pre-aggregate per child table and one left join, so each child is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import day_range, fmt_date, fmt_datetime
from bazaar.functions.text import apply_filters, exact_filter, fallback, search_any
from bazaar.sources.tables import Shop

DEFAULT_PAGE, DEFAULT_LIMIT = 1, 10


def _page_arg(value, default: int) -> int:
    """A positive page argument, else the default (zero, negative and unparsable values)."""
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return default
    return n if n > 0 else default


def paginate(df: DataFrame, order_by: list[Column], page=DEFAULT_PAGE, limit=DEFAULT_LIMIT,
             keep: list[str] | None = None) -> DataFrame:
    """One page of ``df`` sorted by ``order_by``, with page metadata on every row.

    Planned as a top-k with an offset (``TakeOrderedAndProject``), so no task
    holds more than ``page * limit`` rows; the total comes from a one-row
    count.  ``position`` is 1-based over the whole ordering.
    """
    page, limit = _page_arg(page, DEFAULT_PAGE), _page_arg(limit, DEFAULT_LIMIT)
    skip = (page - 1) * limit
    cols = keep or df.columns
    rows = df.orderBy(*order_by).offset(skip).limit(limit)
    rows = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order_by)) + F.lit(skip)).cast("bigint"))
    total = df.agg(F.count(F.lit(1)).cast("bigint").alias("total_items"))
    return (rows.crossJoin(F.broadcast(total))
            .select("position", *cols, F.lit(page).cast("int").alias("current_page"),
                    F.lit(limit).cast("int").alias("items_per_page"), "total_items",
                    F.ceil(F.col("total_items") / F.lit(limit)).cast("bigint").alias("total_pages"))
            .orderBy("position"))


def _listing_counts(shop: Shop) -> DataFrame:
    return shop.products.groupBy(F.col("shopkeeper_id").alias("id")).agg(F.count(F.lit(1)).alias("pc"))


def seller_directory(shop: Shop, search: str | None = None, status: str | None = None) -> DataFrame:
    """Every seller with listing count, join date and document name (``default-document.jpg`` when missing)."""
    s = apply_filters(shop.shopkeepers, exact_filter("status", status),
                      search_any(["full_name", "email", "shop_name", "registration_no"], search))
    return (s.join(_listing_counts(shop), "id", "left")
            .orderBy(F.desc("created_at"), F.asc("id"))
            .select("id", "full_name", "email", "mobile", "shop_name", "registration_no", "status", "verified",
                    F.coalesce(F.col("pc"), F.lit(0)).cast("bigint").alias("products_count"),
                    fmt_date("created_at").alias("created_date"),
                    fallback("citizenship_image", "default-document.jpg").alias("document")))


def seller_sales_report(shop: Shop, search: str | None = None, status: str | None = None) -> DataFrame:
    """Every seller with listing count and **delivered** sales and units; zeros when none."""
    s = apply_filters(shop.shopkeepers, exact_filter("status", status),
                      search_any(["full_name", "email", "shop_name", "registration_no", "mobile"], search))
    delivered = (shop.shopkeeper_orders.filter(F.col("status") == "delivered")
                 .groupBy(F.col("shopkeeper_id").alias("id"))
                 .agg(F.sum("subtotal").alias("ts"), F.sum("quantity").alias("isold")))
    return (s.join(_listing_counts(shop), "id", "left").join(delivered, "id", "left")
            .orderBy(F.desc("created_at"), F.asc("id"))
            .select("id", "full_name", "email", "shop_name", "status",
                    F.coalesce(F.col("pc"), F.lit(0)).cast("bigint").alias("products_count"),
                    F.coalesce(F.col("ts"), F.lit(0)).cast("decimal(20,2)").alias("total_sales"),
                    F.coalesce(F.col("isold"), F.lit(0)).cast("bigint").alias("items_sold"),
                    fmt_datetime("created_at").alias("created_at_formatted")))


def customer_value_report(shop: Shop, search: str | None = None) -> DataFrame:
    """Every buyer with orders placed, total spent (cancelled included) and last order time."""
    c = apply_filters(shop.customers, search_any(["full_name", "email", "mobile"], search))
    per = (shop.order_headers.groupBy(F.col("customer_id").alias("id"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spent"),
                F.max("created_at").alias("last_order_date")))
    return (c.join(per, "id", "left")
            .orderBy(F.desc("created_at"), F.asc("id"))
            .select("id", "full_name", "email", "mobile",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce(F.col("spent"), F.lit(0)).cast("decimal(20,2)").alias("total_spent"),
                    "last_order_date", fmt_datetime("created_at").alias("created_at_formatted")))


def stock_filter(stock: str | None) -> Column | None:
    """``out_of_stock`` (0), ``low_stock`` (1 to 10) or ``in_stock`` (over 10); None for no filter."""
    q = F.col("quantity")
    return {"out_of_stock": q == 0, "low_stock": q.between(1, 10), "in_stock": q > 10}.get(stock or "")


def stock_label(q: Column) -> Column:
    """``Out of Stock`` at 0, ``Low Stock`` up to 10 (negatives too), else ``In Stock`` (NULL too)."""
    return (F.when(q == 0, "Out of Stock").when(q <= 10, "Low Stock").otherwise("In Stock"))


def product_inventory_report(shop: Shop, search: str | None = None, category: str | None = None,
                             stock: str | None = None) -> DataFrame:
    """Every listing with its seller, distinct orders, units and revenue sold, and a stock label.

    Stock filters test the quantity, so a negative stock matches none of them.
    """
    p = apply_filters(shop.products, exact_filter("category", category),
                      stock_filter(stock),
                      search_any(["pname", "description"], search))
    sold = (shop.order_items.groupBy(F.col("product_id").alias("p_id"))
            .agg(F.count_distinct("order_id").alias("to"), F.sum("quantity").alias("tsd"),
                 F.sum("subtotal").alias("trev")))
    sellers = shop.shopkeepers.select(F.col("id").alias("shopkeeper_id"), "shop_name",
                                      F.col("full_name").alias("shopkeeper_name"),
                                      F.col("email").alias("shopkeeper_email"))
    return (p.join(sellers, "shopkeeper_id", "left").join(sold, "p_id", "left")
            .orderBy(F.desc("created_at"), F.asc("p_id"))
            .select("p_id", "pname", "category", "quantity", "price", "shop_name", "shopkeeper_name",
                    "shopkeeper_email",
                    F.coalesce(F.col("to"), F.lit(0)).cast("bigint").alias("times_ordered"),
                    F.coalesce(F.col("tsd"), F.lit(0)).cast("bigint").alias("total_sold"),
                    F.coalesce(F.col("trev"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
                    stock_label(F.col("quantity")).alias("stock_status")))


def order_report_rows(shop: Shop, search: str | None = None, status: str | None = None,
                      payment_status: str | None = None, start=None, end=None) -> DataFrame:
    """``order_report`` columns plus the header's ``created_at``, unsorted, for paging."""
    h = apply_filters(shop.order_headers, exact_filter("status", status),
                      exact_filter("payment_status", payment_status), day_range("created_at", start, end))
    c = shop.customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"),
                              F.col("email").alias("customer_email"), F.col("mobile").alias("customer_mobile"))
    items = shop.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("ic"))
    sellers = shop.shopkeeper_orders.groupBy("order_id").agg(F.count_distinct("shopkeeper_id").alias("sc"))
    j = h.join(c, "customer_id", "left")
    j = apply_filters(j, search_any(["order_id", "customer_name", "customer_email", "customer_mobile"], search))
    return (j.join(items, "order_id", "left").join(sellers, "order_id", "left")
            .select("order_id", "customer_id", "total_amount", "status", "payment_status", "customer_name",
                    "customer_email", "customer_mobile",
                    F.coalesce(F.col("ic"), F.lit(0)).cast("bigint").alias("items_count"),
                    F.coalesce(F.col("sc"), F.lit(0)).cast("bigint").alias("shopkeepers_count"),
                    fmt_date("created_at").alias("order_date"), "created_at"))


def order_report_order() -> list[Column]:
    """The order report's sort: newest first, ties by order id."""
    return [F.desc("created_at"), F.asc("order_id")]


def order_report(shop: Shop, search: str | None = None, status: str | None = None,
                 payment_status: str | None = None, start=None, end=None) -> DataFrame:
    """Every order with buyer contact, line count and number of sellers, newest first.

    Status and payment filters are exact; ``start`` and ``end`` are inclusive
    days on the order time, pushed to the scan as a timestamp range.
    """
    rows = order_report_rows(shop, search, status, payment_status, start, end)
    return rows.orderBy(*order_report_order()).drop("created_at")


def fulfilment_report(shop: Shop, search: str | None = None, seller: str | None = None,
                      status: str | None = None) -> DataFrame:
    """Every seller line with product, shop (as ``shopkeeper_name``), buyer and the order's statuses."""
    so = apply_filters(shop.shopkeeper_orders, exact_filter("shopkeeper_id", seller), exact_filter("status", status))
    p = shop.products.select(F.col("p_id").alias("product_id"), "pname")
    s = shop.shopkeepers.select(F.col("id").alias("shopkeeper_id"), F.col("shop_name").alias("shopkeeper_name"))
    c = shop.customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"))
    h = shop.order_headers.select("order_id", F.col("status").alias("order_overall_status"),
                                  F.col("payment_status").alias("order_payment_status"))
    j = (so.join(p, "product_id", "left").join(s, "shopkeeper_id", "left").join(c, "customer_id", "left")
         .join(h, "order_id", "left"))
    j = apply_filters(j, search_any(["order_id", "pname", "shopkeeper_name", "customer_name"], search))
    return (j.orderBy(F.desc("created_at"), F.asc("id"))
            .select("id", "order_id", "product_id", "shopkeeper_id", "quantity", "subtotal", "status", "pname",
                    "shopkeeper_name", "customer_name", "order_overall_status", "order_payment_status"))


def cart_report(shop: Shop) -> DataFrame:
    """Every cart row with buyer contact and product details, newest first."""
    c = shop.customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"),
                              F.col("email").alias("customer_email"))
    p = shop.products.select(F.col("p_id").alias("product_id"), "pname", "price", "discount", "image", "category")
    return (shop.cart.join(c, "customer_id", "left").join(p, "product_id", "left")
            .orderBy(F.desc("added_at"), F.asc("cart_id"))
            .select("cart_id", "customer_id", "product_id", "quantity", "customer_name", "customer_email", "pname",
                    "price", "discount", "image", "category", fmt_datetime("added_at").alias("added_at_formatted")))


def order_item_report(shop: Shop, order: str | None = None) -> DataFrame:
    """Every order line with product details, the seller's shop and person, and the order's time."""
    oi = shop.order_items
    if order is not None:
        oi = oi.filter(F.col("order_id") == F.lit(order))
    p = shop.products.select(F.col("p_id").alias("product_id"), "pname", "description", "category", "image",
                             "shopkeeper_id")
    s = shop.shopkeepers.select(F.col("id").alias("shopkeeper_id"), "shop_name",
                                F.col("full_name").alias("shopkeeper_name"))
    h = shop.order_headers.select("order_id", "created_at")
    return (oi.join(p, "product_id", "left").join(s, "shopkeeper_id", "left").join(h, "order_id", "left")
            .orderBy(F.col("created_at").desc_nulls_last(), F.asc("order_item_id"))
            .select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal", "pname",
                    "description", "category", "image", "shop_name", "shopkeeper_name", "created_at",
                    fmt_datetime("created_at").alias("created_at_formatted")))


def status_history_report(shop: Shop, order: str | None = None) -> DataFrame:
    """Every status event with the acting shop's name (NULL for system and admin events), newest first."""
    e = shop.order_status_history
    if order is not None:
        e = e.filter(F.col("order_id") == F.lit(order))
    s = shop.shopkeepers.select(F.col("id").alias("shopkeeper_id"), F.col("shop_name").alias("shopkeeper_name"))
    return (e.join(s, "shopkeeper_id", "left")
            .orderBy(F.desc("created_at"), F.asc("history_id"))
            .select("history_id", "order_id", "shopkeeper_id", "status", "note", "updated_by", "shopkeeper_name",
                    fmt_datetime("created_at").alias("created_at_formatted")))
