"""Checkout of many carts at once, equal to serving the requests one by one in seq order.

Only a buyer's first valid checkout has to be decided.  If it is placed, the
cart is empty for the later ones.  If it is refused, they are refused too,
since the cart stays as it is and stock only falls.  So each cart line is
looked at once, however often its buyer tries again.

A cart is all or nothing, and a rejected cart takes no stock, so a single
running sum of demand would reject too many.  Admission works in rounds over
the undecided requests; each round is a handful of windowed aggregates:

* a request is **rejected** when one of its lines exceeds the product's stock
  less the units of earlier *placed* requests (that figure only shrinks, so
  the decision is final);
* it is **placed** when every line fits within stock less the units of every
  earlier request not yet rejected.

Demand before a line is a running sum per product.  It is computed by ranges
of seq (``preceding_sums``), so a product that appears in a large share of
the carts is spread over many tasks rather than one window partition.

The earliest undecided request always settles, so the rounds reach the serial
answer; in practice a few rounds settle everything.  Each round's state is
cut to reliable storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import cents, net_price
from bazaar.functions.text import blank
from bazaar.functions.windows import preceding_agg, preceding_sums
from bazaar.operators.ingest import assign_ids
from bazaar.operators.requests import requests_for
from bazaar.session import cut_lineage
from bazaar.sources import schemas as S
from bazaar.sources.tables import Shop


def _cart_of_buyers(shop: Shop) -> DataFrame:
    """Cart lines that have a product row, with the product's stock, price and seller (NULL quantity as 0)."""
    p = shop.products.select(F.col("p_id").alias("product_id"),
                             F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("stock"),
                             "price", "discount", F.col("shopkeeper_id"))
    return shop.cart.select("customer_id", "product_id", F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity")) \
        .join(p, "product_id", "inner")


def _static(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """(requests with their static outcome, cart lines of each buyer at the first request that needs admission)."""
    r = requests_for(shop, "checkout", fields=["shipping_address"]).select(
        "seq", "ts", F.col("actor_id").alias("customer_id"), "ok", "shipping_address")
    lines = _cart_of_buyers(shop)
    sizes = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    r = r.join(sizes, "customer_id", "left")
    static = (F.when(~F.col("ok"), "bad_request")
              .when(blank(F.col("shipping_address")), "missing_address")
              .when(F.col("_n").isNull(), "empty_cart"))
    r = r.withColumn("static", static)
    first = r.filter(F.col("static").isNull()).groupBy("customer_id").agg(F.min("seq").alias("seq"))
    return r, first.join(lines, "customer_id")


def _round(req: DataFrame, lines: DataFrame) -> DataFrame:
    """One admission round over all requests: returns requests with an updated ``state``."""
    l = preceding_sums(lines.join(req.select("seq", "state"), "seq"), "product_id", "seq", {
        "_placed": F.when(F.col("state") == "P", F.col("quantity")),
        "_live": F.when(F.col("state").isin("U", "P"), F.col("quantity"))})
    verdict = (l.withColumn("_no", F.col("quantity") > F.col("stock") - F.col("_placed"))
               .withColumn("_yes", F.col("quantity") <= F.col("stock") - F.col("_live"))
               .groupBy("seq").agg(F.bool_or("_no").alias("_no"), F.bool_and("_yes").alias("_yes")))
    nxt = (F.when(F.col("state") != "U", F.col("state"))
           .when(F.col("_no"), "R")
           .when(F.col("_yes"), "P")
           .otherwise("U"))
    return req.join(verdict, "seq", "left").withColumn("state", nxt).drop("_no", "_yes")


BEFORE_ALL = -(1 << 62)


def _short_lines(refused: DataFrame, lines: DataFrame, sold: DataFrame) -> DataFrame:
    """Per refused request (``seq``, ``customer_id``) the smallest product of its cart that does not fit.

    ``lines`` are the carts of these buyers and ``sold`` the units of each placed request and product.  Stock only falls, so
    every line has one moment from which on it does not fit: the sale that brings the units sold above what the line can
    spare.  It is looked up among the product's sales by their running sum.
    """
    spare = F.col("stock") - F.col("quantity")
    taken = preceding_sums(sold, "product_id", "seq", {"_before": F.col("units")})
    # Sales stand at even places and lines at odd ones, so that only larger sums count.
    places = (taken.select("product_id", ((F.col("_before") + F.col("units")) * 2).alias("place"), F.col("seq").alias("sale"))
              .unionByName(lines.select("product_id", (spare * 2 + 1).alias("place"), F.lit(None).cast("bigint").alias("sale")))
              .groupBy("product_id", "place").agg(F.min("sale").alias("sale")))
    after = preceding_agg(places, "product_id", "place", {"since": F.col("sale")}, "min", following=True)
    since = F.when(spare < 0, F.lit(BEFORE_ALL)).otherwise(F.col("since"))
    short = (lines.withColumn("place", spare * 2 + 1).join(after.select("product_id", "place", "since"),
                                                           ["product_id", "place"])
             .withColumn("since", since).filter(F.col("since").isNotNull())
             .groupBy("customer_id", F.col("since").alias("seq"))
             .agg(F.min(F.struct("product_id", "quantity", "stock")).alias("line")))
    timeline = short.withColumn("asks", F.lit(False)).unionByName(
        refused.select("customer_id", "seq", F.lit(True).alias("asks")), allowMissingColumns=True)
    worst = preceding_agg(timeline, "customer_id", "seq", {"worst": F.col("line")}, "min").filter("asks").select(
        "seq", "worst.*")
    # What earlier placed requests left of that product.
    probes = worst.withColumn("units", F.lit(None).cast("bigint")).unionByName(sold, allowMissingColumns=True)
    return preceding_sums(probes, "product_id", "seq", {"_sold": F.col("units")}).filter(F.col("units").isNull()).select(
        "seq", "product_id", (F.col("stock") - F.col("_sold")).alias("available"), F.col("quantity").alias("requested"))


def admit(shop: Shop) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide every checkout request: (requests with ``outcome``, cart lines of placed requests, what was short).

    Outcomes: bad_request, missing_address, empty_cart, insufficient_stock,
    placed.  For each request with insufficient_stock, the last frame has the
    smallest product that does not fit (``product_id``), ``available``, its
    stock less earlier placed units, and ``requested``, the cart quantity.
    """
    r, lines = _static(shop)
    lines = cut_lineage(lines)
    req = cut_lineage(lines.select("seq", "customer_id").distinct().withColumn("state", F.lit("U")))
    before = None
    while undecided := req.filter(F.col("state") == "U").count():
        if undecided == before:
            raise RuntimeError("a round of checkout admission settled no request")
        before, req = undecided, cut_lineage(_round(req, lines))
    first = req.select("customer_id", F.col("seq").alias("_first"), "state")
    outcome = (F.when(F.col("static").isNotNull(), F.col("static"))
               .when(F.col("state") == "R", "insufficient_stock")
               .when(F.col("seq") == F.col("_first"), "placed")
               .otherwise("empty_cart"))
    decided = cut_lineage(r.join(first, "customer_id", "left").select(
        "seq", "ts", "customer_id", "shipping_address", outcome.alias("outcome")))
    states = lines.join(req.select("seq", "state"), "seq")
    placed = states.filter(F.col("state") == "P").drop("state")
    sold = placed.groupBy("product_id", "seq").agg(F.sum("quantity").cast("bigint").alias("units"))
    short = _short_lines(decided.filter(F.col("outcome") == "insufficient_stock"),
                         states.filter(F.col("state") == "R").drop("seq", "state"), sold)
    return decided, placed, short


def checkout_admit(shop: Shop) -> DataFrame:
    out, _, short = admit(shop)
    return out.join(short, "seq", "left").select(
        "seq", "outcome", "product_id", F.col("available").cast("bigint").alias("available"),
        F.col("requested").cast("int").alias("requested"))


def checkout(shop: Shop, with_tables: bool = True) -> tuple[DataFrame, DataFrame, Shop | None]:
    """Check out carts in seq order: (outcomes, priced lines of new orders, new snapshot).

    Placed requests get ``ORD`` ids after the largest existing suffix.  Each
    line is priced at the product's current net price; unit price, line
    subtotal and the order total are each rounded half up to cents on their
    own.  Stock is reduced, the carts emptied, and one ``Order placed`` event
    logged per order.  ``with_tables=False`` skips building the new snapshot
    (whose id numbering cuts lineage eagerly) when only outcomes are wanted.
    """
    out, placed, _ = admit(shop)
    orders = assign_ids(shop.order_headers, out.filter(F.col("outcome") == "placed").select(
        "seq", "ts", "customer_id", "shipping_address"), "order", ["seq"], out="order_id")
    net = net_price("price", "discount")
    # The outcomes and six tables read the priced lines.
    priced = cut_lineage(placed.join(orders.select("seq", "order_id", "ts"), "seq")
              .select("seq", "ts", "order_id", "product_id", "customer_id", "shopkeeper_id", "quantity",
                      (net * F.col("quantity")).alias("_amount"),
                      cents(net).alias("unit_price"), cents(net * F.col("quantity")).alias("subtotal")))
    totals = priced.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("items_count"),
                                       cents(F.sum("_amount")).alias("total_amount"))
    outcomes = out.join(orders.select("seq", "order_id"), "seq", "left").join(totals, "seq", "left").select(
        "seq", "outcome", "order_id", "items_count", "total_amount")
    if not with_tables:
        return outcomes, priced, None
    headers = orders.join(totals, "seq").select(
        "order_id", "customer_id", "total_amount", F.lit("pending").alias("status"),
        F.lit("pending").alias("payment_status"), "shipping_address", F.col("ts").alias("created_at"))
    items = assign_ids(shop.order_items, priced, "order_item", ["seq", "product_id"], out="order_item_id")
    seller_lines = assign_ids(shop.shopkeeper_orders, priced, "seller_line", ["seq", "product_id"], out="id")
    events = assign_ids(shop.order_status_history, orders.select(
        "seq", "order_id", F.lit(None).cast("string").alias("shopkeeper_id"), F.lit("pending").alias("status"),
        F.lit("Order placed").alias("note"), F.lit("system").alias("updated_by"), F.col("ts").alias("created_at")),
        "history", ["seq"], out="history_id")
    sold = priced.groupBy(F.col("product_id").alias("p_id")).agg(F.sum("quantity").alias("_sold"))
    products = (shop.products.join(sold, "p_id", "left")
                .withColumn("quantity", F.when(F.col("_sold").isNull(), F.col("quantity"))
                            .otherwise((F.coalesce(F.col("quantity"), F.lit(0)) - F.col("_sold")).cast("int")))
                .select(*S.PRODUCTS.names))
    emptied = placed.select("customer_id").distinct()
    new = shop.with_tables(
        order_headers=shop.order_headers.unionByName(headers.select(*S.ORDER_HEADERS.names)),
        order_items=shop.order_items.unionByName(items.select(*S.ORDER_ITEMS.names)),
        shopkeeper_orders=shop.shopkeeper_orders.unionByName(seller_lines.select(
            "id", "order_id", "product_id", "shopkeeper_id", "customer_id", "quantity", "unit_price", "subtotal",
            F.lit("pending").alias("status"), F.col("ts").alias("created_at"))),
        order_status_history=shop.order_status_history.unionByName(events.select(*S.ORDER_STATUS_HISTORY.names)),
        products=products,
        cart=shop.cart.join(emptied, "customer_id", "left_anti"))
    return outcomes, priced, new


def order_lines(priced: DataFrame) -> DataFrame:
    """The lines of the new orders, as ``checkout`` priced them."""
    return priced.select("order_id", "product_id", "customer_id", "shopkeeper_id", "quantity", "unit_price",
                         "subtotal")


def stock_changes(shop: Shop, placed: DataFrame) -> DataFrame:
    """Old and new stock of every listing in the placed lines."""
    sold = placed.groupBy(F.col("product_id").alias("p_id")).agg(F.sum("quantity").cast("bigint").alias("sold"))
    return (shop.products.select("p_id", F.col("quantity").alias("old_stock")).join(sold, "p_id")
            .select("p_id", "old_stock", "sold",
                    (F.coalesce(F.col("old_stock"), F.lit(0)) - F.col("sold")).cast("bigint").alias("new_stock")))


def checkout_orders(shop: Shop) -> DataFrame:
    return order_lines(checkout(shop, with_tables=False)[1])


def checkout_settle(shop: Shop) -> DataFrame:
    return stock_changes(shop, admit(shop)[1])


def checkout_batch(shop: Shop) -> DataFrame:
    outcomes, _, _ = checkout(shop, with_tables=False)
    return outcomes
