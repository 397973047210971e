"""Worked answers on a tiny hand-built shop: rounding, fan-out and the three meanings of revenue.

Every row here is made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from bazaar.operators import analytics, checkout, reports
from bazaar.sources import schemas as S
from bazaar.sources.tables import Shop

T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, S.TABLES[name].schema)


@pytest.fixture(scope="module")
def shop(spark):
    sellers = [("S1", "Ann", "a@x", "1", "Shop A", "addr", "R1", None, "approved", True, T0),
               ("S2", "Bo", "b@x", "2", "Shop B", "addr", "R2", None, "pending", False, T0),
               ("S3", "Cy", "c@x", "3", "Shop C", "addr", "R3", None, "pending", False, T0)]
    products = [("P1", "Kettle", "", "Kitchen & Dining", "", 10, D("10.01"), D("33.33"), None, "S1", T0),
                ("P2", "Mug", "", "Kitchen & Dining", "", 5, D("2.50"), None, None, "S1", T0),
                ("P3", "Lamp", "", "Garden & Outdoor", "", 1, D("99.99"), D("0"), None, "S2", T0)]
    customers = [("C1", "Dee", "d@x", None, T0), ("C2", "Eve", "e@x", None, T0)]
    headers = [("ORD1", "C1", D("20.00"), "delivered", "paid", "home", T0),
               ("ORD2", "C1", D("99.99"), "cancelled", "failed", "home", T0),
               ("ORD3", "C2", D("5.00"), "pending", "pending", "home", T0)]
    items = [(1, "ORD1", "P1", 2, D("6.67"), D("13.35")), (2, "ORD1", "P2", 2, D("2.50"), D("5.00")),
             (3, "ORD2", "P3", 1, D("99.99"), D("99.99")), (4, "ORD3", "P2", 2, D("2.50"), D("5.00"))]
    lines = [(1, "ORD1", "P1", "S1", "C1", 2, D("6.67"), D("13.35"), "delivered", T0),
             (2, "ORD1", "P2", "S1", "C1", 2, D("2.50"), D("5.00"), "delivered", T0),
             (3, "ORD2", "P3", "S2", "C1", 1, D("99.99"), D("99.99"), "cancelled", T0),
             (4, "ORD3", "P2", "S1", "C2", 2, D("2.50"), D("5.00"), "pending", T0)]
    cart = [(1, "C2", "P1", 3, T0)]
    requests = [(1, T0, "POST /api/order/checkout", "C2", None, '{"shipping_address": "flat 1"}')]
    return Shop.of(shopkeepers=frame(spark, "shopkeepers", sellers), products=frame(spark, "products", products),
                   customers=frame(spark, "customers", customers), order_headers=frame(spark, "order_headers", headers),
                   order_items=frame(spark, "order_items", items),
                   shopkeeper_orders=frame(spark, "shopkeeper_orders", lines), cart=frame(spark, "cart", cart),
                   order_status_history=frame(spark, "order_status_history", []),
                   api_requests=frame(spark, "api_requests", requests))


def test_checkout_rounds_each_figure_on_its_own(shop):
    # net = 10.01 * 66.67% = 6.673667; unit 6.67; subtotal 3 * net = 20.021001 -> 20.02; total rounded once -> 20.02
    outcomes, priced, _ = checkout.checkout(shop, with_tables=False)
    line = priced.collect()[0]
    assert (line["unit_price"], line["subtotal"], line["quantity"]) == (D("6.67"), D("20.02"), 3)
    out = outcomes.collect()[0]
    assert (out["outcome"], out["total_amount"], out["items_count"]) == ("placed", D("20.02"), 1)


def test_seller_stats_counts_lines_and_keeps_null_counters_without_lines(shop):
    rows = {r["shopkeeper_id"]: r for r in analytics.seller_stats(shop).collect()}
    a = rows["S1"]
    assert (a["total_orders"], a["total_revenue"], a["items_sold"]) == (2, D("23.35"), 6)
    assert a["avg_order_value"] == D("11.675000")
    assert (a["delivered_orders"], a["pending_orders"]) == (2, 1)  # lines, not orders
    c = rows["S3"]
    assert (c["total_orders"], c["total_revenue"], c["avg_order_value"]) == (0, D("0.00"), D("0"))
    assert c["pending_orders"] is None


def test_three_meanings_of_revenue(shop):
    platform = analytics.platform_stats(shop).collect()[0]
    assert platform["total_revenue"] == D("25.00")  # headers not cancelled
    sales = {r["id"]: r["total_sales"] for r in reports.seller_sales_report(shop).collect()}
    assert sales == {"S1": D("18.35"), "S2": D("0.00"), "S3": D("0.00")}  # delivered lines only
    cats = {r["category"]: r["total_revenue"] for r in analytics.category_sales(shop).collect()}
    assert cats == {"Kitchen & Dining": D("23.35"), "Garden & Outdoor": D("99.99")}  # every status


def test_seller_leaderboard_with_and_without_fanout(shop):
    plain = {r["id"]: r["total_sales"] for r in analytics.top_sellers(shop).collect()}
    fan = {r["id"]: r["total_sales"] for r in analytics.top_sellers(shop, fanout=True).collect()}
    assert plain == {"S1": D("23.35"), "S2": D("99.99")}
    assert fan == {"S1": D("46.70"), "S2": D("99.99")}  # S1 has two listings
