"""Order detail pages: header fields, counts and every nested line, flattened and compared with SQL."""

import pytest
from pyspark.sql import functions as F

from bazaar.operators import orders
from bazaar.sources.tables import Shop
from compare import assert_same

SELLER_DETAIL = """
SELECT o.shopkeeper_id, o.order_id, h.status, h.payment_status, h.total_amount,
       (SELECT COUNT(*) FROM shopkeeper_orders x WHERE x.shopkeeper_id = o.shopkeeper_id AND x.order_id = o.order_id) AS items_count,
       (SELECT CAST(SUM(subtotal) AS DECIMAL(20,2)) FROM shopkeeper_orders x
         WHERE x.shopkeeper_id = o.shopkeeper_id AND x.order_id = o.order_id) AS seller_total,
       c.full_name AS customer_name, o.id, p.pname, o.quantity, o.subtotal, o.status AS line_status
FROM shopkeeper_orders o
JOIN order_headers h ON h.order_id = o.order_id
LEFT JOIN customers c ON c.id = h.customer_id
LEFT JOIN products p ON p.p_id = o.product_id
"""

CUSTOMER_DETAIL = """
WITH keys AS (SELECT order_id, customer_id FROM order_headers
              UNION SELECT order_id, 'C11111' FROM order_headers)
SELECT h.order_id, h.customer_id, h.status,
       (SELECT COUNT(*) FROM order_items i JOIN products p ON p.p_id = i.product_id WHERE i.order_id = h.order_id) AS items_count,
       i.order_item_id, p.pname, p.category, i.quantity, i.subtotal
FROM keys k JOIN order_headers h ON h.order_id = k.order_id AND h.customer_id = k.customer_id
JOIN order_items i ON i.order_id = h.order_id JOIN products p ON p.p_id = i.product_id
"""


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return Shop.load(spark, sf001)


def test_seller_order_detail_lines(shop, duck001):
    d = orders.seller_order_detail(shop)
    flat = d.select("shopkeeper_id", "order_id", "status", "payment_status", "total_amount", "items_count",
                    "seller_total", "customer_name", F.explode("lines").alias("l")).select(
        "shopkeeper_id", "order_id", "status", "payment_status", "total_amount", "items_count", "seller_total",
        "customer_name", "l.id", "l.pname", "l.quantity", "l.subtotal", F.col("l.status").alias("line_status"))
    assert_same(flat, duck001, SELLER_DETAIL)


def test_customer_order_detail_lines_and_ownership(shop, duck001):
    h = shop.order_headers.select("order_id", "customer_id")
    keys = h.unionByName(h.select("order_id", F.lit("C11111").alias("customer_id")))
    d = orders.customer_order_detail(shop, keys)
    flat = d.select("order_id", "customer_id", "status", "items_count", F.explode("lines").alias("l")).select(
        "order_id", "customer_id", "status", "items_count", "l.order_item_id", "l.pname", "l.category",
        "l.quantity", "l.subtotal")
    assert_same(flat, duck001, CUSTOMER_DETAIL)
    assert d.count() == shop.order_headers.count()
    sorted_ok = d.select(F.expr("lines = array_sort(lines)").alias("s")).filter(~F.col("s")).count()
    assert sorted_ok == 0
