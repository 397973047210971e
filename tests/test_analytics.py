import pytest

from bazaar.operators import analytics
from bazaar.sources.tables import Shop

ORDERED = {"category_sales": True, "daily_stats": True, "top_products": True, "top_customers": True,
           "top_sellers": True, "top_sellers_fanout": True}


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return Shop.load(spark, sf001)


@pytest.mark.parametrize("days", [{}, {"start": "2024-02-01", "end": "2024-06-30"}])
def test_approximate_category_orders_stay_within_five_percent(shop, tmp_path, days):
    analytics.category_sketches(shop).write.parquet(f"{tmp_path}/sketches")
    sketches = shop.products.sparkSession.read.parquet(f"{tmp_path}/sketches")
    exact = {r["category"]: r for r in analytics.category_sales(shop, **days).collect()}
    approx = {r["category"]: r for r in analytics.category_sales_approx(sketches, **days).collect()}
    assert exact.keys() == approx.keys()
    for cat, e in exact.items():
        a = approx[cat]
        assert (a["items_sold"], a["total_revenue"]) == (e["items_sold"], e["total_revenue"])
        assert abs(a["orders_count_approx"] - e["orders_count"]) <= 0.05 * e["orders_count"]
        if e["orders_count"] == 1:
            assert a["orders_count_approx"] == 1
