from bazaar.operators import dashboard
from bazaar.sources.tables import Shop


def test_second_page_follows_the_first(spark, sf001):
    shop = Shop.load(spark, sf001)
    both = {r["shopkeeper_id"]: r for r in dashboard.seller_dashboard(shop, page_size=6).collect()}
    second = {r["shopkeeper_id"]: r for r in dashboard.seller_dashboard(shop, page_size=3, page=2).collect()}
    assert second.keys() == both.keys()
    for name in ("orders", "next_actions"):
        assert any(r[name] for r in second.values())
        for seller, r in second.items():
            assert r[name] == both[seller][name][3:]
            assert r[f"{name}_total"] == both[seller][f"{name}_total"]
