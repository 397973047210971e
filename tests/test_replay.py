"""Bulk change jobs equal serving the requests one at a time, on small and on deliberately odd tables."""

import os

import pytest

from bazaar.operators import  checkout, ingest
from bazaar.sources.tables import Shop
from replay import (expand_upload, replay_checkout, replay_signups,
                    replay_uploads, validate_upload)


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(spark, request):
    return Shop.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_checkout_equals_serial_replay(shop):
    out = checkout.checkout_batch(shop)
    got = {r["seq"]: (r["outcome"], r["total_amount"]) for r in rows(out)}
    reqs = [r for r in rows(shop.api_requests) if r["route"] == "POST /api/order/checkout"]
    want = replay_checkout(reqs, rows(shop.cart), rows(shop.products))
    assert got.keys() == want.keys()
    diff = {s: (got[s], want[s]) for s in want if got[s] != want[s]}
    assert not diff, list(diff.items())[:10]


def test_checkout_never_oversells(shop):
    settled = rows(checkout.checkout_settle(shop))
    for r in settled:
        if r["old_stock"] is not None and r["old_stock"] >= 0:
            assert r["new_stock"] >= 0, r


STATUS_ROUTES = ("PUT /api/shopkeeper/orders/:order_id/status", "PUT /api/admin/orders/:order_id/status",
                 "PUT /api/admin/orders/:order_id/payment")


def test_signups_equal_serial_replay(shop):
    out, _, _ = ingest.register_accounts(shop)
    got = {r["seq"]: (r["outcome"], r["account_id"]) for r in rows(out)}
    reqs = [r for r in rows(shop.api_requests) if r["route"] == "POST /signup"]
    want = replay_signups(reqs, rows(shop.admins), rows(shop.customers), rows(shop.shopkeepers))
    diff = {s: (got.get(s), want[s]) for s in want if got.get(s) != want[s]}
    assert got.keys() == want.keys()
    assert not diff, list(diff.items())[:10]


def test_uploads_equal_serial_replay(shop):
    out, _ = ingest.ingest_products(shop)
    got = {r["seq"]: (r["outcome"], r["p_id"], r["quantity"], r["size"]) for r in rows(out)}
    reqs = [r for r in rows(shop.api_requests) if r["route"] == "POST /add-product"]
    want = replay_uploads(reqs, rows(shop.shopkeepers), rows(shop.products))
    diff = {s: (got.get(s), want[s]) for s in want if got.get(s) != want[s]}
    assert got.keys() == want.keys()
    assert not diff, list(diff.items())[:10]


def test_listing_checks_equal_brute_force(shop):
    cats = {r["category"]: list(r["sizes"]) for r in rows(shop.category_sizes)}
    reqs = {r["seq"]: r for r in rows(shop.api_requests) if r["route"] == "POST /add-product"}
    got = {r["seq"]: list(r["problems"]) for r in rows(ingest.validate_listings(shop))}
    want = {s: validate_upload(r["body"], cats) for s, r in reqs.items()}
    diff = {s: (got.get(s), want[s]) for s in want if got.get(s) != want[s]}
    assert not diff, list(diff.items())[:10]
    variants = {}
    for r in rows(ingest.expand_size_variants(shop)):
        variants.setdefault(r["seq"], set()).add((r["size"], r["quantity"]))
    want_v = {s: expand_upload(r["body"], cats) for s, r in reqs.items()}
    want_v = {s: v for s, v in want_v.items() if v is not None}
    diff = {s: (variants.get(s), want_v[s]) for s in want_v if variants.get(s) != want_v[s]}
    assert variants.keys() == want_v.keys()
    assert not diff, list(diff.items())[:10]


def test_checkout_rejection_details_and_stock_taken(shop):
    reqs = [r for r in rows(shop.api_requests) if r["route"] == "POST /api/order/checkout"]
    details, sold = {}, {}
    replay_checkout(reqs, rows(shop.cart), rows(shop.products), details, sold)
    got = {r["seq"]: (r["product_id"], r["available"], r["requested"])
           for r in rows(checkout.checkout_admit(shop)) if r["outcome"] == "insufficient_stock"}
    assert got == details
    settled = {r["p_id"]: r["sold"] for r in rows(checkout.checkout_settle(shop))}
    assert settled == sold
