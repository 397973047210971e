"""Change jobs write the tables they change, and jobs pass their options on."""

import os
import tempfile

import pytest

from bazaar.plans import jobs, run
from bazaar.sources.tables import Shop
from replay import replay_cart, replay_checkout


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(df):
    return [r.asDict() for r in df.collect()]


def after(spark, job, base):
    """(outcomes, names of the written tables, snapshot of them)"""
    out = os.path.join(tempfile.mkdtemp(prefix="changed-", dir="/tmp"), "tables")
    outcomes = rows(job(spark, base, out=out))
    return outcomes, {name.removesuffix(".parquet") for name in os.listdir(out)}, Shop.load(spark, out)


def test_cart_requests_write_the_cart(spark, base):
    old = Shop.load(spark, base)
    _, names, new = after(spark, jobs.cart_requests_apply, base)
    _, want = replay_cart(rows(old.api_requests), rows(old.cart), rows(old.products))
    assert names == {"cart"}
    assert {(r["customer_id"], r["product_id"]): r["quantity"] for r in rows(new.cart)} == want


def test_checkout_writes_orders_stock_carts_and_events(spark, base):
    old = Shop.load(spark, base)
    outcomes, names, new = after(spark, jobs.checkout_batch, base)
    assert names == {"order_headers", "order_items", "shopkeeper_orders", "order_status_history", "products", "cart"}
    requests = {r["seq"]: r for r in rows(old.api_requests) if r["route"] == "POST /api/order/checkout"}
    sold = {}
    replay_checkout(list(requests.values()), rows(old.cart), rows(old.products), {}, sold)
    stock = {r["p_id"]: r["quantity"] for r in rows(old.products)}
    assert {r["p_id"]: r["quantity"] for r in rows(new.products)} == {
        p: (q or 0) - sold[p] if p in sold else q for p, q in stock.items()}
    placed = {r["order_id"]: r for r in outcomes if r["outcome"] == "placed"}
    known = {r["order_id"] for r in rows(old.order_headers)}
    headers = {r["order_id"]: r for r in rows(new.order_headers) if r["order_id"] not in known}
    assert placed and headers.keys() == placed.keys()
    for order, header in headers.items():
        request = requests[placed[order]["seq"]]
        assert (header["customer_id"], header["created_at"], header["total_amount"]) == (
            request["actor_id"], request["ts"], placed[order]["total_amount"])
    events = [r for r in rows(new.order_status_history) if r["order_id"] in placed]
    assert sorted((r["order_id"], r["note"]) for r in events) == sorted((o, "Order placed") for o in placed)
    buyers = {h["customer_id"] for h in headers.values()}
    key = lambda r: r["cart_id"]
    assert sorted(rows(new.cart), key=key) == sorted(
        (r for r in rows(old.cart) if r["customer_id"] not in buyers), key=key)


def test_status_and_admin_jobs_write_only_what_they_change(spark, base):
    old = Shop.load(spark, base)
    outcomes, names, new = after(spark, jobs.update_payment_status, base)
    assert names == {"order_headers"} and new.order_headers.count() == old.order_headers.count()
    outcomes, names, new = after(spark, jobs.update_order_status, base)
    assert names == {"order_headers", "shopkeeper_orders", "order_status_history"}
    logged = new.order_status_history.count() - old.order_status_history.count()
    assert logged == sum(r["outcome"] == "updated" for r in outcomes)
    outcomes, names, new = after(spark, jobs.review_sellers, base)
    last = {}
    paths = {r["seq"]: r["path_id"] for r in rows(old.api_requests)}
    for r in sorted(outcomes, key=lambda r: r["seq"]):
        if r["affected_rows"]:
            last[paths[r["seq"]]] = r["final_status"]
    assert names == {"shopkeepers"} and last
    assert {r["id"]: r["status"] for r in rows(new.shopkeepers)} == {
        r["id"]: last.get(r["id"], r["status"]) for r in rows(old.shopkeepers)}


def test_sign_ups_and_uploads_write_their_tables(spark, base):
    old = Shop.load(spark, base)
    outcomes, names, new = after(spark, jobs.register_accounts, base)
    assert names == {"customers", "shopkeepers"}
    ids = {r["id"] for r in rows(new.customers) + rows(new.shopkeepers)}
    assert {r["account_id"] for r in outcomes if r["outcome"] == "created"} == ids - {
        r["id"] for r in rows(old.customers) + rows(old.shopkeepers)}
    outcomes, names, new = after(spark, jobs.ingest_products, base)
    assert names == {"products"}
    assert new.products.count() - old.products.count() == sum(r["outcome"] == "created" for r in outcomes)


def test_jobs_take_filters(spark, base):
    shop = Shop.load(spark, base)
    status = shop.shopkeepers.first().status
    got = {r["id"] for r in rows(jobs.seller_directory(spark, base, status=status))}
    assert got == {r["id"] for r in rows(shop.shopkeepers) if r["status"] == status}
    days = {"start": "2024-02-01", "end": "2024-02-29"}
    got = {r["order_id"] for r in rows(jobs.order_report(spark, base, **days))}
    assert got == {r["order_id"] for r in rows(shop.order_headers)
                   if r["created_at"] and days["start"] <= str(r["created_at"])[:10] <= days["end"]}


def test_command_line_passes_options(spark, base):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "found")
    run.main(["search_products", base, out, "--set", "term=no such listing"])
    assert spark.read.parquet(out).count() == 0
