"""Sinks round-trip exactly: appends add copies, overwrite keeps one, JSON documents parse back."""

import json
import os
import tempfile
from decimal import Decimal
from bazaar.sources import sinks
from bazaar.sources.tables import Shop, load_table, table_path
from compare import spark_rows


def shop_of(spark, scale="sf0.001"):
    return Shop.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))


def test_write_table_appends_and_overwrites(spark):
    rows = shop_of(spark).order_status_history
    target = os.path.join(tempfile.mkdtemp(prefix="sink-", dir="/tmp"), "history")
    once = sinks.write_table(rows, target)
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(rows), key=repr)
    assert once.schema == rows.schema
    assert sinks.write_table(rows, target).count() == 2 * rows.count()
    assert sinks.write_table(rows, target, mode="overwrite").count() == rows.count()


def test_export_json_keeps_nulls_and_values(spark):
    headers = shop_of(spark, "odd").order_headers
    docs = {r["order_id"]: json.loads(r["doc"]) for r in sinks.export_json(headers, key="order_id").collect()}
    for r in headers.collect():
        d = docs[r["order_id"]]
        assert set(d) == set(headers.columns)
        assert d["shipping_address"] == r["shipping_address"]
        assert (d["total_amount"] is None) == (r["total_amount"] is None)
        if r["total_amount"] is not None:
            assert Decimal(str(d["total_amount"])) == r["total_amount"]


def test_load_table_fills_declared_defaults(spark):
    src = shop_of(spark).products.drop("quantity", "discount", "created_at")
    folder = os.path.join(tempfile.mkdtemp(prefix="load-", dir="/tmp"), "products.json")
    src.write.json(folder)
    df = load_table(spark, "products", folder, "json", now="2025-01-01 00:00:00")
    got = df.select("quantity", "discount", "created_at").distinct().collect()
    assert len(got) == 1 and got[0]["quantity"] == 0 and got[0]["discount"] == 0
    assert str(got[0]["created_at"]) == "2025-01-01 00:00:00"
