"""Plans stay JVM-side: no Python UDF and no Cartesian product in any job."""

import inspect
import os

import pytest

from bazaar.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct")
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_"))


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_product(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, (name, found)


def test_date_range_and_columns_reach_the_scan(spark):
    from bazaar.operators import analytics
    from bazaar.sources.tables import Shop

    shop = Shop.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # show whole filter lists
    try:
        df = analytics.category_sales(shop, start="2024-01-01", end="2024-03-31")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "GreaterThanOrEqual(created_at,2024-01-01T00:00)" in plan
    assert "LessThan(created_at,2024-04-01T00:00)" in plan
    # The header scan reads only the key and the order time.
    assert "ReadSchema: struct<order_id:string,created_at:timestamp_ntz>" in plan
