"""Each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from bazaar.operators.reference_sql import available, reference_sql
from bazaar.plans import jobs
from compare import assert_same
from conftest import data_dir, duck_views

ORDERED = {"category_sales", "daily_stats", "top_products", "top_customers", "top_sellers", "top_sellers_fanout",
           "paginate"}


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, sf001, duck001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck001, reference_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql_on_odd_tables(spark, name):
    """The same comparison over a small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = data_dir("odd")
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck_views(odd), reference_sql(name), ordered=False)
