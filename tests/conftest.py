import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from bazaar.sources.tables import table_path

SHOP_TABLES = ["admins", "customers", "shopkeepers", "products", "category_sizes", "cart", "order_headers",
               "order_items", "shopkeeper_orders", "order_status_history", "line_changes", "api_requests"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="bazaar-test-ckpt-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with every shop table of ``folder`` registered under its own name."""
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_views(sf001)
