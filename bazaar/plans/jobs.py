"""Runnable jobs: each takes a Spark session and the folder holding the tables.

These are the units a scheduler or a notebook calls.  Every job opens the
snapshot under ``base`` (``<base>/<table>.parquet``), runs one operator over
the whole tables, and returns the result frame.  ``options`` are the keyword
arguments of the operator of the same name: search terms, statuses, date ranges.

Change jobs also write the tables that they change, as
``<out>/<table>.parquet``.  ``out`` must be a new folder; without it the job
takes one of its own in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import (accounts, analytics, cart, catalog, changes, checkout, dashboard, ingest, insights,
                              orders, quality, reports, request_log)
from bazaar.operators.requests import requests_for
from bazaar.session import scratch_folder
from bazaar.sources import sinks, tables
from bazaar.sources.tables import Shop
from bazaar.streaming import seller_stats as line_feed


def _shop(spark: SparkSession, base: str) -> Shop:
    return Shop.load(spark, base)


def _saved(spark: SparkSession, new: Shop, out: str | None, names: list[str] | None = None) -> None:
    """Write the changed tables of a snapshot, or those in ``names``."""
    sinks.write_snapshot(new, out or scratch_folder(spark, "changed-tables"), names or new.changed())


# Analytics ---------------------------------------------------------------

def category_sales(spark: SparkSession, base: str, **options) -> DataFrame:
    return analytics.category_sales(_shop(spark, base), **options)


def category_sales_approx(spark: SparkSession, base: str, sketches: str | None = None, **options) -> DataFrame:
    """Reads the stored day sketches in the folder ``sketches``; without one, it first makes them in a new folder."""
    if sketches is None:
        sketches = scratch_folder(spark, "category-sketches")
        analytics.category_sketches(_shop(spark, base)).write.parquet(sketches)
    return analytics.category_sales_approx(spark.read.parquet(sketches), **options)


def seller_stats(spark: SparkSession, base: str, **options) -> DataFrame:
    return analytics.seller_stats(_shop(spark, base), **options)


def platform_stats(spark: SparkSession, base: str) -> DataFrame:
    return analytics.platform_stats(_shop(spark, base))


def daily_stats(spark: SparkSession, base: str, **options) -> DataFrame:
    return analytics.daily_stats(_shop(spark, base), **options)


def top_products(spark: SparkSession, base: str, **options) -> DataFrame:
    return analytics.top_products(_shop(spark, base), **options)


def top_customers(spark: SparkSession, base: str, **options) -> DataFrame:
    return analytics.top_customers(_shop(spark, base), **options)


def top_sellers(spark: SparkSession, base: str, **options) -> DataFrame:
    return analytics.top_sellers(_shop(spark, base), **options)


def top_sellers_fanout(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_sellers(_shop(spark, base), fanout=True)


def advanced_stats(spark: SparkSession, base: str, **options) -> DataFrame:
    return analytics.advanced_stats(_shop(spark, base), **options)


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    return insights.bought_together(_shop(spark, base))


def buyer_retention(spark: SparkSession, base: str) -> DataFrame:
    return insights.buyer_retention(_shop(spark, base))


def fulfilment_times(spark: SparkSession, base: str) -> DataFrame:
    return insights.fulfilment_times(_shop(spark, base))


# Catalog -----------------------------------------------------------------

def product_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalog.product_catalog(_shop(spark, base))


def product_offers(spark: SparkSession, base: str) -> DataFrame:
    return catalog.product_offers(_shop(spark, base))


def search_products(spark: SparkSession, base: str, term: str = "kettle") -> DataFrame:
    return catalog.search_products(_shop(spark, base), term)


def seller_products(spark: SparkSession, base: str) -> DataFrame:
    return catalog.seller_products(_shop(spark, base))


def recent_seller_products(spark: SparkSession, base: str) -> DataFrame:
    return catalog.recent_seller_products(_shop(spark, base), 5)


# Accounts ----------------------------------------------------------------

def taken_emails(spark: SparkSession, base: str) -> DataFrame:
    return accounts.taken_emails(_shop(spark, base))


def resolve_accounts(spark: SparkSession, base: str) -> DataFrame:
    return accounts.resolve_accounts(_shop(spark, base))


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    return accounts.user_profiles(_shop(spark, base))


def linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    return insights.linked_accounts(_shop(spark, base))


# Carts and orders --------------------------------------------------------

def cart_lines(spark: SparkSession, base: str, **options) -> DataFrame:
    return orders.cart_lines(_shop(spark, base), **options)


def cart_summary(spark: SparkSession, base: str, **options) -> DataFrame:
    return orders.cart_summary(_shop(spark, base), **options)


def cart_count(spark: SparkSession, base: str, **options) -> DataFrame:
    return orders.cart_count(_shop(spark, base), **options)


def customer_order_history(spark: SparkSession, base: str, **options) -> DataFrame:
    return orders.customer_order_history(_shop(spark, base), **options)


def seller_orders(spark: SparkSession, base: str, **options) -> DataFrame:
    return orders.seller_orders(_shop(spark, base), **options)


def search_seller_orders(spark: SparkSession, base: str, term: str = "mar") -> DataFrame:
    return orders.search_seller_orders(orders.seller_order_rows(_shop(spark, base)), term).select(
        "shopkeeper_id", "order_id")


def seller_order_detail(spark: SparkSession, base: str) -> DataFrame:
    return orders.seller_order_detail(_shop(spark, base))


def seller_next_actions(spark: SparkSession, base: str) -> DataFrame:
    return orders.seller_next_actions(orders.seller_order_rows(_shop(spark, base)))


def seller_dashboard(spark: SparkSession, base: str, **options) -> DataFrame:
    return dashboard.seller_dashboard(_shop(spark, base), **options)


# Reports -----------------------------------------------------------------

def paginate(spark: SparkSession, base: str, page=3, limit=10) -> DataFrame:
    rows = reports.order_report_rows(_shop(spark, base))
    return reports.paginate(rows, reports.order_report_order(), page, limit, keep=["order_id"])


def seller_directory(spark: SparkSession, base: str, **options) -> DataFrame:
    return reports.seller_directory(_shop(spark, base), **options)


def seller_sales_report(spark: SparkSession, base: str, **options) -> DataFrame:
    return reports.seller_sales_report(_shop(spark, base), **options)


def customer_value_report(spark: SparkSession, base: str, **options) -> DataFrame:
    return reports.customer_value_report(_shop(spark, base), **options)


def product_inventory_report(spark: SparkSession, base: str, **options) -> DataFrame:
    return reports.product_inventory_report(_shop(spark, base), **options)


def order_report(spark: SparkSession, base: str, **options) -> DataFrame:
    return reports.order_report(_shop(spark, base), **options)


def fulfilment_report(spark: SparkSession, base: str, **options) -> DataFrame:
    return reports.fulfilment_report(_shop(spark, base), **options)


def cart_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.cart_report(_shop(spark, base))


def order_item_report(spark: SparkSession, base: str, **options) -> DataFrame:
    return reports.order_item_report(_shop(spark, base), **options)


def status_history_report(spark: SparkSession, base: str, **options) -> DataFrame:
    return reports.status_history_report(_shop(spark, base), **options)


# Quality -----------------------------------------------------------------

def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_constraints(_shop(spark, base))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_foreign_keys(_shop(spark, base))


def snapshot_audit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Also writes the violations, and each table's clean and flagged rows apart, to the new folder ``out``."""
    return quality.write_audit(_shop(spark, base), out or scratch_folder(spark, "audit"))


def order_total_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return quality.order_total_reconciliation(_shop(spark, base))


def cart_over_stock(spark: SparkSession, base: str) -> DataFrame:
    return quality.cart_over_stock(_shop(spark, base))


def line_status_divergence(spark: SparkSession, base: str) -> DataFrame:
    return quality.line_status_divergence(_shop(spark, base))


def status_history_consistency(spark: SparkSession, base: str) -> DataFrame:
    return quality.status_history_consistency(_shop(spark, base))


def retried_requests(spark: SparkSession, base: str) -> DataFrame:
    return quality.retried_requests(_shop(spark, base))


# Sources, sinks and ingestion --------------------------------------------

def load_table(spark: SparkSession, base: str) -> DataFrame:
    return tables.load_table(spark, "products", tables.table_path(base, "products"), "parquet",
                             now="2025-01-01 00:00:00")


def write_table(spark: SparkSession, base: str) -> DataFrame:
    target = scratch_folder(spark, "order_status_history")
    return sinks.write_table(_shop(spark, base).order_status_history, target, "parquet", "append")


def export_json(spark: SparkSession, base: str) -> DataFrame:
    return sinks.export_json(_shop(spark, base).order_headers, key="order_id")


def insert_if_absent(spark: SparkSession, base: str) -> DataFrame:
    shop = _shop(spark, base)
    return ingest.insert_if_absent(shop.customers, shop.admins, [("id", False), ("email", True)], "id")


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    shop = _shop(spark, base)
    checkouts = requests_for(shop, "checkout").select("seq")
    return ingest.assign_ids(shop.order_headers, checkouts, "order", ["seq"], out="order_id")


def request_log_parse(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Also writes the typed requests of each kind, and those with a broken body, to the new folder ``out``."""
    shop, folder = _shop(spark, base), out or scratch_folder(spark, "requests")
    typed, quarantine = ingest.split_requests(shop)
    for kind, rows in {**typed, "quarantine": quarantine}.items():
        rows.write.parquet(f"{folder}/{kind}")
    return ingest.request_log_parse(shop)


def validate_listings(spark: SparkSession, base: str) -> DataFrame:
    return ingest.validate_listings(_shop(spark, base))


def expand_size_variants(spark: SparkSession, base: str) -> DataFrame:
    return ingest.expand_size_variants(_shop(spark, base))


def ingest_products(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    shop = _shop(spark, base)
    outcomes, products = ingest.ingest_products(shop)
    _saved(spark, shop.with_tables(products=products), out)
    return outcomes


def register_accounts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    shop = _shop(spark, base)
    outcomes, customers, sellers = ingest.register_accounts(shop)
    _saved(spark, shop.with_tables(customers=customers, shopkeepers=sellers), out)
    return outcomes


# Change jobs: each returns the per-request outcomes ------------------------

def update_seller_status(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = changes.update_seller_status(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes


def update_order_status(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = changes.update_order_status(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes


def update_payment_status(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = changes.update_payment_status(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes


def order_status_changes_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = changes.apply_status_changes(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes.select("seq", "route", "outcome", "affected_rows")


def review_sellers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = changes.review_sellers(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes


def patch_products(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = changes.patch_products(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes


def delete_products(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = changes.delete_products(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes


def delete_customers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = changes.delete_customers(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes


def delete_sellers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = changes.delete_sellers(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes


def admin_changes_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = changes.apply_admin_changes(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes.select("seq", "route", "outcome", "affected_rows")


def cart_add(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    shop = _shop(spark, base)
    outcomes, new_cart = cart.cart_add(shop)
    _saved(spark, shop.with_tables(cart=new_cart), out)
    return outcomes


def cart_set_quantity(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    shop = _shop(spark, base)
    outcomes, new_cart = cart.cart_set_quantity(shop)
    _saved(spark, shop.with_tables(cart=new_cart), out)
    return outcomes


def cart_remove(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    shop = _shop(spark, base)
    outcomes, new_cart = cart.cart_remove(shop)
    _saved(spark, shop.with_tables(cart=new_cart), out)
    return outcomes


def cart_clear(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    shop = _shop(spark, base)
    outcomes, new_cart = cart.cart_clear(shop)
    _saved(spark, shop.with_tables(cart=new_cart), out)
    return outcomes


def cart_sync(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    shop = _shop(spark, base)
    outcomes, new_cart = cart.cart_sync(shop)
    _saved(spark, shop.with_tables(cart=new_cart), out)
    return outcomes


def cart_requests_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    shop = _shop(spark, base)
    outcomes, new_cart = cart.cart_requests_apply(shop)
    _saved(spark, shop.with_tables(cart=new_cart), out)
    return outcomes


def merge_line_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merges into the lines that an earlier run left in the folder ``out``, or else into the stored ones."""
    shop, folder = _shop(spark, base), out or scratch_folder(spark, "merged-lines")
    line_feed.write_merged_lines(shop.shopkeeper_orders, shop.line_changes, folder)
    return line_feed.read_merged_lines(spark, folder).drop("change_seq")


def checkout_admit(spark: SparkSession, base: str) -> DataFrame:
    return checkout.checkout_admit(_shop(spark, base))


def checkout_orders(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    _, lines, new = checkout.checkout(_shop(spark, base))
    _saved(spark, new, out, ["order_headers", "order_items", "shopkeeper_orders"])
    return checkout.order_lines(lines)


def checkout_settle(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    shop = _shop(spark, base)
    _, lines, new = checkout.checkout(shop)
    _saved(spark, new, out, ["products", "cart", "order_status_history"])
    return checkout.stock_changes(shop, lines)


def checkout_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, _, new = checkout.checkout(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes


def request_log_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    outcomes, new = request_log.apply_request_log(_shop(spark, base))
    _saved(spark, new, out)
    return outcomes
