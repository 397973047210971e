"""Storefront catalog: listings with shop names, offer prices, search and dashboard tiles.

All of these are narrow projections of ``products``; the only join is to the
seller table for the shop name, which the planner broadcasts when the seller
table is small and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.money import cents, net_price
from bazaar.functions.text import contains_literal, fallback
from bazaar.sources import schemas as S
from bazaar.sources.tables import Shop

PRODUCT_COLUMNS = S.PRODUCTS.names


def product_catalog(shop: Shop) -> DataFrame:
    """Every listing with its seller's shop name, newest first.

    Stock, seller status and verification do not filter; a listing whose
    seller row is missing keeps a NULL shop name.
    """
    sellers = shop.shopkeepers.select(F.col("id").alias("shopkeeper_id"), "shop_name")
    return (shop.products.join(sellers, "shopkeeper_id", "left")
            .select(*PRODUCT_COLUMNS, "shop_name")
            .orderBy(F.col("created_at").desc_nulls_last(), F.asc("p_id")))


def product_offers(shop: Shop) -> DataFrame:
    """Offer feed: discounted price to the cent, on-sale and in-stock flags, display fallbacks."""
    p = shop.products
    return p.select(
        "p_id", "pname", "price", "discount",
        cents(net_price("price", "discount"), 12).alias("final_price"),
        F.coalesce(F.col("discount") > 0, F.lit(False)).alias("on_sale"),
        F.coalesce(F.col("quantity") > 0, F.lit(False)).alias("available"),
        fallback("description", "No description").alias("display_description"),
        fallback("size", "One Size").alias("display_size"),
        fallback("image", "default.jpg").alias("display_image"),
    )


def search_products(shop: Shop, term: str = "") -> DataFrame:
    """Listings whose name or displayed description holds ``term`` literally, ignoring case.

    The displayed description falls back to ``No description``, so that text
    is searchable too.  An empty term keeps every listing.
    """
    shown = shop.products.select("p_id", "pname",
                                 fallback("description", "No description").alias("display_description"))
    if term == "":
        return shown
    return shown.filter(contains_literal(["pname", "display_description"], term))


def seller_products(shop: Shop, seller: str | None = None) -> DataFrame:
    """Each seller's listings, newest first; one seller's only when ``seller`` is given."""
    p = shop.products
    if seller is not None:
        p = p.filter(F.col("shopkeeper_id") == F.lit(seller))
    return p.select(*PRODUCT_COLUMNS).orderBy(F.asc("shopkeeper_id"), F.col("created_at").desc_nulls_last(),
                                              F.asc("p_id"))


def recent_seller_products(shop: Shop, n: int = 5) -> DataFrame:
    """The ``n`` newest listings of every seller, with stock and undiscounted price.

    ``row_number() <= n`` over a seller partition is planned as a
    ``WindowGroupLimit`` ahead of the shuffle, so a seller with very many
    listings sends only ``n`` rows per map task.
    """
    w = Window.partitionBy("shopkeeper_id").orderBy(F.col("created_at").desc_nulls_last(), F.asc("p_id"))
    return (shop.products.select("shopkeeper_id", "p_id", "pname", "quantity", "price", "created_at")
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("shopkeeper_id", F.col("rank").cast("int"), "p_id", "pname", "quantity", "price"))
