"""Marketplace analytics on Spark.

Sellers, buyers, listings, carts and orders held as DataFrames.  Reads (catalog,
carts, order pages, admin reports, leaderboards) are plain DataFrame plans; write
requests (cart edits, checkout, status changes, deletions) arrive as rows of a
request table and are applied in bulk, with the result each request would get if
the requests were served one at a time in ``seq`` order.
"""

from bazaar.sources.tables import Shop, load_table

__all__ = ["Shop", "load_table"]
