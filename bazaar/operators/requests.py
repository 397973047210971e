"""Write requests as rows: selecting a route from the request log and reading body fields.

Every change job starts here.  A request is one row of ``api_requests``; its
body is JSON text whose fields are read as strings (a JSON number reads as its
text).  ``ok`` is true when the body is one complete JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.forms import is_object, parse_body
from bazaar.sources.tables import Shop

ROUTES = {
    "signup": "POST /signup",
    "login": "POST /login",
    "add_product": "POST /add-product",
    "cart_add": "POST /api/cart/add",
    "cart_update": "PUT /api/cart/update",
    "cart_remove": "DELETE /api/cart/remove/:product_id",
    "cart_clear": "DELETE /api/cart/clear",
    "cart_sync": "POST /api/cart/sync",
    "checkout": "POST /api/order/checkout",
    "seller_status": "PUT /api/shopkeeper/orders/:order_id/status",
    "order_status": "PUT /api/admin/orders/:order_id/status",
    "payment_status": "PUT /api/admin/orders/:order_id/payment",
    "approve": "PUT /api/admin/shopkeepers/:id/approve",
    "reject": "PUT /api/admin/shopkeepers/:id/reject",
    "patch_product": "PUT /api/admin/products/:id",
    "delete_product": "DELETE /api/admin/products/:id",
    "delete_customer": "DELETE /api/admin/customers/:id",
    "delete_seller": "DELETE /api/admin/shopkeepers/:id",
}

CART_ROUTES = ("cart_add", "cart_update", "cart_remove", "cart_clear", "cart_sync")
STATUS_ROUTES = ("seller_status", "order_status", "payment_status")
ADMIN_ROUTES = ("approve", "reject", "patch_product", "delete_product", "delete_customer", "delete_seller")


def requests_for(shop: Shop, *kinds: str, fields: list[str] | None = None,
                 types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Requests of the given route kinds with ``ok`` and the named body fields as columns.

    Columns: seq, ts, route, kind, actor_id, path_id, body, ok, then one column
    per field (NULL when the body is not an object).
    """
    routes = [ROUTES[k] for k in kinds]
    kind = F.lit(None).cast("string")
    for k in kinds:
        kind = F.when(F.col("route") == ROUTES[k], F.lit(k)).otherwise(kind)
    r = (shop.api_requests.filter(F.col("route").isin(routes))
         .select("seq", "ts", "route", kind.alias("kind"), "actor_id", "path_id", "body",
                 F.coalesce(is_object(F.col("body")), F.lit(False)).alias("ok")))
    if fields:
        parsed = parse_body(F.col("body"), fields, types)
        r = r.withColumn("_b", F.when(F.col("ok"), parsed)).select(
            *r.columns, *[F.col("_b").getField(f).alias(f) for f in fields])
    return r


def field_present(body: Column, name: str) -> Column:
    """True when the JSON object ``body`` has the top-level key ``name``, even with a null value."""
    return F.coalesce(F.array_contains(F.json_object_keys(body), F.lit(name)), F.lit(False))
