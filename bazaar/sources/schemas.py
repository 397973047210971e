"""Declared schemas and constraints of the shop tables.

Everything a loader or an audit needs to know about a table lives here as data:
column types, NOT NULL columns, defaults for absent columns, declared string
lengths, enum domains, unique keys and foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
TS = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    not_null: bool = False
    length: int | None = None
    default: object = None  # a Python value, or NOW for the load time


NOW = object()  # default marker: the time given to the loader


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Col, ...]
    unique: tuple[tuple[str, ...], ...] = field(default=())  # besides the first column

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        return next(c for c in self.columns if c.name == name)


def _account(name: str) -> Table:
    return Table(name, (
        Col("id", S, True, 10),
        Col("full_name", S, True, 100),
        Col("email", S, True, 100),
        Col("mobile", S, False, 15),
        Col("created_at", TS, default=NOW),
    ), unique=(("email",),))


ADMINS = _account("admins")
CUSTOMERS = _account("customers")

SHOPKEEPERS = Table("shopkeepers", (
    Col("id", S, True, 10),
    Col("full_name", S, True, 100),
    Col("email", S, True, 100),
    Col("mobile", S, True, 15),
    Col("shop_name", S, True, 200),
    Col("shop_address", S, True),
    Col("registration_no", S, True, 50),
    Col("citizenship_image", S, False, 255),
    Col("status", S, default="pending"),
    Col("verified", B, default=False),
    Col("created_at", TS, default=NOW),
), unique=(("email",), ("registration_no",)))

PRODUCTS = Table("products", (
    Col("p_id", S, True, 10),
    Col("pname", S, True, 200),
    Col("description", S),
    Col("category", S, True, 100),
    Col("size", S, False, 255),
    Col("quantity", I, default=0),
    Col("price", MONEY, True),
    Col("discount", PERCENT, default=0),
    Col("image", S, False, 255),
    Col("shopkeeper_id", S, True, 10),
    Col("created_at", TS, default=NOW),
))

CART = Table("cart", (
    Col("cart_id", L, True),
    Col("customer_id", S, True, 10),
    Col("product_id", S, True, 10),
    Col("quantity", I, default=1),
    Col("added_at", TS, default=NOW),
), unique=(("customer_id", "product_id"),))

ORDER_HEADERS = Table("order_headers", (
    Col("order_id", S, True, 15),
    Col("customer_id", S, True, 10),
    Col("total_amount", MONEY, True),
    Col("status", S, default="pending"),
    Col("payment_status", S, default="pending"),
    Col("shipping_address", S),
    Col("created_at", TS, default=NOW),
))

ORDER_ITEMS = Table("order_items", (
    Col("order_item_id", L, True),
    Col("order_id", S, True, 15),
    Col("product_id", S, True, 10),
    Col("quantity", I, True),
    Col("unit_price", MONEY, True),
    Col("subtotal", MONEY, True),
))

SHOPKEEPER_ORDERS = Table("shopkeeper_orders", (
    Col("id", L, True),
    Col("order_id", S, True, 15),
    Col("product_id", S, True, 10),
    Col("shopkeeper_id", S, True, 10),
    Col("customer_id", S, True, 10),
    Col("quantity", I, True),
    Col("unit_price", MONEY, True),
    Col("subtotal", MONEY, True),
    Col("status", S, default="pending"),
    Col("created_at", TS, default=NOW),
))

ORDER_STATUS_HISTORY = Table("order_status_history", (
    Col("history_id", L, True),
    Col("order_id", S, True, 15),
    Col("shopkeeper_id", S, False, 10),
    Col("status", S, True, 50),
    Col("note", S),
    Col("updated_by", S, True),
    Col("created_at", TS, default=NOW),
))

CATEGORY_SIZES = Table("category_sizes", (
    Col("category", S, True),
    Col("sizes", T.ArrayType(S), True),
))

LINE_CHANGES = Table("line_changes", (
    Col("change_seq", L, True),
    Col("changed_at", TS, True),
) + SHOPKEEPER_ORDERS.columns)

API_REQUESTS = Table("api_requests", (
    Col("seq", L, True),
    Col("ts", TS, True),
    Col("route", S, True),
    Col("actor_id", S),
    Col("path_id", S),
    Col("body", S),
))

#: The nine tables of a shop snapshot, parents before children.
SHOP_TABLES = (ADMINS, CUSTOMERS, SHOPKEEPERS, PRODUCTS, CART, ORDER_HEADERS, ORDER_ITEMS,
               SHOPKEEPER_ORDERS, ORDER_STATUS_HISTORY)

TABLES = {t.name: t for t in SHOP_TABLES + (CATEGORY_SIZES, LINE_CHANGES, API_REQUESTS)}

# Allowed values of the enum columns.
SELLER_STATUSES = ("pending", "approved", "rejected")
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "paid", "failed")
UPDATED_BY = ("admin", "shopkeeper", "system")

ENUMS = {
    ("shopkeepers", "status"): SELLER_STATUSES,
    ("order_headers", "status"): ORDER_STATUSES,
    ("order_headers", "payment_status"): PAYMENT_STATUSES,
    ("shopkeeper_orders", "status"): ORDER_STATUSES,
    ("order_status_history", "updated_by"): UPDATED_BY,
}

# Unique keys compared ignoring letter case (the rest compare exactly).
CASE_INSENSITIVE_UNIQUE = {("admins", "email"), ("customers", "email"), ("shopkeepers", "email"),
                           ("shopkeepers", "registration_no")}

# (child table, child column, parent table, parent key): the twelve foreign keys.
FOREIGN_KEYS = (
    ("products", "shopkeeper_id", "shopkeepers", "id"),
    ("shopkeeper_orders", "shopkeeper_id", "shopkeepers", "id"),
    ("order_status_history", "shopkeeper_id", "shopkeepers", "id"),
    ("cart", "customer_id", "customers", "id"),
    ("order_headers", "customer_id", "customers", "id"),
    ("shopkeeper_orders", "customer_id", "customers", "id"),
    ("cart", "product_id", "products", "p_id"),
    ("order_items", "product_id", "products", "p_id"),
    ("shopkeeper_orders", "product_id", "products", "p_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("shopkeeper_orders", "order_id", "order_headers", "order_id"),
    ("order_status_history", "order_id", "order_headers", "order_id"),
)

# Id prefixes and the first number a table's ids start from when it is empty.
ID_START = {"C": 11111, "S": 1111, "A": 111, "P": 1111, "ORD": 10001}
