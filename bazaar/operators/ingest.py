"""Ingestion: the request log, dense ids, idempotent seeding, listing uploads and sign-ups.

Uploads and sign-ups arrive as rows of the request log with JSON bodies of
form strings.  Validation is one pass of column expressions; ids are numbered
densely after the largest existing suffix with a range-partitioned ranking
(no single-partition window); sign-ups, whose two unique keys interact, are
settled in rounds until every request is decided.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.forms import body_fields, is_object, leading_decimal, leading_int, whole_number
from bazaar.functions.text import blank, extension
from bazaar.operators.requests import ROUTES, requests_for
from bazaar.session import cut_lineage
from bazaar.sources import schemas as S
from bazaar.sources.tables import Shop

# ---------------------------------------------------------------------------
# Request log


def request_log_parse(shop: Shop) -> DataFrame:
    """The request log with a body check and the body's sorted top-level field names.

    ``body_valid`` is true for a NULL body or one complete JSON object;
    ``fields`` is empty for a NULL body and NULL for an invalid one.
    """
    body = F.col("body")
    valid = body.isNull() | F.coalesce(is_object(body), F.lit(False))
    fields = (F.when(body.isNull(), F.array().cast("array<string>"))
              .when(valid, body_fields(body)))
    return shop.api_requests.select("seq", "ts", "route", "actor_id", "path_id", valid.alias("body_valid"),
                                    fields.alias("fields"))


# Body fields of each route, read as strings unless typed here.
BODY_FIELDS = {
    "signup": ["role", "full_name", "email", "mobile", "shop_name", "shop_address", "registration_no", "file_name"],
    "login": ["email"],
    "add_product": ["shopkeeper_id", "pname", "description", "category", "price", "discount", "direct_quantity",
                    "quantities", "sizes", "file_name"],
    "cart_add": ["product_id", "quantity"],
    "cart_update": ["product_id", "quantity"],
    "cart_sync": ["items"],
    "checkout": ["shipping_address"],
    "seller_status": ["status", "note"],
    "order_status": ["status", "note"],
    "payment_status": ["payment_status"],
    "patch_product": ["pname", "description", "category", "price", "discount", "quantity", "size", "file_name"],
}
BODY_TYPES = {
    "sizes": T.ArrayType(T.StringType()),
    "items": T.ArrayType(T.StructType([T.StructField("product_id", T.StringType()),
                                       T.StructField("quantity", T.StringType())])),
}


def split_requests(shop: Shop) -> tuple[dict[str, DataFrame], DataFrame]:
    """Typed inputs per route kind, and the quarantined requests whose body is not valid.

    Each typed frame holds seq, ts, actor_id, path_id and the route's body
    fields as columns.
    """
    parsed = request_log_parse(shop)
    quarantine = (parsed.filter(~F.col("body_valid")).select("seq").join(shop.api_requests, "seq"))
    typed = {}
    for kind in ROUTES:
        fields = BODY_FIELDS.get(kind, [])
        r = requests_for(shop, kind, fields=fields, types={f: BODY_TYPES[f] for f in fields if f in BODY_TYPES})
        typed[kind] = r.filter(F.col("ok") | F.col("body").isNull()).drop("body", "ok", "kind")
    return typed, quarantine


# ---------------------------------------------------------------------------
# Dense ids

ID_KINDS = {  # kind: (table, key column, prefix); bigint keys have no prefix
    "customer": ("customers", "id", "C"),
    "shopkeeper": ("shopkeepers", "id", "S"),
    "admin": ("admins", "id", "A"),
    "product": ("products", "p_id", "P"),
    "order": ("order_headers", "order_id", "ORD"),
    "cart": ("cart", "cart_id", None),
    "order_item": ("order_items", "order_item_id", None),
    "seller_line": ("shopkeeper_orders", "id", None),
    "history": ("order_status_history", "history_id", None),
}


def max_suffix(existing: DataFrame, column: str, prefix: str | None) -> DataFrame:
    """One row, ``m``: the largest numeric id suffix (compared as a number), or ``start - 1``."""
    if prefix is None:
        start = 1
        value = F.col(column).cast("bigint")
    else:
        start = S.ID_START[prefix]
        digits = F.regexp_extract(F.col(column), "^" + prefix + "([0-9]+)$", 1)
        value = F.when(digits != "", digits.try_cast("bigint"))
    return existing.agg(F.coalesce(F.max(value), F.lit(start - 1)).cast("bigint").alias("m"))


def dense_rank_rows(rows: DataFrame, order_by: list[str], partitions: int | None = None) -> DataFrame:
    """``rows`` with ``_rank`` = 1..n in ``order_by`` order, computed without a global window.

    Rows are range-partitioned on the ordering and cut to reliable storage;
    each partition's size is counted, the running offsets (one row per
    partition, a proven bound) are broadcast, and a row's rank is its offset
    plus its position within the partition.  ``order_by`` must be a total
    order (unique keys).
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mono", F.monotonically_increasing_id()))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (placed.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
            .withColumn("_rank", F.col("_off") + (F.col("_mono") - F.col("_first")) + 1)
            .drop("_pid", "_mono", "_off", "_first"))


def assign_ids(existing: DataFrame, rows: DataFrame, kind: str, order_by: list[str], out: str = "new_id") -> DataFrame:
    """Number ``rows`` densely after the largest id of ``existing``, in ``order_by`` order.

    Ids are prefix plus number (``ORD10001``) or bare bigints; the largest
    existing suffix is compared numerically, so ``ORD100000`` beats
    ``ORD99999``.  Empty tables start at the kind's first id.
    """
    _, column, prefix = ID_KINDS[kind]
    m = max_suffix(existing, column, prefix)
    ranked = dense_rank_rows(rows, order_by).crossJoin(F.broadcast(m))
    number = F.col("m") + F.col("_rank")
    new_id = number if prefix is None else F.concat(F.lit(prefix), number.cast("string"))
    return ranked.withColumn(out, new_id).drop("m", "_rank")


# ---------------------------------------------------------------------------
# Idempotent seeding


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[tuple[str, bool]], id_col: str) -> DataFrame:
    """``target`` plus each candidate row that collides with no target row on any unique key.

    ``keys`` lists (column, ignore_case).  Candidates colliding with each
    other keep the one with the smallest ``id_col``.  NULLs never collide.
    Running again on the output with the same candidates changes nothing.
    """
    def k(df: DataFrame, col: str, fold: bool) -> Column:
        return F.lower(df[col]) if fold else df[col]

    cand = rows.select(*target.columns)
    for col, fold in keys:
        existing = target.select(k(target, col, fold).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
        cand = cand.join(existing, k(cand, col, fold) == existing["_k"], "left_anti")
    for i, (col, fold) in enumerate(keys):
        key = F.lower(F.col(col)) if fold else F.col(col)
        first = F.min(id_col).over(Window.partitionBy(key))
        cand = cand.withColumn(f"_f{i}", first).filter(F.col(col).isNull() | (F.col(id_col) == F.col(f"_f{i}")))
        cand = cand.drop(f"_f{i}")
    return target.unionByName(cand)


# ---------------------------------------------------------------------------
# Listing uploads

def _listing_requests(shop: Shop) -> DataFrame:
    return requests_for(shop, "add_product", fields=BODY_FIELDS["add_product"],
                        types={"sizes": BODY_TYPES["sizes"]})


def _quantities_map(col: Column) -> Column:
    """The ``quantities`` JSON text as a map of size to value text; NULL when it is not a JSON object."""
    return F.when(is_object(col), F.from_json(col, T.MapType(T.StringType(), T.StringType())))


def _integer_text(col: Column) -> Column:
    return F.coalesce(col.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.lit(False))


def validate_listings(shop: Shop, requests: DataFrame | None = None) -> DataFrame:
    """Audit listing uploads against the upload form's rules; ``problems`` is sorted, each code once."""
    r = requests if requests is not None else _listing_requests(shop)
    cats = shop.category_sizes.select(F.col("category").alias("_cat"), F.col("sizes").alias("_allowed"))
    j = r.join(cats, F.col("category") == F.col("_cat"), "left")
    sizes = F.coalesce(F.col("sizes"), F.array().cast("array<string>"))
    allowed = F.array_union(F.coalesce(F.col("_allowed"), F.array().cast("array<string>")), F.array(F.lit("One Size")))
    qmap = _quantities_map(F.col("quantities"))

    def num(c: str) -> Column:
        return whole_number(F.col(c))

    def value(c: str) -> Column:
        return F.col(c).try_cast("decimal(38,10)")

    size_bad_qty = F.exists(sizes, lambda s: ~F.coalesce(
        _integer_text(F.element_at(qmap, s)) & (F.element_at(qmap, s).try_cast("bigint") >= 1), F.lit(False)))
    direct = F.col("direct_quantity")
    bad_quantity = F.when(~blank(direct), ~(_integer_text(direct) & (direct.try_cast("bigint") >= 1))).otherwise(
        (~blank(F.col("quantities")) & qmap.isNull()) | size_bad_qty)
    checks = [
        ("bad_category", F.col("_cat").isNull()),
        ("bad_size", F.exists(sizes, lambda s: ~F.array_contains(allowed, s))),
        ("bad_price", ~F.coalesce(num("price") & (value("price") >= 1), F.lit(False))),
        ("bad_discount", ~blank(F.col("discount")) & ~F.coalesce(
            num("discount") & value("discount").between(0, 100), F.lit(False))),
        ("bad_quantity", F.coalesce(bad_quantity, F.lit(True))),
        ("missing_name", blank(F.col("pname"))),
        ("missing_image", blank(F.col("file_name"))),
    ]
    found = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(code)) for code, c in checks])))
    problems = F.when(~F.col("ok"), F.array(F.lit("bad_request"))).otherwise(found)
    return j.select("seq", (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def expand_size_variants(shop: Shop, requests: DataFrame | None = None) -> DataFrame:
    """One row per uploaded listing and size offered, with that size's stock as the form assigns it."""
    r = (requests if requests is not None else _listing_requests(shop)).filter(F.col("ok"))
    cats = shop.category_sizes.select(F.col("category").alias("_cat"), F.col("sizes").alias("_allowed"))
    j = r.join(cats, F.col("category") == F.col("_cat"), "left")
    qmap = _quantities_map(F.col("quantities"))

    def at_least_one(v: Column) -> Column:
        return F.when(v.isNull() | (v < 1), F.lit(1)).otherwise(v)

    def one(size: Column, qty: Column) -> Column:
        return F.struct(size.alias("size"), qty.try_cast("int").alias("quantity"))

    direct = F.array(one(F.lit("One Size"), at_least_one(leading_int(F.col("direct_quantity")))))
    category_default = F.when(F.col("_allowed").isNotNull(),
                              F.transform(F.col("_allowed"), lambda s: one(s, F.lit(10)))
                              ).otherwise(F.array(one(F.lit("One Size"), F.lit(10))))
    listed = F.transform(F.array_distinct(F.col("sizes")),
                         lambda s: one(s, at_least_one(leading_int(F.element_at(qmap, s)))))
    variants = (F.when(~blank(F.col("direct_quantity")), direct)
                .when(F.col("sizes").isNull(), category_default)
                .when(F.size("sizes") == 0, F.array(one(F.lit("One Size"), F.lit(10))))
                .otherwise(listed))
    return j.select("seq", F.explode(variants).alias("v")).select("seq", "v.size", "v.quantity")


def _listing_outcome(r: DataFrame, sellers: DataFrame) -> DataFrame:
    seller = F.col("shopkeeper_id")
    known = r.join(sellers.select(F.col("id").alias("_sid")), seller == F.col("_sid"), "left")
    # Numbers too large for their column are as bad as text.
    bad_number = (leading_decimal(F.col("price")).try_cast(S.MONEY).isNull()
                  | (~blank(F.col("discount")) & leading_decimal(F.col("discount")).try_cast(S.PERCENT).isNull())
                  | _listing_stock(_quantities_map(F.col("quantities"))).isNull())
    outcome = (F.when(~F.col("ok"), "bad_request")
               .when(blank(seller) | ~seller.startswith("S"), "invalid_seller")
               .when(blank(F.col("pname")) | blank(F.col("category")) | blank(F.col("price")), "missing_field")
               .when(bad_number, "invalid_number")
               .when(F.col("_sid").isNull(), "seller_not_found")
               .otherwise("created"))
    return known.withColumn("outcome", outcome).drop("_sid")


def _listing_stock(qmap: Column) -> Column:
    direct = leading_int(F.col("direct_quantity"))
    listed = F.coalesce(F.col("sizes"), F.array().cast("array<string>"))
    summed = F.aggregate(listed, F.lit(0).cast("bigint"),
                         lambda acc, s: acc + F.least(F.coalesce(leading_int(F.element_at(qmap, s)), F.lit(0)), F.lit(1 << 40)))
    raw = (F.when(~blank(F.col("direct_quantity")), direct)
           .when(~blank(F.col("quantities")), F.when(qmap.isNull(), F.lit(1)).otherwise(summed))
           .otherwise(F.lit(1)))
    return F.when(raw.isNull() | (raw < 1), F.lit(1)).otherwise(raw).try_cast("int")


def ingest_products(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Apply listing uploads in seq order: (outcomes, products with the new listings appended).

    Outcomes depend on each request and the seller table only, so they are one
    pass; created listings are numbered densely in seq order.
    """
    r = checked_listings(shop, shop.shopkeepers)
    created = assign_ids(shop.products, r.filter(F.col("outcome") == "created"), "product", ["seq"], out="p_id")
    outcomes = (r.select("seq", "outcome")
                .join(created.select("seq", "p_id", F.col("_qty").alias("quantity"), F.col("_size").alias("size")),
                      "seq", "left"))
    return outcomes.select("seq", "outcome", "p_id", "quantity", "size"), shop.products.unionByName(listing_rows(created))


def checked_listings(shop: Shop, sellers: DataFrame) -> DataFrame:
    """Listing uploads with their outcome, given the ``sellers`` (``id``), and the new listing's ``_qty`` and ``_size``."""
    sizes = F.when(F.size(F.coalesce(F.col("sizes"), F.array())) > 0, F.array_join("sizes", ", ")).otherwise(
        F.lit("One Size"))
    return _listing_outcome(_listing_requests(shop), sellers).withColumn(
        "_qty", _listing_stock(_quantities_map(F.col("quantities")))).withColumn("_size", sizes)


def listing_rows(created: DataFrame, *more: str) -> DataFrame:
    """Rows of the product table for accepted uploads that have their ``p_id``, and the columns ``more``."""
    image = F.when(blank(F.col("file_name")), F.lit("default.jpg")).otherwise(
        F.concat(F.col("p_id"), extension(F.col("file_name"))))
    return created.select(
        "p_id", "pname", F.coalesce(F.col("description"), F.lit("")).alias("description"), "category",
        F.col("_size").alias("size"), F.col("_qty").alias("quantity"),
        leading_decimal(F.col("price")).try_cast(S.MONEY).alias("price"),
        F.coalesce(leading_decimal(F.col("discount")), F.lit(0)).try_cast(S.PERCENT).alias("discount"),
        image.alias("image"), "shopkeeper_id", F.col("ts").alias("created_at"), *more)


# ---------------------------------------------------------------------------
# Sign-ups

SELLER_FIELDS = ("mobile", "shop_name", "shop_address", "registration_no")


def _signup_static(shop: Shop) -> DataFrame:
    """Sign-up requests with the outcome each would get from the request and the stored accounts alone.

    ``pre`` is the outcome from checks before the email check (NULL when they
    pass); ``post`` is the outcome from the checks after it, given stored
    accounts only (``created`` when they pass).
    """
    from bazaar.operators.accounts import accounts

    r = requests_for(shop, "signup", fields=BODY_FIELDS["signup"])
    emails = accounts(shop).select(F.lower("email").alias("_e")).distinct()
    regs = shop.shopkeepers.select(F.lower("registration_no").alias("_r")).filter(F.col("_r").isNotNull()).distinct()
    r = (r.join(emails, F.lower(F.col("email")) == F.col("_e"), "left")
         .join(regs, F.lower(F.col("registration_no")) == F.col("_r"), "left"))
    role = F.lower(F.col("role"))
    pre = (F.when(~F.col("ok"), "bad_request")
           .when(blank(F.col("role")) | blank(F.col("full_name")) | blank(F.col("email")), "missing_field")
           .when(F.col("_e").isNotNull(), "email_taken"))
    post = (F.when(~role.isin("customer", "shopkeeper"), "invalid_role")
            .when((role == "shopkeeper") & reduce(lambda a, b: a | b, [blank(F.col(c)) for c in SELLER_FIELDS]),
                  "missing_field")
            .when((role == "shopkeeper") & F.col("_r").isNotNull(), "registration_taken")
            .otherwise("created"))
    return r.select("*", pre.alias("pre"), post.alias("post"), role.alias("_role"),
                    F.lower(F.col("email")).alias("_email"),
                    F.when(role == "shopkeeper", F.lower(F.col("registration_no"))).alias("_reg"))


def _spread_nulls(key: str) -> Column:
    """Partition key that gives every NULL its own group, so NULL keys never pile into one task."""
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000#"), F.col("seq").cast("string")))


def _settle_signups(cands: DataFrame) -> DataFrame:
    """Decide candidates in rounds: ``state`` C (created) or R (refused by an earlier created one).

    A candidate is refused when an earlier created candidate shares its email
    or registration number; it is created when every earlier candidate
    sharing a key is refused.  The earliest undecided candidate always
    settles, so this reaches the one-by-one answer.
    """
    state = cut_lineage(cands.withColumn("state", F.lit("U")))
    before = None
    while undecided := state.filter(F.col("state") == "U").count():
        if undecided == before:
            raise RuntimeError("a round of sign-ups settled no request")
        before = undecided
        def earlier(key: str):
            w = Window.partitionBy(_spread_nulls(key)).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
            live = F.max(F.when(F.col(key).isNotNull() & (F.col("state") != "R"), 1).otherwise(0)).over(w)
            made = F.max(F.when(F.col(key).isNotNull() & (F.col("state") == "C"), 1).otherwise(0)).over(w)
            return live, made
        le, me = earlier("_email")
        lr, mr = earlier("_reg")
        s = (state.withColumn("_le", le).withColumn("_me", me).withColumn("_lr", lr).withColumn("_mr", mr))
        reg_ok = F.col("_reg").isNull()
        nxt = (F.when(F.col("state") != "U", F.col("state"))
               .when((F.col("_me") == 1) | (~reg_ok & (F.col("_mr") == 1)), "R")
               .when((F.coalesce(F.col("_le"), F.lit(0)) == 0) & (reg_ok | (F.coalesce(F.col("_lr"), F.lit(0)) == 0)), "C")
               .otherwise("U"))
        state = cut_lineage(s.withColumn("state", nxt).drop("_le", "_me", "_lr", "_mr"))
    return state


def register_accounts(shop: Shop) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply sign-ups in seq order: (outcomes, customers, shopkeepers) after the run.

    An email (ignoring case) may belong to one account only, counting
    accounts created earlier in the run; so may a seller's registration
    number.  New ids continue each table's numeric suffix.
    """
    r = _signup_static(shop)
    cands = r.filter(F.col("pre").isNull() & (F.col("post") == "created"))
    settled = _settle_signups(cands.select("seq", "_email", "_reg"))
    created = settled.filter(F.col("state") == "C").select("seq", "_email")
    # Email taken by an earlier account created in this run.
    w = Window.partitionBy(_spread_nulls("_email")).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    marks = (r.select("seq", "_email").join(created.select("seq", F.lit(1).alias("_c")), "seq", "left")
             .withColumn("_taken", F.max(F.coalesce(F.col("_c"), F.lit(0))).over(w))
             .select("seq", "_c", "_taken"))
    j = r.join(marks, "seq", "left")
    outcome = (F.when(F.col("pre").isNotNull(), F.col("pre"))
               .when(F.col("_c") == 1, "created")
               .when(F.col("_email").isNotNull() & (F.coalesce(F.col("_taken"), F.lit(0)) == 1), "email_taken")
               .when(F.col("post") == "created", "registration_taken")
               .otherwise(F.col("post")))
    j = j.withColumn("outcome", outcome)
    done = j.filter(F.col("outcome") == "created")
    new_customers = assign_ids(shop.customers, done.filter(F.col("_role") == "customer"), "customer", ["seq"],
                               out="account_id")
    new_sellers = assign_ids(shop.shopkeepers, done.filter(F.col("_role") == "shopkeeper"), "shopkeeper", ["seq"],
                             out="account_id")
    ids = new_customers.select("seq", "account_id").unionByName(new_sellers.select("seq", "account_id"))
    outcomes = j.select("seq", "outcome").join(ids, "seq", "left")
    customers = shop.customers.unionByName(customer_rows(new_customers))
    sellers = shop.shopkeepers.unionByName(seller_rows(new_sellers))
    return outcomes, customers, sellers


def customer_rows(created: DataFrame, *more: str) -> DataFrame:
    """Rows of the customer table for accepted sign-ups that have their ``account_id``, and the columns ``more``."""
    return created.select(F.col("account_id").alias("id"), "full_name", "email", "mobile",
                          F.col("ts").alias("created_at"), *more)


def seller_rows(created: DataFrame, *more: str) -> DataFrame:
    """Rows of the seller table for accepted sign-ups that have their ``account_id``, and the columns ``more``."""
    document = F.when(blank(F.col("file_name")), F.lit(None).cast("string")).otherwise(
        F.concat(F.col("account_id"), extension(F.col("file_name"))))
    return created.select(
        F.col("account_id").alias("id"), "full_name", "email", "mobile", "shop_name", "shop_address",
        "registration_no", document.alias("citizenship_image"), F.lit("pending").alias("status"),
        F.lit(False).alias("verified"), F.col("ts").alias("created_at"), *more)
