"""Data-quality checks over a shop snapshot.

Constraint checks read the declared rules from ``bazaar.sources.schemas`` and
test every row of a table in one pass: each violated rule becomes an element of
an array that is exploded, so a table is scanned once however many rules it
has.  Key checks count keys with a hash aggregate and semi-join the repeated
ones back, and foreign keys are anti-joins against the parent keys.

Consistency checks compare related tables: stored order totals against their
lines, carts against stock, seller lines against headers, the status log
against headers, and the request log against itself for client retries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.sources import schemas as S
from bazaar.sources.tables import Shop

VIOLATION_COLUMNS = ["table_name", "row_key", "column_name", "rule"]


def _violations(df: DataFrame, table: str, key: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Rows (table_name, row_key, column_name, rule) for each check that holds on a row."""
    tagged = F.array_compact(F.array(*[F.when(cond, F.struct(F.lit(col).alias("c"), F.lit(rule).alias("r")))
                                       for col, rule, cond in checks]))
    return (df.select(F.col(key).cast("string").alias("row_key"), F.explode(tagged).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_key", F.col("v.c").alias("column_name"),
                    F.col("v.r").alias("rule")))


def _row_checks(t: S.Table) -> list[tuple[str, str, Column]]:
    checks = []
    for c in t.columns:
        if c.not_null:
            checks.append((c.name, "not_null", F.col(c.name).isNull()))
        if c.length is not None:
            checks.append((c.name, "too_long", F.coalesce(F.char_length(c.name) > c.length, F.lit(False))))
        domain = S.ENUMS.get((t.name, c.name))
        if domain is not None:
            checks.append((c.name, "bad_enum", F.col(c.name).isNotNull() & ~F.col(c.name).isin(*domain)))
    return checks


def _unique_keys(t: S.Table) -> list[tuple[str, list[Column]]]:
    keys = []
    for cols in t.unique:
        folded = [F.lower(c) if (t.name, c) in S.CASE_INSENSITIVE_UNIQUE else F.col(c) for c in cols]
        keys.append((",".join(cols), folded))
    return keys


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` into as many parts as the session sets for shuffles.

    Keys compress so well that adaptive execution would put very many into one task; a stated number of partitions is kept,
    also for what is joined by these keys.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def check_table(df: DataFrame, t: S.Table) -> DataFrame:
    """Violations of one table: NOT NULL, length, enum, duplicate primary key and duplicate unique key.

    Row rules are one pass over the table.  Duplicates are found with a hash
    aggregate of key counts, kept where a count exceeds one, and semi-joined
    back; the duplicated keys are few, so adaptive execution broadcasts them
    and the table is never sorted.
    """
    key = t.key
    parts = [_violations(df, t.name, key, _row_checks(t))]
    keys = [(key, "duplicate_key", [F.col(key)])] + [(name, "duplicate_unique", cols) for name, cols in _unique_keys(t)]
    for name, rule, cols in keys:
        if rule == "duplicate_key":
            # The repeated keys are the answer; there is no need to look for their rows.
            found = df.select(F.col(key).cast("string").alias("row_key")).where("row_key is not null")
            repeated = _spread(found, "row_key").groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1")
            parts.append(repeated.select(F.lit(t.name).alias("table_name"), "row_key", F.lit(name).alias("column_name"),
                                         F.lit(rule).alias("rule")))
            continue
        names = [f"_k{i}" for i in range(len(cols))]
        keyed = df.select(F.col(key).cast("string").alias("row_key"), *[c.alias(n) for c, n in zip(cols, names)])
        nonnull = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])
        keyed = keyed.filter(nonnull)
        repeated = _spread(keyed.select(*names), *names).groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).filter(
            F.col("_n") > 1).drop("_n")
        rows = keyed.join(repeated, names, "left_semi")
        parts.append(rows.select(F.lit(t.name).alias("table_name"), "row_key", F.lit(name).alias("column_name"),
                                 F.lit(rule).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def check_constraints(shop: Shop) -> DataFrame:
    """Every declared-rule violation across the nine shop tables, each distinct row once."""
    parts = [check_table(shop.table(t.name), t) for t in S.SHOP_TABLES]
    return reduce(DataFrame.unionByName, parts).distinct()


def check_foreign_keys(shop: Shop) -> DataFrame:
    """Orphans of the twelve foreign keys; a NULL reference is not an orphan."""
    parts = []
    for child, col, parent, pkey in S.FOREIGN_KEYS:
        key = S.TABLES[child].key
        parents = _spread(shop.table(parent).select(F.col(pkey).alias("_k")), "_k")
        rows = (shop.table(child).select(F.col(key).cast("string").alias("row_key"), F.col(col).alias("_v"))
                .filter(F.col("_v").isNotNull())
                .join(parents, F.col("_v") == F.col("_k"), "left_anti"))
        parts.append(rows.select(F.lit(child).alias("table_name"), "row_key", F.lit(col).alias("column_name"),
                                 F.lit("orphan").alias("rule")))
    return reduce(DataFrame.unionByName, parts).distinct()


def snapshot_audit(shop: Shop) -> DataFrame:
    """Constraint violations followed by foreign-key orphans, each distinct row once."""
    return check_constraints(shop).unionByName(check_foreign_keys(shop)).distinct()


def split_clean_rows(shop: Shop, violations: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(clean, flagged) rows of one table: flagged rows have a key named in ``violations``."""
    t = S.TABLES[name]
    bad = violations.filter(F.col("table_name") == name).select(F.col("row_key").alias("_rk")).distinct()
    df = shop.table(name)
    keyed = df.withColumn("_rk", F.col(t.key).cast("string"))
    clean = keyed.join(bad, "_rk", "left_anti").drop("_rk")
    flagged = keyed.join(bad, "_rk", "left_semi").drop("_rk")
    return clean, flagged


def write_audit(shop: Shop, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the violation table and, per table, its clean and flagged rows under ``path``.

    Layout: ``<path>/violations`` and ``<path>/<table>/{clean,flagged}``, all
    Parquet.  Returns the violations read back from storage.
    """
    base = path.rstrip("/")
    snapshot_audit(shop).write.mode(mode).parquet(f"{base}/violations")
    violations = shop.table("admins").sparkSession.read.parquet(f"{base}/violations")
    for t in S.SHOP_TABLES:
        clean, flagged = split_clean_rows(shop, violations, t.name)
        clean.write.mode(mode).parquet(f"{base}/{t.name}/clean")
        flagged.write.mode(mode).parquet(f"{base}/{t.name}/flagged")
    return violations


def order_total_reconciliation(shop: Shop) -> DataFrame:
    """Orders whose stored total differs from the sum of their line subtotals (0 without lines)."""
    lines = shop.order_items.groupBy("order_id").agg(F.sum("subtotal").alias("lt"), F.count(F.lit(1)).alias("n"))
    j = shop.order_headers.join(lines, "order_id", "left")
    lines_total = F.coalesce(F.col("lt"), F.lit(0)).cast("decimal(20,2)")
    return (j.select("order_id", "total_amount", lines_total.alias("lines_total"),
                     (F.col("total_amount") - lines_total).cast("decimal(21,2)").alias("difference"),
                     F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("line_count"))
            .filter(~F.col("total_amount").eqNullSafe(F.col("lines_total"))))


def cart_over_stock(shop: Shop) -> DataFrame:
    """Cart lines asking for more units than the product has (NULL stock counts as 0)."""
    p = shop.products.select(F.col("p_id").alias("product_id"),
                             F.coalesce(F.col("quantity"), F.lit(0)).cast("int").alias("stock"))
    return (shop.cart.join(p, "product_id", "inner")
            .filter(F.col("quantity") > F.col("stock"))
            .select("cart_id", "customer_id", "product_id", "quantity", "stock"))


def line_status_divergence(shop: Shop) -> DataFrame:
    """Seller lines whose own status differs from their header's (NULL vs value differs, two NULLs agree)."""
    h = shop.order_headers.select("order_id", F.col("status").alias("header_status"))
    return (shop.shopkeeper_orders.join(h, "order_id", "inner")
            .filter(~F.col("status").eqNullSafe(F.col("header_status")))
            .select("id", "order_id", "shopkeeper_id", F.col("status").alias("line_status"), "header_status"))


def status_history_consistency(shop: Shop) -> DataFrame:
    """Each order's latest system or admin event against its header status.

    The latest event is by ``created_at``, ties by the larger ``history_id``;
    seller events are left out.  Orders without such events are inconsistent.
    """
    ev = (shop.order_status_history.filter(F.col("updated_by").isin("system", "admin"))
          .groupBy("order_id")
          .agg(F.max_by("status", F.struct("created_at", "history_id")).alias("last_status"),
               F.count(F.lit(1)).alias("event_count")))
    return (shop.order_headers.select("order_id", F.col("status").alias("header_status"))
            .join(ev, "order_id", "left")
            .select("order_id", "header_status", "last_status",
                    F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint").alias("event_count"),
                    F.coalesce(F.col("last_status") == F.col("header_status"), F.lit(False)).alias("consistent")))


def retried_requests(shop: Shop, window_seconds: int = 10, bucket_seconds: int = 3600) -> DataFrame:
    """Requests that repeat an earlier identical request within ``window_seconds``.

    Identical means the same route, actor, path id and body, NULLs equal.
    ``original_seq`` is the smallest such earlier seq.

    Plan: a range window over ``ts`` per content key and time bucket.  Rows
    within ``window_seconds`` of a bucket edge are copied into the neighbouring
    bucket as candidates only, so a content key repeated very often (a hot
    client) is spread over many buckets and no pair list is ever built.
    """
    secs = F.unix_timestamp(F.col("ts").cast("timestamp"))
    r = shop.api_requests.select("seq", "route", "actor_id", "path_id", "body", secs.alias("t"))
    b = F.floor(F.col("t") / bucket_seconds)
    offset = F.col("t") - b * bucket_seconds
    copies = F.array_compact(F.array(
        F.struct(b.alias("bucket"), F.lit(True).alias("own")),
        F.when(offset >= bucket_seconds - window_seconds, F.struct((b + 1).alias("bucket"), F.lit(False).alias("own"))),
        F.when(offset < window_seconds, F.struct((b - 1).alias("bucket"), F.lit(False).alias("own")))))
    spread = r.select("*", F.explode(copies).alias("h"))
    key = ["route", "actor_id", "path_id", "body", F.col("h.bucket")]
    w = Window.partitionBy(*key).orderBy("t").rangeBetween(-window_seconds, window_seconds)
    return (spread.withColumn("original_seq", F.min("seq").over(w))
            .filter(F.col("h.own") & (F.col("original_seq") < F.col("seq")))
            .select("seq", "original_seq", "route"))
