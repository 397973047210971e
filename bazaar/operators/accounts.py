"""Account lookups for many requests at once: taken emails, login resolution, profiles.

Emails compare ignoring letter case only (``lower`` on both sides); spaces and
accents count.  The three account tables are stacked into one frame with a
role and a priority, so every lookup is one equi-join on ``lower(email)`` or
``upper(id)`` rather than a probe per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import blank
from bazaar.operators.requests import requests_for
from bazaar.sources.tables import Shop

# Login precedence: an email held by an admin resolves to the admin first.
ROLE_PRIORITY = (("admin", 0), ("customer", 1), ("shopkeeper", 2))


def accounts(shop: Shop) -> DataFrame:
    """All accounts as (role, priority, id, full_name, email, mobile, created_at, shop_name, status, verified)."""
    def part(df: DataFrame, role: str, prio: int, seller: bool) -> DataFrame:
        extra = ([F.col("shop_name"), F.col("status"), F.col("verified")] if seller else
                 [F.lit(None).cast("string").alias("shop_name"), F.lit(None).cast("string").alias("status"),
                  F.lit(None).cast("boolean").alias("verified")])
        return df.select(F.lit(role).alias("role"), F.lit(prio).alias("priority"), "id", "full_name", "email",
                         "mobile", "created_at", *extra)

    return (part(shop.admins, "admin", 0, False)
            .unionByName(part(shop.customers, "customer", 1, False))
            .unionByName(part(shop.shopkeepers, "shopkeeper", 2, True)))


def taken_emails(shop: Shop, candidates: DataFrame | None = None) -> DataFrame:
    """Candidate emails already used by some account, ignoring letter case only.

    ``candidates`` has an ``email`` column; by default it is the emails in the
    bodies of sign-up requests.  Each distinct candidate string appears once.
    """
    if candidates is None:
        candidates = (requests_for(shop, "signup", fields=["email"])
                      .filter(F.col("ok") & ~blank(F.col("email"))).select("email"))
    used = accounts(shop).select(F.lower("email").alias("k")).distinct()
    return (candidates.select("email").distinct()
            .join(used, F.lower(F.col("email")) == F.col("k"), "left_semi"))


def resolve_accounts(shop: Shop, logins: DataFrame | None = None) -> DataFrame:
    """Login lookup: each request's email mapped to role and profile.

    Admin beats customer beats seller; within the winning table the smallest id
    wins.  Unmatched emails give role ``not_found``.  ``logins`` has ``seq``
    and ``email``; by default the login requests of the log.
    """
    if logins is None:
        logins = requests_for(shop, "login", fields=["email"]).select("seq", "email")
    best = (accounts(shop).groupBy(F.lower("email").alias("k"))
            .agg(F.min_by(F.struct("role", "id", "full_name", "email", "shop_name", "status", "verified"),
                          F.struct("priority", "id")).alias("a")))
    j = logins.join(best, F.lower(logins["email"]) == best["k"], "left")
    return j.select("seq",
                    F.coalesce(F.col("a.role"), F.lit("not_found")).alias("role"),
                    F.col("a.id").alias("account_id"), F.col("a.full_name").alias("full_name"),
                    F.col("a.email").alias("email"), F.col("a.shop_name").alias("shop_name"),
                    F.col("a.status").alias("status"), F.col("a.verified").alias("verified"))


def user_profiles(shop: Shop, ids: DataFrame | None = None) -> DataFrame:
    """Profiles for account ids: the first letter (C, S, A) picks the table, the id matches ignoring case.

    Other first letters give ``invalid``; no match gives ``not_found``.
    ``verified`` is the seller's flag and false for customers and admins.
    """
    if ids is None:
        ids = shop.api_requests.filter(F.col("actor_id").isNotNull()).select(F.col("actor_id").alias("id"))
    ids = ids.select("id").distinct()
    role_of = {"C": "customer", "S": "shopkeeper", "A": "admin"}
    first = F.upper(F.substring("id", 1, 1))
    want = F.lit(None).cast("string")
    for letter, role in role_of.items():
        want = F.when(first == letter, F.lit(role)).otherwise(want)
    acc = (accounts(shop).groupBy("role", F.upper("id").alias("uid"))
           .agg(F.min_by(F.struct("full_name", "email", "mobile", "verified", "created_at"), F.col("id")).alias("p")))
    j = ids.withColumn("want", want).join(
        acc, (F.col("want") == acc["role"]) & (F.upper(ids["id"]) == acc["uid"]), "left")
    found = F.col("role").isNotNull()
    return j.select(
        "id",
        F.when(F.col("want").isNull(), "invalid").when(~found, "not_found").otherwise(F.col("want")).alias("role"),
        F.col("p.full_name").alias("full_name"), F.col("p.email").alias("email"),
        F.col("p.mobile").alias("mobile"),
        F.when(F.col("want") == "shopkeeper", F.col("p.verified")).when(found, F.lit(False)).alias("verified"),
        F.col("p.created_at").alias("created_at"))
