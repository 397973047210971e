"""URL filters: allow and block rules for hosts and paths, applied by one sorted sweep.

A host is written in reverse, ``blog.example.org`` as ``org.example.blog.``, so that a rule's host covers itself and all
subdomains as one interval of keys.  URLs and rules are sorted together; while the sweep moves on, a stack holds the
rules whose intervals are open, which are always nested.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Which parts of the web to keep: (rule, verdict).
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block")]


def host_key(host: Column) -> Column:
    """The labels in reverse order, each followed by a dot; an empty host, which covers all, has an empty key."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _part(url: Column, n: int) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, n), F.lit(""))


class _Open:
    """The rules of one host."""

    def __init__(self, key: str):
        self.key, self.paths, self.lengths = key, {}, []

    def add(self, path: str, rule: str, verdict: str) -> None:
        self.paths[path] = (rule, verdict)
        self.lengths = sorted({*self.lengths, len(path)}, reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((self.paths[path[:n]] for n in self.lengths if path[:n] in self.paths), None)


def _sweep(otherwise: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Open] = []
        at = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["part"] != at:
                    stack, at = [], row["part"]
                key = row["key"]
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if row["rule"] is not None:
                    if not stack or stack[-1].key != key:
                        stack.append(_Open(key))
                    stack[-1].add(row["path"], row["rule"], row["verdict"])
                    continue
                fits = [fit for host in stack if (fit := host.longest(row["path"]))]
                # The longest rule; of equally long ones that of the longer host, which opened later.
                rule, verdict = max(reversed(fits), key=lambda fit: len(fit[0]), default=(None, otherwise))
                out.append({"page_id": row["page_id"], "host": row["host"], "path": row["path"], "rule": rule,
                            "verdict": verdict})
            yield pa.RecordBatch.from_pylist(out, schema=_RESULT)

    return sweep


_RESULT = pa.schema([("page_id", pa.int64())] + [(c, pa.string()) for c in ("host", "path", "rule", "verdict")])


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Per page ``page_id``, ``host``, ``path``, the longest ``rule`` that fits and its ``verdict``.

    ``rules`` has rule (host, then path from the first slash on) and verdict.  A rule fits its host and all subdomains if
    the URL's path starts with the rule's path.  Without a fitting rule the verdict is ``otherwise``.  Of equal rules
    with different verdicts the alphabetically last one counts, so block beats allow; null rules are ignored.  A URL that
    is null or has no ``://`` has an empty host and path.  Repeated pages stay separate rows.

    URLs are dealt out by ranges of key and path, so that a host with many pages is spread.  Each range gets the rules
    whose intervals touch it.  Only the bounds of the ranges, two strings per partition, are broadcast.
    """
    host = F.translate(_part(F.col("url"), 1), CAPITALS, SMALL)
    urls = pages.select("page_id", host.alias("host"), _part(F.col("url"), 2).alias("path")).withColumn(
        "key", host_key(F.col("host")))
    urls = stored(urls.repartitionByRange("key", "path", "page_id").withColumn("part", F.spark_partition_id()), "urls")
    bounds = urls.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    rule_host = F.translate(F.substring_index("rule", "/", 1), CAPITALS, SMALL)
    listed = rules.where(F.col("rule").isNotNull()).select(
        "rule", "verdict", host_key(rule_host).alias("key"),
        F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"))
    touching = (F.col("key") <= F.col("high")) & ((F.col("key") >= F.col("low")) | F.col("low").startswith(F.col("key")))
    opening = listed.join(F.broadcast(bounds), touching).drop("low", "high")
    none = F.lit(None)
    events = urls.withColumns({"rule": none.cast("string"), "verdict": none.cast("string")}).unionByName(
        opening.withColumns({"page_id": none.cast("bigint"), "host": none.cast("string")}))
    # At the same key rules come before URLs.
    events = events.repartition("part").sortWithinPartitions(
        "part", "key", F.col("rule").isNull(), "rule", "verdict")
    return events.mapInArrow(_sweep(otherwise), "page_id bigint, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL under RULES; pages without a rule are allowed."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
