"""Typed scans of the shop tables and the snapshot that holds them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources import schemas as S

FORMATS = ("parquet", "csv", "json")


def _literal(value, dtype) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    return F.lit(value).cast(dtype)


def _now_literal(now) -> Column:
    if now is None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(now, dt.datetime):
        now = now.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(now)).cast("timestamp_ntz")


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv", "json": ".json"}[fmt]
    return f"{base.rstrip('/')}/{name}{suffix}"


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", now=None) -> DataFrame:
    """Typed scan of one table, in its declared column order and types.

    Columns the files lack take their declared default (``now`` for timestamps
    that default to the current time, NULL for other nullable columns); a
    missing NOT NULL column without a default is an error.  Columns are read by
    name, so the files may hold them in any order or hold extra ones.
    """
    table = S.TABLES[name]
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    if fmt == "json":
        reader = reader.option("multiLine", "false")
    if fmt == "parquet":
        present = set(reader.load(path).columns)
    elif fmt == "csv":
        # The header names the columns; types are never inferred.
        present = set(reader.option("inferSchema", "false").load(path).columns)
    else:
        # JSON lines: the distinct top-level keys over every line (a bounded result), no type inference.
        keys = spark.read.text(path).select(F.explode(F.json_object_keys("value")).alias("k")).distinct()
        present = {r["k"] for r in keys.collect()}
    read_schema = [f for f in table.schema.fields if f.name in present]
    from pyspark.sql.types import StructType

    if fmt == "csv":
        # CSV carries text; read strings and cast with try_cast so bad cells become NULL.
        from pyspark.sql.types import StringType, StructField

        raw = reader.schema(StructType([StructField(f.name, StringType()) for f in read_schema])).load(path)
        typed = {f.name: (F.col(f.name) if isinstance(f.dataType, StringType)
                          else F.col(f.name).try_cast(f.dataType)) for f in read_schema}
    else:
        raw = reader.schema(StructType(read_schema)).load(path)
        typed = {f.name: F.col(f.name) for f in read_schema}
    out = []
    for c in table.columns:
        if c.name in typed:
            out.append(typed[c.name].cast(c.dtype).alias(c.name))
        elif c.default is S.NOW:
            out.append(_now_literal(now).alias(c.name))
        elif c.default is not None:
            out.append(_literal(c.default, c.dtype).alias(c.name))
        elif not c.not_null:
            out.append(_literal(None, c.dtype).alias(c.name))
        else:
            raise ValueError(f"{name}: required column {c.name!r} is missing from {path}")
    return raw.select(*out)


class Shop:
    """A snapshot of the shop: one DataFrame per table.

    Operators take a ``Shop`` and return DataFrames; change jobs return a new
    ``Shop`` with the changed tables replaced.  Tables are opened on first use,
    and every frame is lazy, so a job scans only the tables and columns it needs.
    """

    NAMES = ("admins", "customers", "shopkeepers", "products", "cart", "order_headers", "order_items",
             "shopkeeper_orders", "order_status_history", "category_sizes", "line_changes", "api_requests")

    def __init__(self, frames: dict[str, DataFrame] | None = None, source: tuple | None = None,
                 changed: frozenset[str] = frozenset()):
        unknown = set(frames or {}) - set(self.NAMES)
        if unknown:
            raise ValueError(f"unknown tables {sorted(unknown)}")
        self._frames = dict(frames or {})
        self._source = source  # (spark, base, fmt, now) to open tables from on demand
        self._changed = changed

    @classmethod
    def load(cls, spark: SparkSession, base: str, fmt: str = "parquet", now=None) -> "Shop":
        """A snapshot whose tables are ``<base>/<table>.<fmt>``, opened on first use."""
        return cls({}, (spark, base, fmt, now))

    @classmethod
    def of(cls, **frames: DataFrame) -> "Shop":
        return cls(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            source = self.__dict__["_source"]
            if source is None:
                raise ValueError(f"the snapshot has no {name} table")
            spark, base, fmt, now = source
            frames[name] = load_table(spark, name, table_path(base, name, fmt), fmt, now)
        return frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def loaded(self) -> list[str]:
        """Names of the tables opened or replaced so far."""
        return [n for n in self.NAMES if n in self._frames]

    def changed(self) -> list[str]:
        """Names of the tables replaced since the snapshot was opened."""
        return [n for n in self.NAMES if n in self._changed]

    def with_tables(self, **changes: DataFrame) -> "Shop":
        """A new snapshot with some tables replaced."""
        frames = dict(self._frames)
        frames.update(changes)
        return Shop(frames, self._source, self._changed | changes.keys())
