"""Sinks: bulk appends to table folders and JSON documents for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATS = ("parquet", "csv", "json")
MODES = ("append", "overwrite", "errorifexists", "ignore")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> DataFrame:
    """Write ``df`` to the folder ``path`` and return the folder read back with ``df``'s schema.

    Append adds files beside earlier ones, so a second append doubles every
    row; overwrite replaces the folder's contents.  Timestamps keep their
    type (``timestamp_ntz``) because the read uses the written schema.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    if mode not in MODES:
        raise ValueError(f"unsupported mode {mode!r}; use one of {MODES}")
    writer = df.write.mode(mode).format(fmt)
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
        reader = reader.option("header", "true").option("escape", '"').option("multiLine", "true")
    writer.save(path)
    return reader.load(path)


def export_json(df: DataFrame, key: str | None = None, path: str | None = None) -> DataFrame:
    """One JSON object per row, NULLs kept as ``null``, nested structs and arrays as nested JSON.

    Returns ``(key, doc)`` when ``key`` is given, else ``doc`` alone; with a
    ``path``, the documents are also written there as JSON lines.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("doc")
    out = df.select(F.col(key), doc) if key else df.select(doc)
    if path is not None:
        out.select("doc").write.mode("errorifexists").text(path)
    return out


def write_snapshot(shop, path: str, names: list[str] | None = None, fmt: str = "parquet",
                   mode: str = "errorifexists") -> None:
    """Write tables of a snapshot to ``<path>/<table>.<fmt>``, e.g. the tables a change job returned.

    Write to a new folder: a table must never be overwritten while a job is
    still reading it.  ``names`` defaults to every table the snapshot has
    opened or replaced.
    """
    from bazaar.sources.tables import table_path

    for name in names or shop.loaded():
        table = shop.table(name)
        writer = table.write.mode(mode).format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.save(table_path(path, name, fmt))
