"""Parsing of request bodies and form strings.

Request bodies are JSON text.  Fields are read as strings: a JSON string gives
its text, a JSON number or literal gives its JSON text, and a missing field or
JSON null gives NULL.  Numbers in forms follow the leading-prefix rule of the
web forms: ``"12abc"`` reads as 12, ``"abc"`` as nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Larger than any quantity that a table can hold.
BEYOND = 1 << 62


def is_object(body: Column) -> Column:
    """True when ``body`` is one complete JSON object (not an array, scalar or cut text)."""
    return F.json_object_keys(body).isNotNull() & F.rtrim(body).endswith("}")


def body_fields(body: Column) -> Column:
    """Sorted distinct top-level keys of a JSON object body."""
    return F.array_sort(F.array_distinct(F.json_object_keys(body)))


def parse_body(body: Column, names: list[str], arrays: dict[str, T.DataType] | None = None) -> Column:
    """Struct of the named top-level fields, each as a string (or the given type)."""
    arrays = arrays or {}
    schema = T.StructType([T.StructField(n, arrays.get(n, T.StringType())) for n in names])
    return F.from_json(body, schema)


def empty(col: Column) -> Column:
    """Form emptiness: absent, NULL or ''."""
    return col.isNull() | (col == F.lit(""))


def integer_text(col: Column) -> Column:
    """True for an optional '-' followed by digits (a JSON whole number reads the same)."""
    return F.coalesce(col.rlike(r"^-?[0-9]+$"), F.lit(False))


def as_int(col: Column) -> Column:
    """The integer of an integer text, NULL otherwise or when out of range."""
    return F.when(integer_text(col), col.try_cast("bigint"))


def leading_int(col: Column) -> Column:
    """Leading signed integer after optional spaces (``"12abc"`` -> 12); NULL when none.

    A number with more digits than a bigint holds gives a very large one, or a very small one if it is negative.
    """
    digits = F.regexp_extract(col, r"^\s*([+-]?[0-9]+)", 1)
    beyond = F.when(digits.startswith("-"), F.lit(-BEYOND)).otherwise(F.lit(BEYOND))
    return F.when(digits != "", F.coalesce(digits.try_cast("bigint"), beyond))


def leading_decimal(col: Column) -> Column:
    """Leading decimal number after optional spaces (``"12.5kg"`` -> 12.5); NULL when none."""
    text = F.regexp_extract(col, r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))", 1)
    return F.when(text != "", text.try_cast("decimal(38,10)"))


def whole_number(col: Column) -> Column:
    """True for a whole string that is a number, spaces around it allowed ("12abc" is not)."""
    return F.coalesce(col.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), F.lit(False))
