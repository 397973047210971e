"""Search and text helpers shared by reports and storefront queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank(col: Column) -> Column:
    """True for NULL or the empty string (whitespace is not blank)."""
    return col.isNull() | (col == F.lit(""))


def fallback(col: Column | str, default: str) -> Column:
    """``col`` unless it is NULL or '', else ``default``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(blank(col), F.lit(default)).otherwise(col)


def contains_literal(cols: list[Column | str], term: str) -> Column:
    """Any column holds ``term`` as a literal substring, ignoring letter case.

    Lower-casing is per Unicode character; ``%`` and ``_`` are ordinary
    characters and the term is not trimmed.  An empty term matches every row.
    """
    needle = F.lower(F.lit(term))
    tests = [F.coalesce(F.lower(F.col(c) if isinstance(c, str) else c).contains(needle), F.lit(False))
             for c in cols]
    return reduce(lambda a, b: a | b, tests)


def like_pattern(term: str) -> str:
    """``'%' + term + '%'`` with ``%`` and ``_`` in the term kept as wildcards.

    A backslash in the term is taken literally.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def search_any(cols: list[Column | str], term: str | None) -> Column | None:
    """Report search: any column matches ``%term%`` ignoring letter case.

    Returns None (no filter) for a missing or empty term.
    """
    if term is None or term == "":
        return None
    pattern = F.lit(like_pattern(term))
    tests = [F.coalesce((F.col(c) if isinstance(c, str) else c).ilike(pattern), F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, tests)


def exact_filter(col: str, value: str | None) -> Column | None:
    """Exact filter that an empty value or 'all' turns off."""
    if value is None or value == "" or value == "all":
        return None
    return F.col(col) == F.lit(value)


def apply_filters(df, *conds):
    for c in conds:
        if c is not None:
            df = df.filter(c)
    return df


def extension(file_name: Column) -> Column:
    """File extension with its dot, from the last '.'; '' when there is none."""
    return F.when(F.instr(file_name, ".") > 0, F.regexp_extract(file_name, r"(\.[^.]*)$", 1)).otherwise(F.lit(""))
