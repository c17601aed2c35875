"""Row-level operators: filters, casts and appends."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import parse_double, parse_int


def drop_missing(df: DataFrame, cols: Sequence[str], empty_is_missing: bool = True) -> DataFrame:
    """Keep rows where every listed column is non-null (and, for strings, non-empty)."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        test = F.col(c).isNotNull()
        if empty_is_missing and types.get(c) == "string":
            test = test & (F.col(c) != "")
        cond = cond & test
    return df.filter(cond)


def filter_contains(df: DataFrame, col: str, phrase: str) -> DataFrame:
    """Case-sensitive literal substring filter; NULL never matches."""
    return df.filter(F.col(col).contains(phrase))


def any_keyword(col, keywords: Iterable[str]) -> Column:
    """True when the lower-cased text contains any of the keywords."""
    text = F.lower(F.col(col) if isinstance(col, str) else col)
    return reduce(lambda a, b: a | b, [text.contains(k.lower()) for k in keywords])


def filter_any_keyword(df: DataFrame, col: str, keywords: Iterable[str]) -> DataFrame:
    """Case-insensitive substring match on any keyword ('gun' also matches 'begun')."""
    return df.filter(any_keyword(col, keywords))


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose measures are non-null, not NaN and above zero.

    Spark orders NaN above every number, so ``> 0`` alone would keep NaN.
    """
    cond = reduce(lambda a, b: a & b, [(F.col(c) > 0) & ~F.isnan(F.col(c)) for c in cols])
    return df.filter(cond)


def drop_zero_coordinates(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Drop rows whose latitude or longitude is NULL or exactly 0 (0.5 is kept)."""
    return df.filter((F.col(lat) != 0) & (F.col(lon) != 0))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert string columns to ``int``, ``double`` or ``string`` without raising.

    Integers and doubles go through the strict parsers, so junk becomes NULL.
    """
    exprs = {}
    for name, kind in types.items():
        if kind == "int":
            exprs[name] = parse_int(name)
        elif kind == "double":
            exprs[name] = parse_double(name)
        elif kind == "string":
            exprs[name] = F.col(name).cast(T.StringType())
        else:
            raise ValueError(f"unsupported type {kind!r}")
    return df.withColumns(exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Append tables, matching columns by name; duplicates are kept."""
    return reduce(DataFrame.unionByName, dfs)


def union_by_position(*dfs: DataFrame) -> DataFrame:
    """Append tables, matching columns by position; names come from the first table."""
    return reduce(DataFrame.union, dfs)
