"""Python classification of a column, for rules that native expressions cannot state.

The analyses never need it: every built-in classifier (such as the age bands)
is a native expression. It exists for callers who bring their own Python
function; rows cross to Python in Arrow batches rather than one at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.bands import AGE_BAND_LABELS


def classify_with_udf(df: DataFrame, col: str, fn: Callable[[object], str | None], out_col: str) -> DataFrame:
    """Add ``out_col = fn(col)`` computed by a Python function returning a nullable string.

    ``fn`` sees one value at a time; an exception inside it fails the job,
    so it should return None for input it cannot classify.
    """
    classify = F.udf(fn, T.StringType(), useArrow=True)
    return df.withColumn(out_col, classify(F.col(col)))


def classify_values(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], out_col: str) -> DataFrame:
    """Like :func:`classify_with_udf` for a function that maps a whole batch of values, a pandas Series, at once."""

    @F.pandas_udf(T.StringType())
    def classify(values: pd.Series) -> pd.Series:
        return fn(values)

    return df.withColumn(out_col, classify(F.col(col)))


def age_group_labels(ages: pd.Series, edges=(18, 25, 65), labels=None) -> pd.Series:
    """Batch form of :func:`age_group_label`."""
    text = ages.str.strip()
    years = pd.to_numeric(text.where(text.str.fullmatch("-?[0-9]{1,10}", na=False)))
    years = years.where((years >= -(2**31)) & (years < 2**31))
    bands = pd.cut(years, [-math.inf, *edges, math.inf], right=False, labels=labels or AGE_BAND_LABELS)
    return bands.astype(object).where(bands.notna(), None)


def age_group_label(age: object, edges=(18, 25, 65), labels=None) -> str | None:
    """Python form of the age-band rule: integer text (outer white space allowed) to its band, else None."""
    labels = labels or AGE_BAND_LABELS
    if age is None:
        return None
    text = str(age).strip()
    body = text[1:] if text.startswith("-") else text
    if not body.isascii() or not body.isdigit():
        return None
    value = int(text)
    if not -(2**31) <= value < 2**31:
        return None
    for edge, label in zip(edges, labels):
        if value < edge:
            return label
    return labels[-1]
