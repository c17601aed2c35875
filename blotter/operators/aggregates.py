"""Grouped aggregates and de-duplication. All of them reduce rows inside each
task before the shuffle (partial aggregation or a per-task group limit), so a
hot key is combined before it moves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Row count per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def conditional_counts(
    df: DataFrame, keys: Sequence[str], condition: Column, total: str = "total", matched: str = "matched"
) -> DataFrame:
    """Total and matching row counts per group, in one pass."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total), F.count_if(condition).cast("bigint").alias(matched)
    )


def rounded_ratio(num, den, scale: int = 6) -> Column:
    """``num / den`` as a double, rounded half-up to ``scale`` decimals; NULL when ``den`` is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.round(F.try_divide(num.cast("double"), den.cast("double")), scale)


def percentage(num, den, scale: int = 6) -> Column:
    """``num / den * 100`` as a double, rounded half-up to ``scale`` decimals."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.round(num.cast("double") / den.cast("double") * 100, scale)


def rate_by(
    df: DataFrame, keys: Sequence[str], condition: Column, out: str = "rate", scale: int = 6
) -> DataFrame:
    """Matching rows as a rounded percentage of each group, with the group size."""
    counts = conditional_counts(df, keys, condition)
    return counts.select(*keys, "total", percentage("matched", "total", scale).alias(out))


def count_and_mean(df: DataFrame, keys: Sequence[str], value: str, n: str = "n", mean: str = "mean") -> DataFrame:
    """Row count and unrounded mean of a value per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n), F.avg(value).alias(mean))


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key.

    With ``order_by`` the survivor is the row with the smallest ``order_by``
    values (NULLs first) and then the smallest remaining columns, so the choice
    is deterministic. It is written as ``row_number() == 1``, which Spark plans
    as a ``WindowGroupLimit`` on both sides of the shuffle: every map task
    forwards at most one row per key, so a key holding a large share of the rows
    never arrives whole in one task. Without ``order_by`` an arbitrary row is kept.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordering = [F.col(c).asc_nulls_first() for c in [*order_by, *rest]]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
