"""Window operators and sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], out: str = "rank") -> DataFrame:
    """1-based position of each row within its partition.

    The window holds whole partitions in one task, so use it only where each
    partition is small (for example after aggregating); see
    :func:`blotter.operators.sequence.sequence_within` for raw rows.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int = 3, out: str = "rank"
) -> DataFrame:
    """First ``k`` rows per group with their rank; ties never add rows.

    The filter sits right on the window so Spark plans a ``WindowGroupLimit``
    that trims each group before and after the shuffle.
    """
    return number_rows(df, partition_by, order_by, out).filter(F.col(out) <= k)


def min_row_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """The whole row with the smallest ordering value per key (first ``order_by`` wins); NULLs named as columns come last."""
    ranked = number_rows(df, key, [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by], "_rn")
    return ranked.filter(F.col("_rn") == 1).drop("_rn")


def sort_by_measure(df: DataFrame, measure: str, tie_break: Sequence[str]) -> DataFrame:
    """Global sort: measure descending, then the tie-break columns ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_break])


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort on several keys."""
    return df.orderBy(*keys)
