"""Bounded-memory frequency summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.005, candidate_share: float | None = None) -> DataFrame:
    """Values occurring in at least ``min_share`` of the rows, with their counts.

    Two passes, with memory bounded by ``1 / candidate_share`` counters per task:

    1. Spark's frequent-items summary (a mergeable Misra-Gries-style counter
       set, Karp, Schenker and Papadimitriou 2003) proposes candidates; every
       value above ``candidate_share`` is among them, with possible extras;
    2. the candidates (at most ``1 / candidate_share`` rows, so a broadcast of
       bounded size) are counted exactly with partial aggregation, together
       with the total, and those under ``min_share`` of the total are dropped.

    Returns ``(value, n)`` rows; ``n`` is exact for every returned value.
    """
    candidate_share = candidate_share or min_share / 2
    if not 0 < candidate_share <= min_share < 1:
        raise ValueError("need 0 < candidate_share <= min_share < 1")
    values = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull())
    summary = values.freqItems(["value"], candidate_share)
    candidates = summary.select(F.explode("value_freqItems").alias("value"), F.lit(True).alias("_cand"))
    # One pass counts every candidate and, in a single NULL group, all other
    # values, so the total comes from the same aggregation.
    flagged = values.join(F.broadcast(candidates), "value", "left")
    counts = flagged.groupBy(F.when(F.col("_cand"), F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # At most 1 / candidate_share + 1 rows, so one window over all of them is small.
    total = F.sum("n").over(Window.partitionBy())
    counted = counts.withColumn("_total", total)
    return counted.filter(F.col("value").isNotNull() & (F.col("n") >= F.lit(min_share) * F.col("_total"))).select("value", "n")
