"""Aggravated assaults per victim age band, and related age-band views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import AGE_BAND_EDGES, AGE_BAND_LABELS, age_band, is_closed, parse_int, strict_year
from blotter.operators.aggregates import count_by, percentage
from blotter.operators.rows import drop_missing
from blotter.plans.incidents import ASSAULT_PHRASE
from blotter.sources import Tables


def _banded(incidents: DataFrame, edges, labels, *extra) -> DataFrame:
    df = incidents.select(age_band(parse_int("vict_age"), edges, labels).alias("age_group"), *extra)
    return df.filter(F.col("age_group").isNotNull())


def assault_age_bands(
    incidents: DataFrame,
    phrase: str = ASSAULT_PHRASE,
    edges: Sequence[int] = AGE_BAND_EDGES,
    labels: Sequence[str] = AGE_BAND_LABELS,
) -> DataFrame:
    """Incidents whose offense contains ``phrase`` (case-sensitive), counted per age band.

    Rows without a parseable age are dropped; every row counts, repeats included.
    Ordered by count descending, then band label.
    """
    matching = incidents.filter(F.col("crm_cd_desc").contains(phrase))
    counts = count_by(_banded(matching, edges, labels), ["age_group"])
    return counts.orderBy(F.col("n").desc(), F.col("age_group").asc())


def assault_age_bands_by_function(incidents: DataFrame, phrase: str = ASSAULT_PHRASE, classify=None) -> DataFrame:
    """:func:`assault_age_bands` with a Python rule for the bands, for rules that column expressions can't state.

    ``classify`` maps a pandas Series of ages as written to one of labels, NULL for those without a band; the default is the
    standard rule. Rows are counted by age first, so Python sees each way to write an age once a task, not every row.
    """
    from blotter.operators.udf import age_group_labels, classify_values  # needs pandas, which no other analysis does

    ages = count_by(incidents.filter(F.col("crm_cd_desc").contains(phrase)), ["vict_age"], "rows")
    banded = classify_values(ages, "vict_age", classify or age_group_labels, "age_group").filter(F.col("age_group").isNotNull())
    return banded.groupBy("age_group").agg(F.sum("rows").alias("n")).orderBy(F.col("n").desc(), F.col("age_group").asc())


def assault_age_bands_by_year(
    incidents: DataFrame,
    phrase: str = ASSAULT_PHRASE,
    edges: Sequence[int] = AGE_BAND_EDGES,
    labels: Sequence[str] = AGE_BAND_LABELS,
) -> DataFrame:
    """Matching incidents per (report year, age band); rows without year or age dropped."""
    matching = incidents.filter(F.col("crm_cd_desc").contains(phrase))
    banded = _banded(matching, edges, labels, strict_year("date_rptd").alias("year")).filter(F.col("year").isNotNull())
    counts = count_by(banded, ["year", "age_group"])
    return counts.select("year", "age_group", "n").orderBy("year", F.col("n").desc(), "age_group")


def closure_rate_by_age_band(
    incidents: DataFrame, edges: Sequence[int] = AGE_BAND_EDGES, labels: Sequence[str] = AGE_BAND_LABELS
) -> DataFrame:
    """Closed-case percentage per victim age band over all incidents with an age and a usable status."""
    usable = drop_missing(incidents.select("vict_age", "status_desc"), ["status_desc"])
    banded = _banded(usable, edges, labels, is_closed("status_desc").alias("closed"))
    agg = banded.groupBy("age_group").agg(F.count(F.lit(1)).alias("total"), F.sum("closed").alias("closed"))
    return agg.select("age_group", "total", percentage("closed", "total").alias("closed_case_rate"))


def sampled_age_band_estimate(
    incidents: DataFrame,
    fraction: float = 0.01,
    seed: int = 17,
    phrase: str = ASSAULT_PHRASE,
    edges: Sequence[int] = AGE_BAND_EDGES,
    labels: Sequence[str] = AGE_BAND_LABELS,
    row_key: str | None = None,
) -> DataFrame:
    """Estimate the assault age-band counts from a Bernoulli sample of incident rows.

    Each row enters the sample independently with probability ``fraction``; the
    sampled count is scaled by ``1 / fraction``. With a column ``row_key`` that differs
    between rows, a seed always gives the same sample; without one, Spark's sampler
    repeats a sample only while the input is split into the same partitions.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    if row_key is None:
        sample = incidents.select("crm_cd_desc", "vict_age").sample(withReplacement=False, fraction=fraction, seed=seed)
    else:
        draw = F.pmod(F.xxhash64(row_key, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
        sample = incidents.filter(draw < fraction)
    counts = assault_age_bands(sample, phrase, edges, labels)
    return counts.select("age_group", (F.col("n") / F.lit(fraction)).alias("estimated_n"))


def assault_age_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return assault_age_bands(Tables(spark, root).incidents)


def assault_age_bands_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return assault_age_bands_by_year(Tables(spark, root).incidents)


def closure_rate_by_age_band_job(spark: SparkSession, root: str) -> DataFrame:
    return closure_rate_by_age_band(Tables(spark, root).incidents)


def sampled_age_band_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return sampled_age_band_estimate(Tables(spark, root).incidents_with_row_key(), row_key="row_key")


def assault_age_bands_by_function_job(spark: SparkSession, root: str) -> DataFrame:
    return assault_age_bands_by_function(Tables(spark, root).incidents)
