"""Incident volume by area and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import parse_int, strict_date, strict_year, strip_outer
from blotter.operators.aggregates import count_by
from blotter.operators.sequence import sequence_within
from blotter.operators.windows import sort_by_measure, top_k_per_group
from blotter.sources import Tables


def incidents_per_area(incidents: DataFrame) -> DataFrame:
    """Rows per area name as written (NULL is its own group), largest first."""
    return sort_by_measure(count_by(incidents.select("area_name"), ["area_name"]), "n", ["area_name"])


def incident_sequence_per_area(incidents: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Number rows 1, 2, ... within each area by report date, then report number.

    Uses a range-partitioned sort and per-partition offsets rather than one
    window per area, so a very large area is spread over many tasks.
    """
    df = incidents.select("area_name", "dr_no", strict_date("date_rptd").alias("reported_date"))
    df = df.filter(F.col("area_name").isNotNull() & F.col("reported_date").isNotNull())
    return sequence_within(df, ["area_name"], ["reported_date", "dr_no"], "seq", checkpoint=checkpoint)


def top_offenses_per_area(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent offense descriptions per area (ties by description)."""
    df = incidents.filter(F.col("area_name").isNotNull() & F.col("crm_cd_desc").isNotNull())
    counts = count_by(df.select("area_name", F.col("crm_cd_desc").alias("offense")), ["area_name", "offense"])
    top = top_k_per_group(counts, ["area_name"], [F.col("n").desc(), F.col("offense").asc()], k)
    return top.select("area_name", "offense", "n", "rank").orderBy("area_name", "rank")


def yearly_incidents_by_area(incidents: DataFrame) -> DataFrame:
    """Rows per (report year, area as written); rows without year or area dropped."""
    df = incidents.select(strict_year("date_rptd").alias("year"), "area_name")
    df = df.filter(F.col("year").isNotNull() & F.col("area_name").isNotNull())
    return count_by(df, ["year", "area_name"]).orderBy("year", "area_name")


def monthly_incident_counts(incidents: DataFrame) -> DataFrame:
    """Rows per calendar month (its first day) of the report date."""
    df = incidents.select(F.trunc(strict_date("date_rptd"), "month").alias("month")).filter(F.col("month").isNotNull())
    return count_by(df, ["month"]).orderBy("month")


def reporting_delay_by_area(incidents: DataFrame) -> DataFrame:
    """Per area: rows with both dates, mean and max days from occurrence to report."""
    df = incidents.select("area_name", F.datediff(strict_date("date_rptd"), strict_date("date_occ")).alias("delay"))
    df = df.filter(F.col("area_name").isNotNull() & F.col("delay").isNotNull())
    return (
        df.groupBy("area_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("delay").alias("mean_delay_days"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
        .orderBy("area_name")
    )


def approx_distinct_incidents_by_area(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct report numbers per upper-cased area.

    The sketch is merged across tasks, so memory per area stays bounded however
    many rows the area holds. ``rsd`` is the target relative standard deviation.
    """
    df = incidents.filter(F.col("area_name").isNotNull()).select(F.upper("area_name").alias("area"), "dr_no")
    return df.groupBy("area").agg(F.approx_count_distinct("dr_no", rsd).cast("double").alias("approx_incidents"))


def approx_victim_age_quartiles(incidents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of victim age per upper-cased area (bounded-memory summaries)."""
    df = incidents.filter(F.col("area_name").isNotNull()).select(F.upper("area_name").alias("area"), parse_int("vict_age").alias("age"))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return df.filter(F.col("age").isNotNull()).groupBy("area").agg(q.alias("q")).select(
        "area", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def incidents_per_area_job(spark: SparkSession, root: str) -> DataFrame:
    return incidents_per_area(Tables(spark, root).incidents)


def incident_sequence_per_area_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_sequence_per_area(Tables(spark, root).incidents)


def top_offenses_per_area_job(spark: SparkSession, root: str) -> DataFrame:
    return top_offenses_per_area(Tables(spark, root).incidents)


def yearly_incidents_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_incidents_by_area(Tables(spark, root).incidents)


def monthly_incident_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_incident_counts(Tables(spark, root).incidents)


def reporting_delay_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return reporting_delay_by_area(Tables(spark, root).incidents)


def approx_distinct_incidents_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_incidents_by_area(Tables(spark, root).incidents)


def approx_victim_age_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_victim_age_quartiles(Tables(spark, root).incidents)



def reporting_delay_quantiles_by_area(incidents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from occurrence to report, per area.

    Rows as in :func:`reporting_delay_by_area`; ``percentile_approx`` keeps a
    bounded summary per area, so a very large area needs no more memory than a
    small one. Each value is an actual delay whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    df = incidents.select("area_name", F.datediff(strict_date("date_rptd"), strict_date("date_occ")).alias("delay"))
    df = df.filter(F.col("area_name").isNotNull() & F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (
        df.groupBy("area_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("area_name", "n", F.col("q")[0].alias("p50_delay_days"), F.col("q")[1].alias("p90_delay_days"))
        .orderBy("area_name")
    )


def reporting_delay_quantiles_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return reporting_delay_quantiles_by_area(Tables(spark, root).incidents)


def area_name_variants(incidents: DataFrame) -> DataFrame:
    """Each spelling of an area name under its normalised key, with row counts.

    The key is the name upper-cased with outer white space removed; ``n_variants``
    counts the distinct spellings sharing the key, so keys above 1 show names
    that split one area's counts ('Cedar Flats' and 'cedar flats', 'Northgate '
    with a trailing space). NULL names are left out.
    """
    counts = count_by(incidents.filter(F.col("area_name").isNotNull()).select("area_name"), ["area_name"])
    keyed = counts.withColumn("area_key", F.upper(strip_outer("area_name")))
    w = Window.partitionBy("area_key")
    return keyed.select(
        "area_key", "area_name", "n", F.count(F.lit(1)).over(w).alias("n_variants")
    ).orderBy("area_key", F.col("n").desc(), "area_name")


def area_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return area_name_variants(Tables(spark, root).incidents)
