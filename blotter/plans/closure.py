"""Closed-case rates per report year and area, and the yearly leaders."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import OPEN_STATUSES, is_closed, strict_date, strict_year
from blotter.functions.parsing import DATE_SHAPE
from blotter.operators.aggregates import percentage
from blotter.operators.rows import drop_missing
from blotter.operators.windows import top_k_per_group
from blotter.sources import Tables

# The leaders job as one SQL statement over a named view; {view} is filled in
# with a validated identifier, the date shape, open statuses and k are bound as
# parameters. A report date counts when it has the strict shape and names a real
# day (rebuilt as yyyy-MM-dd and cast).
CLOSURE_RATE_LEADERS_SQL = """
WITH usable AS (
  SELECT year(CASE WHEN date_rptd RLIKE :date_shape
                   THEN try_cast(concat(substring(date_rptd, 7, 4), '-', substring(date_rptd, 1, 2), '-',
                                        substring(date_rptd, 4, 2)) AS DATE) END) AS year,
         area_name,
         CASE WHEN array_contains(:open_statuses, status_desc) THEN 0 ELSE 1 END AS is_closed
  FROM {view}
  WHERE date_rptd IS NOT NULL AND date_rptd <> ''
    AND area_name IS NOT NULL AND area_name <> ''
    AND status_desc IS NOT NULL AND status_desc <> ''
),
rates AS (
  SELECT year,
         area_name AS precinct,
         round(CAST(sum(is_closed) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100, 6) AS closed_case_rate
  FROM usable
  WHERE year IS NOT NULL
  GROUP BY year, area_name
),
ranked AS (
  SELECT year, precinct, closed_case_rate,
         row_number() OVER (PARTITION BY year ORDER BY closed_case_rate DESC, precinct ASC) AS rank
  FROM rates
)
SELECT year, precinct, closed_case_rate, rank
FROM ranked
WHERE rank <= :k
ORDER BY year, rank
"""


def usable_cases(incidents: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Rows with a report year, an area and a status, as (year, area_name, is_closed)."""
    df = drop_missing(incidents.select("date_rptd", "area_name", "status_desc"), ["date_rptd", "area_name", "status_desc"])
    df = df.select(
        strict_year("date_rptd").alias("year"), "area_name", is_closed("status_desc", open_statuses).alias("is_closed")
    )
    return df.filter(F.col("year").isNotNull())


def case_counts_by_year_area(incidents: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Total and closed cases per (report year, area as written), in one aggregation."""
    cases = usable_cases(incidents, open_statuses)
    return cases.groupBy("year", "area_name").agg(
        F.count(F.lit(1)).alias("total"), F.sum("is_closed").cast("bigint").alias("closed")
    )


def closure_rate_by_year_area(incidents: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Closed-case percentage (half-up, 6 decimals) for every (report year, area)."""
    counts = case_counts_by_year_area(incidents, open_statuses)
    return counts.select("year", "area_name", "total", percentage("closed", "total").alias("closed_case_rate"))


def closure_rate_leaders(incidents: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES, k: int = 3) -> DataFrame:
    """Per report year, the ``k`` areas with the highest closed-case rate.

    Ties on the rounded rate go to the smaller area name; ties never add rows.
    Aggregation comes first, so each year's window holds one row per area.
    """
    rates = closure_rate_by_year_area(incidents, open_statuses).withColumnRenamed("area_name", "precinct")
    top = top_k_per_group(rates, ["year"], [F.col("closed_case_rate").desc(), F.col("precinct").asc()], k)
    return top.select("year", "precinct", "closed_case_rate", "rank").orderBy("year", "rank")


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def closure_rate_leaders_sql(
    spark: SparkSession,
    incidents: DataFrame,
    view: str = "incidents",
    open_statuses: Sequence[str] = OPEN_STATUSES,
    k: int = 3,
) -> DataFrame:
    """The leaders job as SQL: registers ``incidents`` as temp view ``view`` and queries it."""
    if not _IDENTIFIER.match(view):
        raise ValueError(f"not a plain identifier: {view!r}")
    incidents.createOrReplaceTempView(view)
    sql = CLOSURE_RATE_LEADERS_SQL.format(view=f"`{view}`")
    args = {
        "date_shape": DATE_SHAPE,
        "open_statuses": F.array(*[F.lit(s) for s in open_statuses]),
        "k": k,
    }
    return spark.sql(sql, args=args)


def case_counts_by_year_area_job(spark: SparkSession, root: str) -> DataFrame:
    return case_counts_by_year_area(Tables(spark, root).incidents)


def closure_rate_by_year_area_job(spark: SparkSession, root: str) -> DataFrame:
    return closure_rate_by_year_area(Tables(spark, root).incidents)


def closure_rate_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    return closure_rate_leaders(Tables(spark, root).incidents)


def closure_rate_leaders_sql_job(spark: SparkSession, root: str) -> DataFrame:
    return closure_rate_leaders_sql(spark, Tables(spark, root).incidents)


def closure_rate_change_by_area(incidents: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Each area's closed-case rate per report year next to its rate in the area's previous year with cases.

    ``change`` is the rate minus the previous rate, rounded half-up to 6
    decimals; both are NULL for an area's first year. The window runs over the
    aggregated (year, area) rows, so each area holds one row per year.
    """
    rates = closure_rate_by_year_area(incidents, open_statuses)
    w = Window.partitionBy("area_name").orderBy("year")
    prev = F.lag("closed_case_rate").over(w)
    return rates.select(
        "area_name", "year", "total", "closed_case_rate", prev.alias("previous_rate"),
        F.round(F.col("closed_case_rate") - prev, 6).alias("change"),
    ).orderBy("area_name", "year")


def closure_rate_change_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return closure_rate_change_by_area(Tables(spark, root).incidents)


def monthly_closure_rate(incidents: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Closed-case percentage per calendar month of the report date, over all areas.

    Same usable rows as the yearly rates (report date, area and status present,
    strict date); ``month`` is the first day of the month.
    """
    df = drop_missing(incidents.select("date_rptd", "area_name", "status_desc"), ["date_rptd", "area_name", "status_desc"])
    df = df.select(F.trunc(strict_date("date_rptd"), "month").alias("month"), is_closed("status_desc", open_statuses).alias("c"))
    agg = df.filter(F.col("month").isNotNull()).groupBy("month").agg(F.count(F.lit(1)).alias("total"), F.sum("c").alias("closed"))
    return agg.select("month", "total", percentage("closed", "total").alias("closed_case_rate")).orderBy("month")


def monthly_closure_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_closure_rate(Tables(spark, root).incidents)
