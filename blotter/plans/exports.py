"""Text exports of job results for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import format_line, python_pair, shortest_decimal
from blotter.plans.age_bands import assault_age_bands
from blotter.plans.closure import closure_rate_leaders
from blotter.plans.income import income_per_person
from blotter.sources import Tables, write_lines

# Leader line layout: year, precinct, rate with six decimals, rank, separated by tabs.
LEADER_LINE = "%d\t%s\t%.6f\t%d"


def closure_leader_lines(leaders: DataFrame) -> DataFrame:
    """One tab-separated line per leader, ordered by year and rank."""
    line = format_line(LEADER_LINE, "year", "precinct", "closed_case_rate", "rank")
    return leaders.select(line.alias("line"), "year", "rank").orderBy("year", "rank").select("line")


def age_band_lines(bands: DataFrame) -> DataFrame:
    """One printed ``('label', n)`` pair per band, largest count first."""
    return bands.select(python_pair("age_group", "n").alias("line"), "n", "age_group").orderBy(
        F.col("n").desc(), "age_group"
    ).select("line")


def income_lines(rows: DataFrame) -> DataFrame:
    """One printed ``('zip', value)`` pair per joined row, value in shortest round-trip form."""
    line = F.concat(F.lit("('"), F.col("zip_code"), F.lit("', "), shortest_decimal("income_per_person"), F.lit(")"))
    return rows.select(line.alias("line"))


def export_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files; fails if ``path`` exists."""
    write_lines(lines, path, "line")


def closure_leaders_text_export_job(spark: SparkSession, root: str) -> DataFrame:
    """The closure-rate leaders as tab-separated lines (year, area, rate with six decimals, rank)."""
    return closure_leader_lines(closure_rate_leaders(Tables(spark, root).incidents))


def assault_age_bands_text_export_job(spark: SparkSession, root: str) -> DataFrame:
    """The aggravated-assault age-band counts as printed ``('label', n)`` lines, largest first."""
    return age_band_lines(assault_age_bands(Tables(spark, root).incidents))


def income_per_person_text_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Income per person as printed ``('zip', value)`` lines, one per joined row."""
    t = Tables(spark, root)
    return income_lines(income_per_person(t.population, t.income))
