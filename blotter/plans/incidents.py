"""Incident-level views: typing, labelling, flagging and filtering rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import age_band, is_closed, parse_double, parse_int, strict_date, strict_year, tokens
from blotter.operators.rows import drop_missing, drop_zero_coordinates, filter_contains, union_by_name, union_by_position
from blotter.sources import EARLY_INCIDENTS, LATE_INCIDENTS, Tables, write_parquet

ASSAULT_PHRASE = "AGGRAVATED ASSAULT"


def typed_incidents(incidents: DataFrame) -> DataFrame:
    """Raw incident rows as typed columns under stable names; one output row per input row."""
    return incidents.select(
        F.col("dr_no"),
        strict_date("date_rptd").alias("reported_date"),
        strict_date("date_occ").alias("occurred_date"),
        F.col("area_name"),
        F.col("crm_cd_desc").alias("offense_desc"),
        parse_int("vict_age").alias("victim_age"),
        F.col("status_desc"),
        tokens("mocodes").alias("mo_codes"),
        parse_double("lat").alias("lat"),
        parse_double("lon").alias("lon"),
    )


def write_typed_incidents(incidents: DataFrame, path: str) -> None:
    """Write the typed table as Parquet, replacing earlier output."""
    write_parquet(typed_incidents(incidents), path)


def report_year_per_incident(incidents: DataFrame) -> DataFrame:
    """Every row with the calendar year of its report date (NULL when the date is unusable)."""
    return incidents.select("dr_no", strict_year("date_rptd").alias("report_year"))


def victim_age_band_labels(incidents: DataFrame) -> DataFrame:
    """Every row with its parsed victim age and age band (both NULL without an age)."""
    age = parse_int("vict_age")
    return incidents.select("dr_no", age.alias("victim_age"), age_band(age).alias("age_group"))


def incident_closure_flags(incidents: DataFrame) -> DataFrame:
    """Rows with a usable status, flagged open (0) or closed (1)."""
    usable = drop_missing(incidents.select("dr_no", "status_desc"), ["status_desc"])
    return usable.select("dr_no", "status_desc", is_closed("status_desc").alias("is_closed"))


def geocoded_incidents(incidents: DataFrame) -> DataFrame:
    """Rows with a usable location (both coordinates parse and neither is exactly 0)."""
    typed = incidents.select("dr_no", "area_name", parse_double("lat").alias("lat"), parse_double("lon").alias("lon"))
    return drop_zero_coordinates(typed)


def offense_phrase_filter(incidents: DataFrame, phrase: str = ASSAULT_PHRASE) -> DataFrame:
    """Rows whose offense description contains ``phrase`` literally, case-sensitively."""
    return filter_contains(incidents.select("dr_no", "crm_cd_desc"), "crm_cd_desc", phrase)


def distinct_incidents(incidents: DataFrame) -> DataFrame:
    """Both files with exact repeated rows (all columns equal, NULLs equal) kept once."""
    return incidents.distinct()


def typed_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    return typed_incidents(Tables(spark, root).incidents)


def report_year_per_incident_job(spark: SparkSession, root: str) -> DataFrame:
    return report_year_per_incident(Tables(spark, root).incidents)


def victim_age_band_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return victim_age_band_labels(Tables(spark, root).incidents)


def incident_closure_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_closure_flags(Tables(spark, root).incidents)


def geocoded_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    return geocoded_incidents(Tables(spark, root).incidents)


def offense_phrase_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return offense_phrase_filter(Tables(spark, root).incidents)


def distinct_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_incidents(Tables(spark, root).incidents)


def incident_files_union_job(spark: SparkSession, root: str) -> DataFrame:
    """Both period files appended by column name."""
    t = Tables(spark, root)
    return union_by_name(t.early, t.late)


def incident_files_union_by_position_job(spark: SparkSession, root: str) -> DataFrame:
    """Both period files appended by column position; names from the earlier file.

    The files are read with their stored schemas, so the column order is the files' own.
    """
    t = Tables(spark, root)
    return union_by_position(t.table(EARLY_INCIDENTS), t.table(LATE_INCIDENTS))
