"""Data-quality checks on incident rows: per-row results and per-file counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse_double, parse_int, strict_date, tokens
from blotter.operators.codes import parse_code_lines
from blotter.plans.incidents import typed_incidents
from blotter.sources import INCIDENT_FILES, Tables, write_parquet

# Row checks in the order their names are reported.
ROW_CHECKS = ("bad_date", "no_area", "no_status", "bad_age", "no_location")
# Checks of the per-file report, row checks first.
REPORT_CHECKS = ROW_CHECKS + ("unknown_area", "unknown_code", "repeated_row")


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def row_check_flags(incidents: DataFrame) -> dict[str, Column]:
    """Boolean failure flag per row check."""
    lat, lon = parse_double("lat"), parse_double("lon")
    return {
        "bad_date": strict_date("date_rptd").isNull(),
        "no_area": _missing("area_name"),
        "no_status": _missing("status_desc"),
        "bad_age": parse_int("vict_age").isNull(),
        "no_location": lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0),
    }


def with_reasons(incidents: DataFrame) -> DataFrame:
    """All input columns plus ``reasons`` (failed checks in order) and ``valid``."""
    flags = row_check_flags(incidents)
    reasons = F.array_compact(F.array(*[F.when(flags[name], F.lit(name)) for name in ROW_CHECKS]))
    return incidents.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def quarantine_bad_incidents(incidents: DataFrame) -> DataFrame:
    """One row per input row: dr_no, valid, and the failed checks in order."""
    return with_reasons(incidents).select("dr_no", "valid", "reasons")


def split_incidents(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows as the typed table, and quarantined raw rows with their reasons."""
    checked = with_reasons(incidents)
    valid = typed_incidents(checked.filter("valid").drop("reasons", "valid"))
    bad = checked.filter(~F.col("valid")).drop("valid")
    return valid, bad


def write_quarantine(incidents: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid rows (typed) and quarantined raw rows (with reasons) as two Parquet tables.

    The checks are computed once per write; both writes read the same input.
    """
    valid, bad = split_incidents(incidents)
    write_parquet(valid, valid_path)
    write_parquet(bad, quarantine_path)


def incident_quality_report(
    incidents_with_source: DataFrame, stations: DataFrame, code_lines: DataFrame, sources: Sequence[str] = ()
) -> DataFrame:
    """Rows failing each check per source file, with the file's row count.

    ``sources`` names files that appear in the report even if they hold no rows.

    Two aggregations, each reduced to one row per source before combining:
    identical rows grouped with their counts (giving repeated rows, and the row
    checks and station lookup evaluated once per distinct row), and rows holding
    an unknown code token (a light scan of the code column).
    """
    # Row checks and repeated rows from one aggregation: group identical rows
    # (partial aggregation combines copies before the shuffle), then judge each
    # distinct row once and weight it by its count.
    groups = incidents_with_source.groupBy(*incidents_with_source.columns).agg(F.count(F.lit(1)).alias("_c"))
    flags = row_check_flags(groups)
    keys = stations.select(F.upper("division").alias("_key")).distinct()
    base = groups.select("source", "area_name", "_c", *[flags[n].alias(n) for n in ROW_CHECKS])
    base = base.join(keys, F.upper(base["area_name"]) == keys["_key"], "left")
    base = base.withColumn("unknown_area", F.col("area_name").isNotNull() & F.col("_key").isNull())
    row_counts = base.groupBy("source").agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        F.sum(F.col("_c") - 1).cast("bigint").alias("repeated_row"),
        *[F.sum(F.when(F.col(n), F.col("_c")).otherwise(0)).cast("bigint").alias(n) for n in ROW_CHECKS + ("unknown_area",)],
    )

    known = parse_code_lines(code_lines).select(F.col("code").alias("_tok")).distinct()
    with_id = incidents_with_source.select("source", F.monotonically_increasing_id().alias("_row"), tokens("mocodes").alias("_toks"))
    unknown_rows = (
        with_id.select("source", "_row", F.explode("_toks").alias("_tok"))
        .join(known, "_tok", "left_anti")
        .select("source", "_row")
        .distinct()
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("unknown_code"))
    )

    if sources:
        named = row_counts.sparkSession.createDataFrame([(s,) for s in sources], "source string")
        row_counts = named.join(row_counts, "source", "left").fillna(0, ["n_rows"])
    combined = row_counts.join(unknown_rows, "source", "left")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("n_bad")) for n in REPORT_CHECKS])
    )
    return combined.select("source", "n_rows", stacked.alias("c")).select(
        "source", F.col("c.check").alias("check"), F.col("c.n_bad").alias("n_bad"), "n_rows"
    )


def quarantine_bad_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_bad_incidents(Tables(spark, root).incidents)


def incident_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return incident_quality_report(t.incidents_with_source(), t.stations, t.code_lines, INCIDENT_FILES)
