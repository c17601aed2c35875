"""Modus-operandi code list and the codes listed on incidents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import tokens
from blotter.operators.codes import WEAPON_KEYWORDS, explode_tokens, keyword_codes, match_any_code, parse_code_lines
from blotter.operators.sketches import heavy_hitters
from blotter.sources import Tables, read_lines, write_parquet


def mo_code_table(code_lines: DataFrame) -> DataFrame:
    """The code list as ``(code, description)``: one row per line that has a space."""
    return parse_code_lines(code_lines, "value")


def ingest_code_table(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read a text code list (one code per line), parse it and write it as Parquet, overwriting."""
    table = mo_code_table(read_lines(spark, path))
    write_parquet(table, out_dir)
    return spark.read.parquet(out_dir)


def weapon_code_list(code_lines: DataFrame, keywords: Iterable[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Parsed code rows whose description mentions a keyword in any case (substring match)."""
    return keyword_codes(mo_code_table(code_lines), keywords)


def incident_mo_tokens(incidents: DataFrame) -> DataFrame:
    """One row per code token on an incident row, with its 1-based position."""
    df = explode_tokens(incidents.select("dr_no", "mocodes"), "mocodes", "code", position="position")
    return df.select("dr_no", "position", "code")


def weapon_incidents(incidents: DataFrame, code_lines: DataFrame, keywords: Iterable[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Each report number with a weapon-code token on any of its rows, once."""
    rows = match_any_code(incidents.select("dr_no", "mocodes"), weapon_code_list(code_lines, keywords), once=False)
    return rows.select("dr_no").distinct()


def unknown_mo_codes(incidents: DataFrame, code_lines: DataFrame) -> DataFrame:
    """Tokens that are no code of the code list, with their number of occurrences.

    Tokens are counted first (partial aggregation), so the anti join sees one
    row per distinct token.
    """
    counts = explode_tokens(incidents.select("mocodes"), "mocodes", "code").groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    known = mo_code_table(code_lines).select("code").distinct()
    return counts.join(known, "code", "left_anti")


def mo_code_frequency(incidents: DataFrame, code_lines: DataFrame) -> DataFrame:
    """Incident rows listing each code at least once, with the code's smallest description."""
    per_row = incidents.select(F.explode(F.array_distinct(tokens("mocodes"))).alias("code"))
    counts = per_row.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    desc = mo_code_table(code_lines).groupBy("code").agg(F.min("description").alias("description"))
    return counts.join(desc, "code", "left").select("code", "description", "n").orderBy(F.col("n").desc(), "code")


def mo_code_pairs(incidents: DataFrame) -> DataFrame:
    """How many incident rows list each unordered pair of different codes together.

    Pairs are formed inside each row by two chained explodes of the row's
    distinct codes (a row lists at most a handful of codes), keeping ``a < b``,
    and counted with partial aggregation.
    """
    rows = incidents.select(F.array_distinct(tokens("mocodes")).alias("_t")).filter(F.size("_t") >= 2)
    firsts = rows.select("_t", F.explode("_t").alias("code_a"))
    pairs = firsts.select("code_a", F.explode("_t").alias("code_b")).filter(F.col("code_a") < F.col("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("n"))


def weapon_share_by_area(incidents: DataFrame, code_lines: DataFrame, keywords: Iterable[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Per upper-cased area, distinct incidents, those with a weapon-code row, and the share.

    One pass: each row's distinct tokens are flagged against the weapon codes
    (a small broadcast side), reduced per (area, dr_no), then per area.
    """
    weapon = weapon_code_list(code_lines, keywords).select(F.col("code").alias("_tok"), F.lit(1).alias("_w")).distinct()
    rows = incidents.filter(F.col("area_name").isNotNull()).select(
        F.upper("area_name").alias("area"), "dr_no", F.explode_outer(F.array_distinct(tokens("mocodes"))).alias("_tok")
    )
    flagged = rows.join(weapon, "_tok", "left").groupBy("area", "dr_no").agg(F.max(F.coalesce("_w", F.lit(0))).alias("w"))
    per_area = flagged.groupBy("area").agg(F.count(F.lit(1)).alias("n_incidents"), F.sum("w").cast("bigint").alias("n_weapon"))
    return per_area.select(
        "area", "n_incidents", "n_weapon", F.round(F.col("n_weapon") / F.col("n_incidents") * 100, 6).alias("weapon_share")
    )


def mo_code_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return mo_code_table(Tables(spark, root).code_lines)


def weapon_code_list_job(spark: SparkSession, root: str) -> DataFrame:
    return weapon_code_list(Tables(spark, root).code_lines)


def incident_mo_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_mo_tokens(Tables(spark, root).incidents)


def weapon_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weapon_incidents(t.incidents, t.code_lines)


def unknown_mo_codes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unknown_mo_codes(t.incidents, t.code_lines)


def mo_code_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mo_code_frequency(t.incidents, t.code_lines)


def mo_code_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return mo_code_pairs(Tables(spark, root).incidents)


def weapon_share_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weapon_share_by_area(t.incidents, t.code_lines)


def approx_frequent_mo_codes(incidents: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Codes listed at least ``min_share`` of all token occurrences, with their counts.

    Uses :func:`blotter.operators.sketches.heavy_hitters`: bounded-memory
    candidate counters, then an exact count of the (at most ``2 / min_share``)
    candidates.
    """
    toks = incidents.select(F.explode(tokens("mocodes")).alias("code"))
    return heavy_hitters(toks, "code", min_share).select(F.col("value").alias("code"), F.col("n").alias("approx_n"))


def approx_frequent_mo_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_frequent_mo_codes(Tables(spark, root).incidents)
