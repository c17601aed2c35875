"""One summary row per station division."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import is_closed
from blotter.operators.aggregates import percentage
from blotter.plans.mo_codes import weapon_share_by_area
from blotter.plans.stations import nearest_station_by_incident, clean_stations
from blotter.plans.incidents import geocoded_incidents
from blotter.sources import Tables


def division_case_load(incidents: DataFrame, stations: DataFrame, code_lines: DataFrame) -> DataFrame:
    """Dashboard row per upper-cased station division.

    Columns: incident rows, rows with a usable status and their closed-case
    rate, distinct incidents and those with a weapon code, distinct located
    incidents and their mean km to the division's nearest station. Every
    division of the station list appears; a division without incidents has
    zero counts and NULL rates. Each part is aggregated to one row per division
    before the final joins.
    """
    divisions = clean_stations(stations).select(F.upper("division").alias("division")).distinct()
    rows = incidents.filter(F.col("area_name").isNotNull()).select(
        F.upper("area_name").alias("division"), is_closed(F.when(F.col("status_desc") != "", F.col("status_desc"))).alias("c")
    )
    volume = rows.groupBy("division").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("c").alias("n_with_status"), F.sum("c").alias("_closed")
    )
    weapons = weapon_share_by_area(incidents, code_lines).select(
        F.col("area").alias("division"), F.col("n_incidents"), F.col("n_weapon").alias("n_weapon_incidents")
    )
    distance = (
        nearest_station_by_incident(geocoded_incidents(incidents), stations)
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("n_located"), F.avg("distance_km").alias("average_distance_km"))
    )
    out = divisions.join(volume, "division", "left").join(weapons, "division", "left").join(distance, "division", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "division",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_with_status", zero).alias("n_with_status"),
        percentage("_closed", "n_with_status").alias("closed_case_rate"),
        F.coalesce("n_incidents", zero).alias("n_incidents"),
        F.coalesce("n_weapon_incidents", zero).alias("n_weapon_incidents"),
        F.coalesce("n_located", zero).alias("n_located"),
        "average_distance_km",
    ).orderBy("division")


def division_case_load_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return division_case_load(t.incidents, t.stations, t.code_lines)
