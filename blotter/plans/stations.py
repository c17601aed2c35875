"""Incidents against police stations: pairing, distances, nearest station, division summaries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import haversine_km, parse_double, strict_year
from blotter.functions.geo import haversine_ratio_sql, ratio_km
from blotter.operators.aggregates import dedupe_by_key
from blotter.operators.codes import WEAPON_KEYWORDS, match_any_code
from blotter.operators.joins import join_ignore_case, nearest_within_key, station_sets
from blotter.operators.windows import sort_by_measure
from blotter.plans.incidents import geocoded_incidents
from blotter.plans.mo_codes import weapon_code_list
from blotter.sources import Tables


def clean_stations(stations: DataFrame) -> DataFrame:
    """Stations as (fid, division, lat, lon): ``y`` is latitude, ``x`` longitude, both parsed."""
    return stations.select("fid", "division", parse_double("y").alias("lat"), parse_double("x").alias("lon"))


def incident_station_pairs(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Incident rows paired with every station whose division equals the area ignoring case."""
    pairs = join_ignore_case(incidents.select("dr_no", "area_name"), stations.select("fid", "division"), "area_name", "division")
    return pairs.select("dr_no", "area_name", "fid", "division")


def incident_station_distances(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Distance from each located incident row to every located station of its division."""
    sets = station_sets(clean_stations(stations))
    located = geocoded_incidents(incidents)
    joined = located.join(sets, F.upper("area_name") == F.col("_site_key"), "inner")
    exploded = joined.select("dr_no", "lat", "lon", F.explode("_sites").alias("s"))
    return exploded.select(
        "dr_no", F.col("s.id").alias("fid"), haversine_km("lat", "lon", "s.lat", "s.lon").alias("distance_km")
    )


def nearest_station_per_incident(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """For each located incident row, the nearest station of its own division and the distance."""
    nearest = nearest_within_key(geocoded_incidents(incidents), clean_stations(stations))
    return nearest.select("dr_no", "fid", "distance_km")


def station_roster_clean(stations: DataFrame) -> DataFrame:
    """Per upper-cased division: stations usable for distances and those without coordinates."""
    s = clean_stations(stations)
    usable = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return s.groupBy(F.upper("division").alias("division")).agg(
        F.count_if(usable).cast("bigint").alias("n_stations"), F.count_if(~usable).cast("bigint").alias("n_unlocated")
    )


def unmatched_area_names(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Area names (as written) matching no station division ignoring case, with their row counts."""
    counts = incidents.filter(F.col("area_name").isNotNull()).groupBy("area_name").agg(F.count(F.lit(1)).alias("n"))
    keys = stations.select(F.upper("division").alias("_key")).distinct()
    unmatched = counts.join(keys, F.upper(counts["area_name"]) == keys["_key"], "left_anti")
    return sort_by_measure(unmatched, "n", ["area_name"])


def nearest_station_by_incident(located: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per report number (its smallest area, lat, lon) with its division and the km to that division's nearest station."""
    survivors = dedupe_by_key(located.select("dr_no", "area_name", "lat", "lon"), ["dr_no"], ["area_name", "lat", "lon"])
    nearest = nearest_within_key(survivors, clean_stations(stations))
    return nearest.select(F.upper("area_name").alias("division"), "dr_no", "distance_km")


def weapon_incident_distances(incidents: DataFrame, stations: DataFrame, code_lines: DataFrame, keywords: Iterable[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Distinct located weapon-coded incidents with their division and nearest-station distance.

    Coordinate filter, then the weapon-code semi join, then one survivor per
    report number, then the nearest station (a per-division array joined by
    broadcast when small), so the incident side is shuffled once, on dr_no.
    """
    located = incidents.select("dr_no", "area_name", "lat", "lon", "mocodes")
    typed = located.select("dr_no", "area_name", parse_double("lat").alias("lat"), parse_double("lon").alias("lon"), "mocodes")
    typed = typed.filter((F.col("lat") != 0) & (F.col("lon") != 0))
    weapon_rows = match_any_code(typed, weapon_code_list(code_lines, keywords), once=False)
    return nearest_station_by_incident(weapon_rows, stations)


def _per_division(distances: DataFrame) -> DataFrame:
    agg = distances.groupBy("division").agg(F.count(F.lit(1)).alias("n"), F.avg("distance_km").alias("average_distance_km"))
    return sort_by_measure(agg, "n", ["division"])


def weapon_station_distance(incidents: DataFrame, stations: DataFrame, code_lines: DataFrame, keywords: Iterable[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Per division: distinct weapon-coded incidents and their mean km to the division's nearest station."""
    return _per_division(weapon_incident_distances(incidents, stations, code_lines, keywords))


def weapon_station_distance_by_year(incidents: DataFrame, stations: DataFrame, code_lines: DataFrame, keywords: Iterable[str] = WEAPON_KEYWORDS) -> DataFrame:
    """Per report year and division: distinct weapon-coded incidents and their mean km to the division's nearest station.

    An incident's place is the smallest (area, lat, lon) of its rows, NULLs first, and its year the
    earliest one; both come from one aggregation, which combines repeated rows before the shuffle.
    """
    located = incidents.select(
        "dr_no", "area_name", parse_double("lat").alias("lat"), parse_double("lon").alias("lon"), strict_year("date_rptd").alias("year"), "mocodes"
    ).filter((F.col("lat") != 0) & (F.col("lon") != 0))
    weapon_rows = match_any_code(located, weapon_code_list(code_lines, keywords), once=False)
    places = weapon_rows.groupBy("dr_no").agg(F.min(F.struct("area_name", "lat", "lon")).alias("place"), F.min("year").alias("year"))
    dated = places.filter("year is not null").select("year", "place.*")
    nearest = nearest_within_key(dated, clean_stations(stations))
    agg = nearest.groupBy("year", F.upper("area_name").alias("division")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("distance_km").alias("average_distance_km")
    )
    return agg.orderBy("year", F.col("n").desc(), "division")


def station_distance_all_incidents(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division: distinct located incidents of any kind and their mean km to the nearest station."""
    return _per_division(nearest_station_by_incident(geocoded_incidents(incidents), stations))


def approx_station_distance_quantiles(
    incidents: DataFrame, stations: DataFrame, code_lines: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of weapon-incident distances per division.

    ``percentile_approx`` keeps a bounded summary per group; each returned value
    is an actual distance whose rank is within ``n / accuracy`` of the exact rank.
    """
    d = weapon_incident_distances(incidents, stations, code_lines)
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return d.groupBy("division").agg(q.alias("q")).select(
        "division", F.col("q")[0].alias("p50_km"), F.col("q")[1].alias("p90_km")
    )


def division_boundary_review(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Which divisions handle incidents that lie nearer to another division's station, and how much farther their own is.

    One row per handling division and division of the nearest station, also where both are the same. At equal
    distances a division's own station wins, then the smallest name. An incident's place is its smallest (area, lat, lon),
    NULLs first. Distances are computed once per division and place. The list of all
    located stations travels with each division, so it should hold thousands of stations at most.
    """
    cases = dedupe_by_key(geocoded_incidents(incidents), ["dr_no"], ["area_name", "lat", "lon"])
    places = cases.groupBy(F.upper("area_name").alias("division"), "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    located = clean_stations(stations).filter("lat is not null and lon is not null").select(F.upper("division").alias("name"), "lat", "lon").distinct()
    everywhere = located.groupBy(F.lit(0).alias("list")).agg(F.collect_list(F.struct("name", "lat", "lon")).alias("sites"))
    divisions = located.select("name", F.lit(0).alias("list")).distinct().join(everywhere, "list").select(F.col("name").alias("division"), "sites")
    far = haversine_ratio_sql("lat", "lon", "s.lat", "s.lon")
    ranked = f"transform(sites, s -> named_struct('far', {far}, 'foreign', s.name != division, 'name', s.name))"
    near = places.join(divisions, "division").select("division", "n", F.expr(ranked).alias("near"))
    near = near.select("division", "n", F.array_min("near").alias("nearest"), F.array_min(F.filter("near", lambda s: ~s["foreign"])).alias("own"))
    extra = F.sum(F.col("n") * (ratio_km(F.col("own.far")) - ratio_km(F.col("nearest.far")))) / F.sum("n")
    return near.groupBy("division", F.col("nearest.name").alias("nearest_division")).agg(F.sum("n").alias("n"), extra.alias("mean_extra_km"))


def incident_station_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return incident_station_pairs(t.incidents, t.stations)


def incident_station_distances_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return incident_station_distances(t.incidents, t.stations)


def nearest_station_per_incident_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return nearest_station_per_incident(t.incidents, t.stations)


def station_roster_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return station_roster_clean(Tables(spark, root).stations)


def unmatched_area_names_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unmatched_area_names(t.incidents, t.stations)


def weapon_station_distance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weapon_station_distance(t.incidents, t.stations, t.code_lines)


def weapon_station_distance_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weapon_station_distance_by_year(t.incidents, t.stations, t.code_lines)


def station_distance_all_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return station_distance_all_incidents(t.incidents, t.stations)


def division_boundary_review_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return division_boundary_review(t.incidents, t.stations)


def approx_station_distance_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_station_distance_quantiles(t.incidents, t.stations, t.code_lines)
