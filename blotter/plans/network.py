"""Graph views of incidents: code co-occurrence centrality and spatial proximity clusters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import EARTH_RADIUS_KM, haversine_km, tokens
from blotter.operators.aggregates import dedupe_by_key
from blotter.operators.graph import connected_components, pagerank
from blotter.operators.lineage import stored
from blotter.plans.incidents import geocoded_incidents
from blotter.plans.mo_codes import mo_code_pairs
from blotter.sources import Tables


def mo_code_cooccurrence_rank(incidents: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of each code in the graph whose edge weights count incident rows listing both codes."""
    nodes = incidents.select(F.explode(tokens("mocodes")).alias("id")).distinct()
    edges = mo_code_pairs(incidents).select(F.col("code_a").alias("a"), F.col("code_b").alias("b"), F.col("n").cast("double").alias("w"))
    return pagerank(nodes, edges, damping, tol).select(F.col("id").alias("code"), "score")


def proximity_edges(points: DataFrame, radius_km: float) -> DataFrame:
    """Pairs ``(a, b)`` of point ids within ``radius_km`` (haversine).

    Points are bucketed into grid cells at least ``radius_km`` wide in both
    directions. Each row of cells has its own width in degrees of longitude, enough for
    the highest latitude of the row and its neighbours, so a stray point near a pole
    widens no other row. Every pair within the radius then lies in the same or
    adjacent cells; each point is joined only with the points of its 3×3
    neighbourhood and the exact distance is checked. ``points`` must hold one row
    per distinct location.

    The work per location grows with the number of distinct locations in its
    neighbourhood (about 150 m across for a 50 m radius). Coordinates recorded
    to four decimals (about 11 m by 9 m here) bound that to a few hundred
    however many incidents share them.
    """
    deg_km = EARTH_RADIUS_KM * math.pi / 180.0
    cell_lat = radius_km / deg_km * 1.01

    def column_of(lon: str) -> Column:
        highest = (F.greatest(F.abs("_cy"), F.abs(F.col("_cy") + 1)) + 1) * cell_lat
        width = cell_lat / F.greatest(F.cos(F.radians(F.least(highest, F.lit(90.0)))), F.lit(1e-6))
        return F.floor(F.col(lon) / width).cast("long")

    row = F.floor(F.col("lat") / cell_lat).cast("long")
    build = points.select(F.col("id").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), row.alias("_cy"))
    build = build.withColumn("_cx", column_of("lon_b"))
    probe = points.select(
        F.col("id").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), F.explode(F.sequence(row - 1, row + 1)).alias("_cy")
    )
    probe = probe.withColumn("_cx", F.explode(F.sequence(column_of("lon_a") - 1, column_of("lon_a") + 1)))
    pairs = probe.join(build, ["_cy", "_cx"]).filter(F.col("a") < F.col("b"))
    return pairs.filter(haversine_km("lat_a", "lon_a", "lat_b", "lon_b") <= radius_km).select("a", "b")


#: Side of a grid cell as a share of the radius: its diagonal is then shorter than the radius.
CELL_SIDE = 0.7
DEGREE_KM = EARTH_RADIUS_KM * math.pi / 180.0


def _cosine(latitude: Column) -> Column:
    return F.greatest(F.cos(F.radians(F.least(latitude, F.lit(90.0)))), F.lit(1e-6))


def _column_width(row: Column, side: float) -> Column:
    """Degrees of longitude that are as wide as a cell where its row is widest, at the lowest latitude."""
    return F.lit(side) / _cosine(F.least(F.abs(row), F.abs(row + 1)) * side)


def _neighbours(cells: DataFrame, radius_km: float) -> DataFrame:
    """Pairs ``a, b`` of cells that may hold points within the radius, and whether their first points are (``near``)."""
    side = CELL_SIDE * radius_km / DEGREE_KM
    ahead = cells.select(F.col("node").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), F.col("cy").alias("own"), "cx")
    ahead = ahead.withColumn("cy", F.explode(F.sequence(F.col("own") - 2, F.col("own") + 2)))
    highest = F.greatest(*[F.abs(F.col(row) + k) for row in ("own", "cy") for k in (0, 1)]) * side
    reach = F.degrees(2 * F.asin(F.least(math.sin(radius_km / 2 / EARTH_RADIUS_KM) / _cosine(highest), F.lit(1.0)))) * 1.001
    own, width = _column_width(F.col("own"), side), _column_width(F.col("cy"), side)
    first, last = F.floor((F.col("cx") * own - reach) / width), F.floor(((F.col("cx") + 1) * own + reach) / width)
    ahead = ahead.withColumn("cx", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    met = ahead.join(cells.select(F.col("node").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "cy", "cx"), ["cy", "cx"])
    return met.filter("a < b").select("a", "b", (haversine_km("lat_a", "lon_a", "lat_b", "lon_b") <= radius_km).alias("near"))


def proximity_components(points: DataFrame, radius_km: float) -> DataFrame:
    """``id, lat, lon, component`` for points chained within ``radius_km`` (haversine) of each other.

    ``points`` holds one row ``id, lat, lon`` per distinct location. All points of a grid cell lie within the radius, so
    a cell is one node, named by its smallest id, and the links grow with the area that is covered, not with
    the pairs of points in it. Neighbouring cells are first compared by one point each, which joins
    nearly all of them in dense places. All their points are compared only where that leaves them apart.
    """
    side = CELL_SIDE * radius_km / DEGREE_KM
    placed = points.withColumn("cy", F.floor(F.col("lat") / side).cast("long"))
    placed = placed.withColumn("cx", F.floor(F.col("lon") / _column_width(F.col("cy"), side)).cast("long"))
    # Beyond the poles a cell has no known size: such points stay nodes of their own.
    placed = placed.withColumn("alone", F.when(F.abs("lat") <= 90, F.lit(None)).otherwise(F.col("id")))
    cells = placed.groupBy("cy", "cx", "alone").agg(F.min(F.struct("id", "lat", "lon")).alias("first"))
    cells = stored(cells.select(F.col("first.id").alias("node"), "first.lat", "first.lon", "cy", "cx", "alone"), "cells")
    same_cell = (F.col("p.cy") == F.col("c.cy")) & (F.col("p.cx") == F.col("c.cx")) & F.col("p.alone").eqNullSafe(F.col("c.alone"))
    members = stored(placed.alias("p").join(cells.alias("c"), same_cell).select("p.id", "p.lat", "p.lon", "c.node"), "cell-members")

    pairs = stored(_neighbours(cells, radius_km), "cell-pairs")
    groups = connected_components(cells.select(F.col("node").alias("id")), pairs.filter("near"))
    groups = stored(groups.select(F.col("id").alias("node"), F.col("component").alias("part")), "cell-groups")
    left, right = (groups.select(F.col("node").alias(c), F.col("part").alias(f"part_{c}")) for c in ("a", "b"))
    apart = pairs.filter("not near").join(left, "a").join(right, "b").filter("part_a != part_b")
    for c in ("a", "b"):
        apart = apart.join(members.select(F.col("node").alias(c), F.col("lat").alias(f"lat_{c}"), F.col("lon").alias(f"lon_{c}")), c)
    met = apart.filter(haversine_km("lat_a", "lon_a", "lat_b", "lon_b") <= radius_km)
    links = met.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct()
    whole = connected_components(groups.select(F.col("part").alias("id")).distinct(), links).withColumnRenamed("id", "part")
    return members.join(groups, "node").join(whole, "part").select("id", "lat", "lon", "component")


def incident_proximity_clusters(incidents: DataFrame, radius_km: float = 0.05) -> DataFrame:
    """Clusters of located incidents chained within ``radius_km`` of each other.

    One row per report number (smallest area, lat, lon), then:
    incidents at the same coordinates collapse into one node (named by their
    smallest report number), so a location shared by very many incidents is a
    single node; components come from :func:`proximity_components`. Output: dr_no, cluster_id (smallest dr_no of
    the cluster) and cluster_size.
    """
    located = geocoded_incidents(incidents)
    survivors = dedupe_by_key(located, ["dr_no"], ["area_name", "lat", "lon"]).select("dr_no", "lat", "lon")
    survivors = stored(survivors, "located-incidents")
    nodes = survivors.groupBy("lat", "lon").agg(F.min("dr_no").alias("id")).select("id", "lat", "lon")
    located_nodes = proximity_components(nodes, radius_km).select("lat", "lon", F.col("component").alias("cluster_id"))
    members = survivors.join(located_nodes, ["lat", "lon"]).select("dr_no", "cluster_id")
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("dr_no", "cluster_id", "cluster_size")


def mo_code_cooccurrence_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return mo_code_cooccurrence_rank(Tables(spark, root).incidents)


def incident_proximity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_proximity_clusters(Tables(spark, root).incidents)
