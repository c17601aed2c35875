"""Joins by ignoring case, by distance and time, and on keys that many rows share."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km, haversine_sql
from blotter.operators.lineage import stored


def join_ignore_case(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner") -> DataFrame:
    """Equi-join on upper-cased keys, without trimming ('Northgate ' matches nothing)."""
    return left.join(right, F.upper(left[left_key]) == F.upper(right[right_key]), how)


def station_sets(stations: DataFrame, key: str = "division", lat: str = "lat", lon: str = "lon", site_id: str = "fid") -> DataFrame:
    """One row per upper-cased station key with an array of its located sites.

    Sites without both coordinates are left out. The result has one row per
    division and is joined to the incident side without shuffling it: Spark
    broadcasts it when its estimated size is below the broadcast threshold
    (checked by the planner and again at run time by adaptive execution).
    """
    located = stations.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return located.groupBy(F.upper(key).alias("_site_key")).agg(
        F.collect_list(F.struct(F.col(site_id).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))).alias("_sites")
    )


def nearest_within_key(
    points: DataFrame,
    sites: DataFrame,
    point_key: str = "area_name",
    point_lat: str = "lat",
    point_lon: str = "lon",
    site_key: str = "division",
    site_lat: str = "lat",
    site_lon: str = "lon",
    site_id: str = "fid",
    how: str = "inner",
) -> DataFrame:
    """Attach the nearest site among those sharing the record's key (ignoring case).

    Adds ``site_id`` (the nearest site's id, smallest id as text on equal
    distances) and ``distance_km``. Records without a located site of their own
    key are dropped, or kept with NULLs if ``how`` is ``"left"``; sites of other keys
    are never considered. The distance to
    every candidate is computed with array functions on the joined row, so the
    record side is never shuffled or ranked.
    """
    sets = station_sets(sites, site_key, site_lat, site_lon, site_id)
    joined = points.join(sets, F.upper(F.col(point_key)) == F.col("_site_key"), how)
    distance = haversine_sql(f"`{point_lat}`", f"`{point_lon}`", "s.lat", "s.lon")
    best = F.expr(f"array_min(transform(_sites, s -> named_struct('d', {distance}, 'id', s.id)))")
    return joined.withColumn("_best", best).select(
        *points.columns, F.col("_best.id").alias(site_id), F.col("_best.d").alias("distance_km")
    )


def crowded_keys(df: DataFrame, keys: Sequence[str], rows: int, count: str) -> DataFrame:
    """The ``keys`` that more than about ``rows`` rows share, with the estimated number of these as ``count``.

    A key counts by about a hundred of each ``rows`` rows, picked by a hash of their content, so that hardly any
    rows are shuffled where few keys repeat.
    """
    share = max(rows // 100, 1)
    some = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(share)) == 0)
    return some.groupBy(*keys).agg((F.count(F.lit(1)) * share).alias(count)).filter(F.col(count) > rows)


def join_crowded(left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 5_000) -> DataFrame:
    """Inner join on ``keys`` in which no task compares more than about ``block_rows`` rows of one key with as many.

    Keys with more rows are dealt into blocks on both sides, and every block of one side meets every
    block of the other exactly once. Only the crowded keys are copied for that. Their sizes are estimated
    (:func:`crowded_keys`), which decides on the number of blocks and never on the result. Other column names must differ.
    Rows are dealt by their content, so both sides should hold each row once.
    """
    blocks = lambda n: F.ceil(F.coalesce(n, F.lit(1)) / block_rows).cast("int").alias(n)
    sizes = crowded_keys(left, keys, block_rows, "_lefts").join(crowded_keys(right, keys, block_rows, "_rights"), list(keys), "full")
    crowded = stored(sizes.select(*keys, blocks("_lefts"), blocks("_rights")), "crowded-keys")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(*df.columns), F.coalesce(own, F.lit(1))).cast("int")
        meets = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        known = df.join(crowded, list(keys), "left")
        return known.select(*df.columns, block.alias(f"{own}_no"), meets.alias(f"{other}_no"))

    sides = dealt(left, "_lefts", "_rights"), dealt(right, "_rights", "_lefts")
    return sides[0].join(sides[1], [*keys, "_lefts_no", "_rights_no"]).drop("_lefts_no", "_rights_no")


def join_recent_nearby(events: DataFrame, keys: Sequence[str], radius_km: float, days: int) -> DataFrame:
    """Pair each event with the earlier ones that share its ``keys``, within ``radius_km`` and 1 to ``days`` days before.

    ``events`` has ``lat``, ``lon`` in degrees and a date ``day``. The result has its columns, the same columns of the
    earlier event in a struct ``earlier``, and ``days_before``. Events meet in cells of place and time: a cell is two
    radii wide and ``days`` days long, so an event looks into two rows, two columns and two periods at
    most. Every row of cells has its own width in degrees of longitude. Crowded cells are split (:func:`join_crowded`).
    """
    reach = radius_km / (EARTH_RADIUS_KM * math.pi / 180) * 1.01
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    cell = lambda value, width: F.floor(value / width).cast("long")

    def stretch() -> Column:
        """How many degrees of longitude are as wide as one of latitude, at the row's edge that is nearer to a pole."""
        edge = F.greatest(F.abs("_row"), F.abs(F.col("_row") + 1)) * (2 * reach) + reach
        return 1 / F.greatest(F.cos(F.radians(F.least(edge, F.lit(90.0)))), F.lit(1e-6))

    around = lambda low, high: F.explode(F.sequence(low, high))
    earlier = events.select(*keys, F.struct(*events.columns).alias("earlier"), "lon", cell(F.col("lat"), 2 * reach).alias("_row"), cell(number, days).alias("_period"))
    earlier = earlier.withColumn("_column", cell(F.col("lon"), 2 * reach * stretch())).drop("lon")
    later = events.withColumn("_row", around(cell(F.col("lat") - reach, 2 * reach), cell(F.col("lat") + reach, 2 * reach)))
    column = lambda side: cell(F.col("lon") + side * reach * stretch(), 2 * reach * stretch())
    later = later.withColumn("_column", around(column(-1), column(1))).withColumn("_period", around(cell(number - days, days), cell(number - 1, days)))
    met = join_crowded(later, earlier, [*keys, "_row", "_column", "_period"]).withColumn("days_before", F.datediff("day", "earlier.day"))
    near = haversine_km(F.col("lat"), F.col("lon"), F.col("earlier.lat"), F.col("earlier.lon")) <= radius_km
    return met.filter(F.col("days_before").between(1, days) & near).select(*events.columns, "earlier", "days_before")


def join_latest_before(df: DataFrame, history: DataFrame, by: Sequence[str], at: str, since: str) -> DataFrame:
    """Join each row with the latest row of ``history`` that shares its ``by`` columns and has ``since`` before ``at``.

    Adds the other columns of ``history``, NULL where there is no earlier row. ``history`` holds one row per
    ``by`` and ``since``. What is latest is found once for each distinct (``by``, ``at``), so the order of time is
    followed on those few rows, while ``df`` itself only takes part in an equality join.
    """
    values = F.struct(since, *[c for c in history.columns if c not in (*by, since)])
    moments = df.select(*by, F.col(at).alias("_at"), F.lit(None).cast(history.select(values).schema[0].dataType).alias("_known")).distinct()
    line = history.select(*by, F.col(since).alias("_at"), values.alias("_known")).unionByName(moments)
    # At the same moment, rows that ask come before those that tell, so nothing counts as known on its own date.
    before = Window.partitionBy(*by).orderBy("_at", F.col("_known").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    found = line.withColumn("_latest", F.last("_known", ignorenulls=True).over(before)).filter("_known is null")
    found = found.select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_at"), "_latest")
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by] + [F.col(at).eqNullSafe(F.col("_at"))]
    return df.join(found, same, "left").select(*df.columns, "_latest.*")
