"""Hand-worked results: upserts over compacted tables, first-seen numbers, yearly distances, samples, grid joins."""

import glob
import os
import random

from blotter.operators.graph import connected_components
from blotter.operators.lineage import checkpoint_dir, stored
from blotter.plans import age_bands, network, stations
from blotter.sources import Tables
from tests import rows


def test_distance_by_year_takes_the_earliest_year_and_the_smallest_place(spark):
    codes = rows.code_lines(spark, ["0302 Hand gun shown", "0400 Force used"])
    sites = rows.stations(spark, [("1", "NORTH", 10.0, 20.0), ("2", "SOUTH", 30.0, 40.0)])
    here = {"lat": "10", "lon": "20", "mocodes": "0302 0400"}
    day = lambda year: f"01/02/{year} 12:00:00 AM"
    found = stations.weapon_station_distance_by_year(
        rows.incidents(
            spark,
            [
                {**here, "dr_no": "1", "area_name": "North", "date_rptd": day(2021)},
                {**here, "dr_no": "1", "area_name": "South", "date_rptd": day(2020)},
                {**here, "dr_no": "2", "area_name": "north", "date_rptd": day(2020)},
                {**here, "dr_no": "3", "area_name": "North", "date_rptd": "unknown"},
                {**here, "dr_no": "4", "area_name": "Harbour", "date_rptd": day(2020)},
                {**here, "dr_no": "5", "area_name": "North", "date_rptd": day(2022), "mocodes": "0400"},
                {**here, "dr_no": "6", "area_name": "North", "date_rptd": day(2022), "lon": "0"},
                {**here, "dr_no": "7", "area_name": "North", "date_rptd": day(2022)},
                {**here, "dr_no": "8", "area_name": None, "date_rptd": day(2022)},
            ],
        ),
        sites,
        codes,
    )
    assert [tuple(r) for r in found.collect()] == [(2020, "NORTH", 2, 0.0), (2022, "NORTH", 1, 0.0)]


def test_sample_does_not_depend_on_how_files_are_split(spark, odd_root):
    def sample():
        keyed = Tables(spark, odd_root).incidents_with_row_key()
        found = age_bands.sampled_age_band_estimate(keyed, fraction=0.3, phrase="", row_key="row_key")
        return keyed.rdd.getNumPartitions(), sorted(tuple(r) for r in found.collect())

    whole = sample()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split = sample()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert split[0] > whole[0] and whole[1] and split[1] == whole[1]


def test_near_points_link_at_every_latitude(spark):
    # Pairs about 40 m apart along a parallel, and one point 100 m away from the first pair.
    points = [("a", 0.0, 10.0), ("b", 0.0, 10.00036), ("c", 60.0, 10.0), ("d", 60.0, 10.00072), ("e", -88.0, 10.0), ("f", -88.0, 10.0103), ("g", 0.0, 10.00126)]
    found = network.proximity_edges(spark.createDataFrame(points, "id string, lat double, lon double"), 0.05)
    assert sorted(tuple(r) for r in found.collect()) == [("a", "b"), ("c", "d"), ("e", "f")]


def test_dense_places_cluster_without_listing_their_pairs(spark):
    """Made-up points: a dense block, scattered ones, some around a pole and some that lie beyond it."""
    rng = random.Random(4)
    places = {(round(34 + rng.random() * 0.002, 4), round(-118 + rng.random() * 0.002, 4)) for _ in range(300)}
    places |= {(34 + rng.random() * 0.01, -118.1 + rng.random() * 0.01) for _ in range(400)}
    places |= {(89.999 + rng.random() * 0.001, rng.uniform(-170, 170)) for _ in range(40)} | {(200.0, 10.0), (200.0, 10.0001), (200.0, 90.0)}
    points = stored(spark.createDataFrame([(f"{i:04}", *p) for i, p in enumerate(sorted(places))], "id string, lat double, lon double"), "points")
    expected = connected_components(points, network.proximity_edges(points, 0.05))
    found = network.proximity_components(points, 0.05)
    assert sorted(map(tuple, found.select("id", "component").collect())) == sorted(map(tuple, expected.collect()))
    # Far fewer links than pairs: the dense block alone has thousands.
    dense = stored(points.filter("lat < 34.0021 and lon > -118.01"), "dense")
    written = lambda: set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/blotter-edges-*"))
    before = written()
    network.proximity_components(dense, 0.05).count()
    most = max(spark.read.parquet(p).count() for p in written() - before)
    assert most < network.proximity_edges(dense, 0.05).count() / 10
