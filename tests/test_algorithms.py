"""Graph, sketch and approximate analyses against brute-force versions on the odd-rows tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions import tokens
from blotter.operators.graph import connected_components, pagerank
from blotter.plans import activity, age_bands, mo_codes, network, stations
from blotter.sources import Tables


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def test_connected_components_small_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in ["a", "b", "c", "d", "e", "f", "g"]], "id string")
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("a", "d"), ("f", "e")], "a string, b string")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g"}


def test_connected_components_long_chain(spark):
    n = 300
    nodes = spark.createDataFrame([(f"{i:04d}",) for i in range(n)], "id string")
    edges = spark.createDataFrame([(f"{i:04d}", f"{i + 1:04d}") for i in range(n - 1)], "a string, b string")
    got = {r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"0000"}


def test_proximity_clusters_match_union_find(spark, odd_root):
    inc = Tables(spark, odd_root).incidents
    got = {r.dr_no: (r.cluster_id, r.cluster_size) for r in network.incident_proximity_clusters(inc).collect()}
    pts = stations.geocoded_incidents(inc).collect()
    best = {}
    for r in pts:
        key = (r.area_name is not None, r.area_name or "", r.lat, r.lon)
        if r.dr_no not in best or key < best[r.dr_no][0]:
            best[r.dr_no] = (key, r.lat, r.lon)
    ids = sorted(best)
    lat = np.radians(np.array([best[i][1] for i in ids]))
    lon = np.radians(np.array([best[i][2] for i in ids]))
    parent = {i: i for i in ids}
    for k in range(len(ids)):
        dlat = lat - lat[k]
        dlon = lon - lon[k]
        a = np.sin(dlat / 2) ** 2 + np.cos(lat[k]) * np.cos(lat) * np.sin(dlon / 2) ** 2
        d = 2 * 6371.0 * np.arctan2(np.sqrt(np.minimum(a, 1)), np.sqrt(1 - np.minimum(a, 1)))
        for j in np.nonzero(d <= 0.05)[0]:
            ra, rb = _find(parent, ids[k]), _find(parent, ids[j])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for i in ids:
        members[_find(parent, i)].append(i)
    expected = {i: (min(ms), len(ms)) for ms in members.values() for i in ms}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, odd_root):
    inc = Tables(spark, odd_root).incidents
    got = {r.code: r.score for r in network.mo_code_cooccurrence_rank(inc).collect()}
    rows = [r[0] for r in inc.select(F.array_distinct(tokens("mocodes"))).collect() if r[0]]
    nodes = sorted({t for r in rows for t in r})
    ix = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in rows:
        for a in r:
            for b in r:
                if a != b:
                    w[ix[a], ix[b]] += 1
    strength = w.sum(axis=1)
    dangling = strength == 0
    p = np.divide(w, strength[:, None], out=np.zeros_like(w), where=strength[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(10000):
        new = 0.15 / n + 0.85 * (r @ p + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-12:
            r = new
            break
        r = new
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for c in nodes:
        assert got[c] == pytest.approx(r[ix[c]], abs=1e-9)


def test_pagerank_dangling_nodes(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    edges = spark.createDataFrame([("a", "b", 1.0)], "a string, b string, w double")
    got = {r.id: r.score for r in pagerank(nodes, edges).collect()}
    assert sum(got.values()) == pytest.approx(1.0)
    assert got["a"] == pytest.approx(got["b"]) and got["c"] < got["a"]


def test_heavy_hitters_bounds(spark, odd_root):
    inc = Tables(spark, odd_root).incidents
    got = {r.code: r.approx_n for r in mo_codes.approx_frequent_mo_codes(inc).collect()}
    toks = [t for r in inc.select(tokens("mocodes")).collect() if r[0] for t in r[0]]
    exact = Counter(toks)
    total = len(toks)
    for code, n in exact.items():
        if n > 0.01 * total:
            assert code in got
        if n < 0.005 * total:
            assert code not in got
    for code, n in got.items():
        assert abs(n - exact[code]) <= 0.001 * total


def _rank_ok(values, v, q, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return v in values and lo - tol * n <= target <= hi + tol * n


def test_approx_quartiles_within_rank_error(spark, odd_root):
    from blotter.functions import parse_int

    inc = Tables(spark, odd_root).incidents
    got = {r.area: r for r in activity.approx_victim_age_quartiles(inc).collect()}
    ages = defaultdict(list)
    for r in inc.filter(F.col("area_name").isNotNull()).select(F.upper("area_name").alias("a"), parse_int("vict_age").alias("v")).collect():
        if r.v is not None:
            ages[r.a].append(r.v)
    assert set(got) == set(ages)
    for area, vals in ages.items():
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(vals, getattr(got[area], name), q, 0.01)


def test_approx_distinct_within_five_percent(spark, odd_root):
    inc = Tables(spark, odd_root).incidents
    got = {r.area: r.approx_incidents for r in activity.approx_distinct_incidents_by_area(inc).collect()}
    exact = {r.area: r.n for r in inc.filter(F.col("area_name").isNotNull()).groupBy(F.upper("area_name").alias("area")).agg(F.countDistinct("dr_no").alias("n")).collect()}
    assert set(got) == set(exact)
    for a, n in exact.items():
        assert abs(got[a] - n) <= 0.05 * n


def test_approx_distance_quantiles_within_rank_error(spark, odd_root):
    t = Tables(spark, odd_root)
    got = {r.division: r for r in stations.approx_station_distance_quantiles(t.incidents, t.stations, t.code_lines).collect()}
    dists = defaultdict(list)
    for r in stations.weapon_incident_distances(t.incidents, t.stations, t.code_lines).collect():
        dists[r.division].append(r.distance_km)
    assert set(got) == set(dists)
    for div, vals in dists.items():
        assert _rank_ok(vals, got[div].p50_km, 0.5, 0.01)
        assert _rank_ok(vals, got[div].p90_km, 0.9, 0.01)


def test_sampled_estimate_within_bound_and_reproducible(spark, odd_root):
    inc = Tables(spark, odd_root).incidents
    f = 0.2
    est = {r.age_group: r.estimated_n for r in age_bands.sampled_age_band_estimate(inc, fraction=f, seed=3).collect()}
    again = {r.age_group: r.estimated_n for r in age_bands.sampled_age_band_estimate(inc, fraction=f, seed=3).collect()}
    assert est == again
    exact = {r.age_group: r.n for r in age_bands.assault_age_bands(inc).collect()}
    for band, n in exact.items():
        assert abs(est.get(band, 0.0) - n) <= 4 * math.sqrt(n * (1 - f) / f)


def test_delay_quantiles_within_rank_error(spark, odd_root):
    from blotter.functions import strict_date

    inc = Tables(spark, odd_root).incidents
    got = {r.area_name: r for r in activity.reporting_delay_quantiles_by_area(inc).collect()}
    rows = inc.select("area_name", F.datediff(strict_date("date_rptd"), strict_date("date_occ")).alias("d")).collect()
    delays = defaultdict(list)
    for r in rows:
        if r.area_name is not None and r.d is not None:
            delays[r.area_name].append(r.d)
    assert set(got) == set(delays)
    for area, vals in delays.items():
        assert got[area].n == len(vals)
        assert _rank_ok(vals, got[area].p50_delay_days, 0.5, 0.01)
        assert _rank_ok(vals, got[area].p90_delay_days, 0.9, 0.01)
