"""Joins by place, time and likeness, and analyses over time, with results worked out by hand on made-up rows."""

import datetime as dt
import glob
import math
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from blotter.operators.joins import crowded_keys, join_crowded, join_latest_before, join_recent_nearby
from blotter.plans import patterns, stations, trends
from blotter.sources import Tables
from blotter.sources.ingest import csv_to_parquet
from blotter.sources.files import read_csv_strings
from tests import rows


def day(text):
    return dt.datetime.strptime(text, "%Y-%m-%d").strftime("%m/%d/%Y 12:00:00 AM")


def test_crowded_keys_lose_and_repeat_no_pair(spark):
    left = spark.createDataFrame([("hot" if i % 3 else f"k{i}", i) for i in range(90)], "k string, a int")
    right = spark.createDataFrame([("hot" if i % 2 else f"k{i}", i) for i in range(70)], "k string, b int")
    got = sorted((r.a, r.b) for r in join_crowded(left, right, ["k"], block_rows=7).collect())
    assert got == sorted((r.a, r.b) for r in left.join(right, "k").collect()) and len(got) > 2000


def test_crowded_keys_are_found_by_a_share_of_the_rows(spark):
    df = spark.range(60_000).select(F.when(F.col("id") < 20_000, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    ((key, n),) = crowded_keys(df, ["k"], 5_000, "n").collect()
    assert key == "hot" and 14_000 < n < 26_000


@pytest.mark.parametrize("lat", [34.0, -0.001, 84.0])
def test_nearby_events_match_brute_force(spark, lat):
    rng = random.Random(5)
    start = dt.date(2020, 1, 1)
    wide = 0.02 / math.cos(math.radians(lat))
    events = [(i, rng.choice("ab"), start + dt.timedelta(rng.randint(0, 70)), lat + rng.uniform(0, 0.02), -118 + rng.uniform(0, wide)) for i in range(500)]
    df = spark.createDataFrame(events, "id int, kind string, day date, lat double, lon double")
    got = {(r.id, r.earlier.id) for r in join_recent_nearby(df, ["kind"], 0.4, 28).collect()}

    def km(a, b):
        x = math.sin(math.radians(b[3] - a[3]) / 2) ** 2 + math.cos(math.radians(a[3])) * math.cos(math.radians(b[3])) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(x))

    assert got == {(a[0], b[0]) for a in events for b in events if a[1] == b[1] and 1 <= (a[2] - b[2]).days <= 28 and km(a, b) <= 0.4}
    assert len(got) > 100


def test_near_repeats_by_hand(spark):
    place = {"crm_cd": "310", "lat": "34.05", "lon": "-118.25"}
    data = [
        {"dr_no": "1", "date_occ": day("2020-01-01"), **place},
        {"dr_no": "2", "date_occ": day("2020-01-01"), **place},
        {"dr_no": "3", "date_occ": day("2020-01-29"), **place, "lat": "34.053"},
        {"dr_no": "4", "date_occ": day("2020-01-30"), **place},
        {"dr_no": "5", "date_occ": day("2020-01-10"), **place, "crm_cd": "330"},
        {"dr_no": "6", "date_occ": day("2020-01-10"), **place, "lat": "34.06"},
        {"dr_no": "7", "date_occ": day("2020-01-10"), **place, "lat": "0"},
    ]
    got = sorted(map(tuple, patterns.near_repeat_incidents(rows.incidents(spark, data + data)).collect()))
    assert got == [("3", "310", 2, "1"), ("4", "310", 1, "3")]


def test_leads_match_brute_force(spark):
    rng = random.Random(7)
    data = []
    for i in range(300):
        codes = rng.sample(["0100", "0200", "0300", "0400", "0500", "0600", "0700"], rng.randint(1, 6)) + (["0999"] if rng.random() < 0.5 else [])
        data.append({"dr_no": str(i), "mocodes": "  ".join(codes), "status_desc": rng.choice(["UNK", "Invest Cont", "Adult Arrest", "", None])})
    got = {(r.dr_no, r["rank"]): (r.lead_dr_no, r.similarity) for r in patterns.open_case_leads(rows.incidents(spark, data)).collect()}
    sets = {d["dr_no"]: (set(d["mocodes"].split()), d["status_desc"]) for d in data}
    expected = {}
    for number, (codes, status) in sets.items():
        if status in ("UNK", "Invest Cont") and len(codes) >= 3:
            found = [(-len(codes & c) / len(codes | c), n) for n, (c, s) in sets.items() if s == "Adult Arrest" and len(c) >= 3 and 4 * len(codes & c) >= 3 * len(codes | c)]
            expected |= {(number, k): (n, -s) for k, (s, n) in enumerate(sorted(found)[:3], 1)}
    assert got == expected and len(got) > 50


def test_code_sets_meet_only_on_what_they_must_share(spark):
    sets = spark.createDataFrame([(list("abcd"), 4), (list("abcd"), 3), (list("abc"), 2), (["a"], 1)], "ranked array<string>, n int")
    met = {n: sorted("".join(r[2:]) for r in patterns.meeting_points(sets.filter(F.col("n") == n), "ranked", F.col("n")).collect()) for n in (1, 2, 3, 4)}
    assert met == {4: ["abc"], 3: ["abc", "abd", "acd", "bcd"], 2: ["abb", "acc", "bcc"], 1: ["aaa"]}


@pytest.mark.parametrize("least", [0.51, 0.6, 2 / 3, 0.75, 1.0])
def test_similar_code_sets_match_brute_force(spark, least):
    rng = random.Random(3)
    sets = sorted({tuple(sorted(rng.sample("abcdefghijkl", rng.randint(1, 10)))) for _ in range(250)})
    left, right = sets[::2], sets[1::2] + sets[:20]
    frame = lambda rows: spark.createDataFrame([(list(r),) for r in sorted(set(rows))], "codes array<string>")
    got = sorted(("".join(r.codes), "".join(r.other_codes), r.similarity) for r in patterns.similar_code_sets(frame(left), frame(right), least).collect())
    alike = lambda a, b: len({*a} & {*b}) / len({*a} | {*b})
    assert got == sorted(("".join(a), "".join(b), alike(a, b)) for a in set(left) for b in set(right) if alike(a, b) >= least) and got


def test_latest_before(spark):
    asked = spark.createDataFrame([("a", 5), ("a", 5), ("a", 3), ("a", 1), ("b", 9), (None, 4)], "k string, at int")
    told = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 4, None), (None, 2, "n")], "k string, since int, v string")
    got = sorted(map(tuple, join_latest_before(asked, told, ["k"], "at", "since").collect()), key=repr)
    assert got == sorted([("a", 5, 4, None), ("a", 5, 4, None), ("a", 3, 1, "x"), ("a", 1, None, None), ("b", 9, None, None), (None, 4, 2, "n")], key=repr)


def test_spike_needs_a_year_and_more_than_the_bound(spark):
    monday = dt.date(2020, 1, 6)
    week = lambda k, n, area=" west ": [{"dr_no": f"{area}{k}-{i}", "area_name": area, "date_occ": day(str(monday + dt.timedelta(7 * k + i % 7)))} for i in range(n)]
    data = week(0, 1) + week(51, 9) + week(52, 2) + week(60, 2) + week(61, 9) + week(61, 9)
    got = [tuple(r) for r in trends.weekly_incident_spikes(rows.incidents(spark, data)).collect()]
    past = [0] * 42 + [9, 2] + [0] * 7 + [2]
    mean = sum(past) / 52
    assert [(g[0], g[1], g[2]) for g in got] == [("WEST", monday + dt.timedelta(7 * 61), 9)]
    assert got[0][3:] == pytest.approx((mean, math.sqrt(sum((x - mean) ** 2 for x in past) / 52)))


def test_forecast_beats_last_year(spark, sample_root):
    incidents = Tables(spark, os.path.join(os.path.dirname(sample_root), "sf0.01")).incidents
    forecast = {(r.area, r.month.month): r.expected_n for r in trends.area_monthly_forecast(incidents, 2024).collect()}
    counts = {(r.area, r.number): r.n for r in trends.monthly_series(incidents, 2025).collect()}
    actual = lambda year: {(a, m): counts.get((a, year * 12 + m - 1), 0) for a, m in forecast}
    missed = lambda guess: sum((guess[k] - n) ** 2 for k, n in actual(2024).items())
    assert missed(forecast) <= 0.9 * missed(actual(2023))
    assert all(math.isfinite(x) and x >= 0 for x in forecast.values()) and len(forecast) % 12 == 0


def test_forecast_of_a_new_area_and_of_later_rows(spark):
    data = [{"dr_no": str(i), "area_name": "New", "date_occ": day("2023-12-05")} for i in range(4)]
    data += [{"dr_no": "later", "area_name": "Later", "date_occ": day("2024-01-05")}]
    got = trends.area_monthly_forecast(rows.incidents(spark, data), 2024).collect()
    assert {r.area for r in got} == {"NEW"} and [r.expected_n for r in got] == [4.0] * 12


def test_boundary_by_hand(spark):
    sites = rows.stations(spark, [("1", "West", 34.0, -118.4), ("2", "East", 34.0, -118.2), ("3", "Gone", None, None), ("4", "Alpha", 34.0, -118.2)])
    place = lambda n, area, lon: {"dr_no": n, "area_name": area, "lat": "34.0", "lon": str(lon)}
    data = [place("1", "West", -118.4), place("2", "West", -118.2), place("3", "east", -118.2), place("4", "Gone", -118.2), place("5", "East ", -118.2)]
    got = {(r.division, r.nearest_division): (r.n, round(r.mean_extra_km, 3)) for r in stations.division_boundary_review(rows.incidents(spark, data), sites).collect()}
    apart = 2 * 6371 * math.asin(math.cos(math.radians(34)) * math.sin(math.radians(0.1)))
    assert got == {("WEST", "WEST"): (1, 0.0), ("WEST", "ALPHA"): (1, round(apart, 3)), ("EAST", "EAST"): (1, 0.0)}


def test_totals_count_an_incident_once(spark):
    data = [{"dr_no": "1", "date_rptd": day("2020-01-01"), "area_name": "a", "crm_cd_desc": x} for x in ("X", "Y", "X")] + [{"dr_no": "2", "crm_cd_desc": ""}]
    got = {tuple(r) for r in trends.incident_totals_report(rows.incidents(spark, data)).collect()}
    assert ("total", None, None, None, 2) in got and ("year", 2020, None, None, 1) in got and ("year", None, None, None, 1) in got
    assert ("offense", None, None, "X", 1) in got and ("year+area+offense", None, None, None, 1) in got and len(got) == 19


def test_large_csv_is_split(spark, scratch):
    path = os.path.join(scratch, "big.csv")
    with open(path, "w") as f:
        f.write("Some Name,b\n" + "".join(f"{i},x\n" for i in range(200_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert read_csv_strings(spark, path).rdd.getNumPartitions() == 1
        counts = csv_to_parquet(spark, [path], f"{scratch}/out", normalize_headers=True, line_breaks=False).collect()
        assert len(glob.glob(f"{scratch}/out/big.parquet/*.parquet")) > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in counts] == [("big", 200_000)]
    assert spark.read.parquet(f"{scratch}/out/big.parquet").agg(F.count_distinct("some_name")).first()[0] == 200_000


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_is_split_unless_quoted_values_hold_line_breaks(spark, scratch, end):
    lines = "".join(f'{i},"x ""{i}"", y"{end}' for i in range(60_000))
    for name, more in (("plain", ""), ("broken", f'60000,"two\nlines"{end}')):
        with open(f"{scratch}/{name}.csv", "w", newline="") as f:
            f.write(f"a,b{end}{lines}{more}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        counts = csv_to_parquet(spark, [f"{scratch}/plain.csv", f"{scratch}/broken.csv"], f"{scratch}/out").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in counts] == [("plain", 60_000), ("broken", 60_001)]
    assert len(glob.glob(f"{scratch}/out/plain.parquet/*.parquet")) > 3
    assert spark.read.parquet(f"{scratch}/out/plain.parquet").filter("b = concat('x \"', a, '\", y')").count() == 60_000
    assert spark.read.parquet(f"{scratch}/out/broken.parquet").filter("b = 'two\nlines'").count() == 1
