"""Analyses on small made-up tables covering the dirty cases each one must handle."""

import pytest
from pyspark.sql import functions as F

from blotter.functions import AGE_BAND_LABELS
from blotter.plans import activity, age_bands, closure, exports, history, income, mo_codes, quality, stations
from tests import rows

CHILD, YOUNG, ADULT, SENIOR = AGE_BAND_LABELS
DATE = "06/15/2020 12:00:00 AM"


def test_assault_age_bands_edges(spark):
    ages = ["-1", "0", "17", " 17 ", "18", "24", "25", "64", "65", "120", None, "", "n/a", "17.5"]
    data = [{"dr_no": str(i), "crm_cd_desc": "AGGRAVATED ASSAULT - OTHER", "vict_age": a} for i, a in enumerate(ages)]
    data += [{"dr_no": "x", "crm_cd_desc": None, "vict_age": "30"}, {"dr_no": "y", "crm_cd_desc": "aggravated assault", "vict_age": "30"}]
    data += [{"dr_no": "0", "crm_cd_desc": "AGGRAVATED ASSAULT - OTHER", "vict_age": "-1"}]  # same row again counts twice
    got = [tuple(r) for r in age_bands.assault_age_bands(rows.incidents(spark, data)).collect()]
    assert got == [(CHILD, 5), (ADULT, 2), (SENIOR, 2), (YOUNG, 2)]


def _cases(rows_spec):
    out = []
    for i, (area, status) in enumerate(rows_spec):
        out.append({"dr_no": str(i), "date_rptd": DATE, "area_name": area, "status_desc": status})
    return out


def test_closure_leaders_rank_ties_and_cut(spark):
    spec = [("A", "Resolved"), ("A", "Resolved"), ("B", "Resolved"), ("B", "UNK"), ("C", "Resolved"), ("C", "Invest Cont"), ("D", "Resolved"), ("D", "UNK")]
    df = rows.incidents(spark, _cases(spec))
    got = [tuple(r) for r in closure.closure_rate_leaders(df).collect()]
    assert got == [(2020, "A", 100.0, 1), (2020, "B", 50.0, 2), (2020, "C", 50.0, 3)]
    sql = [tuple(r) for r in closure.closure_rate_leaders_sql(spark, df, view="leaders_case").collect()]
    assert sql == got


def test_closure_rate_rounding_and_filters(spark):
    spec = [("E", "Resolved")] + [("E", "UNK")] * 511 + [("F", "unk"), ("F", None), ("F", ""), (None, "Resolved"), ("", "Resolved")]
    data = _cases(spec) + [
        {"dr_no": "z1", "date_rptd": "02/30/2020 12:00:00 AM", "area_name": "F", "status_desc": "UNK"},
        {"dr_no": "z2", "date_rptd": "1/2/2020 01:00:00 AM", "area_name": "F", "status_desc": "UNK"},
        {"dr_no": "z3", "date_rptd": None, "area_name": "F", "status_desc": "UNK"},
    ]
    got = {r.area_name: (r.total, r.closed_case_rate) for r in closure.closure_rate_by_year_area(rows.incidents(spark, data)).collect()}
    assert got == {"E": (512, 0.195313), "F": (1, 100.0)}


def test_income_per_person_cases(spark):
    pop = spark.createDataFrame(
        [("90001", "4.0"), ("501", "3"), ("123456", "2"), ("11111", "0"), ("22222", "-1"), ("33333", "NaN"), ("44444", None), ("55555", "2"), ("55555", "4")],
        "zip_code string, average_household_size string",
    )
    inc = spark.createDataFrame(
        [("90001", "$40,000", "c"), ("00501", "$100", "c"), ("12345", "$10", "c"), ("11111", "$5", "c"), ("22222", "$5", "c"),
         ("33333", "$5", "c"), ("44444", "$5", "c"), ("55555", "800", "d")],
        "zip_code string, estimated_median_income string, community string",
    )
    got = sorted(tuple(r) for r in income.income_per_person(pop, inc).collect())
    assert got == [("00501", 33.333333), ("55555", 200.0), ("55555", 400.0), ("90001", 10000.0)]
    lines = sorted(r.line for r in exports.income_lines(income.income_per_person(pop, inc)).collect())
    assert lines == ["('00501', 33.333333)", "('55555', 200.0)", "('55555', 400.0)", "('90001', 10000.0)"]


def test_income_rejects_bad_money(spark):
    pop = spark.createDataFrame([(z, "2") for z in ("1", "2", "3", "4", "5")], "zip_code string, average_household_size string")
    inc = spark.createDataFrame(
        [("00001", "---", "c"), ("00002", "$0", "c"), ("00003", "-$5", "c"), ("00004", None, "c"), ("00005", "$1,000", "c")],
        "zip_code string, estimated_median_income string, community string",
    )
    assert [tuple(r) for r in income.income_per_person(pop, inc).collect()] == [("00005", 500.0)]


# made-up code list and stations for the distance cases
CODE_LINES = ["0100 Handgun shown", "\t0200 WEAPON used ", "0300 Argument begun", "0400  quiet", "orphan", ""]
STATIONS = [("1", "NORTH", 35.0, -118.0), ("2", "north", 34.5, -118.0), ("3", "NORTH", None, None), ("4", "EAST", 34.0, -117.0)]


def _distance_incidents(spark):
    spec = [
        ("1", "North", "34", "-118", "0100  0200"),
        ("1", "North", "34", "-118", "0100"),
        ("2", "East", "34", "-118", "0300"),
        ("3", "North", "0", "-118", "0100"),
        ("4", "North", "34", "-118", None),
        ("5", "North", "34", "-118", "0400"),
        ("6", "West", "34", "-118", "0100"),
    ]
    return rows.incidents(spark, [{"dr_no": d, "area_name": a, "lat": la, "lon": lo, "mocodes": m} for d, a, la, lo, m in spec])


def test_weapon_station_distance_cases(spark):
    got = stations.weapon_station_distance(_distance_incidents(spark), rows.stations(spark, STATIONS), rows.code_lines(spark, CODE_LINES)).collect()
    assert [(r.division, r.n) for r in got] == [("EAST", 1), ("NORTH", 1)]
    assert got[0].average_distance_km == pytest.approx(92.184406, abs=1e-6)
    assert got[1].average_distance_km == pytest.approx(55.597463, abs=1e-6)


def test_nearest_station_stays_in_division(spark):
    got = {r.dr_no: (r.fid, r.distance_km) for r in stations.nearest_station_per_incident(_distance_incidents(spark), rows.stations(spark, STATIONS)).collect()}
    assert got["2"][0] == "4" and got["2"][1] == pytest.approx(92.184406, abs=1e-6)
    assert got["1"][0] == "2"
    assert "3" not in got and "6" not in got


def test_nearest_station_ties_pick_smallest_fid(spark):
    st = rows.stations(spark, [("9", "A", 34.0, -118.1), ("10", "A", 34.0, -117.9)])
    inc = rows.incidents(spark, [{"dr_no": "1", "area_name": "a", "lat": "34", "lon": "-118"}])
    assert stations.nearest_station_per_incident(inc, st).first().fid == "10"


def test_weapon_code_list_matches_substrings(spark):
    got = [r.code for r in mo_codes.weapon_code_list(rows.code_lines(spark, CODE_LINES)).collect()]
    assert got == ["0100", "0200", "0300"]


def test_mo_code_pairs_and_tokens(spark):
    inc = rows.incidents(spark, [{"dr_no": "1", "mocodes": "0300 0100  0200 0100"}, {"dr_no": "2", "mocodes": "0100"}, {"dr_no": "3", "mocodes": None}])
    pairs = sorted(tuple(r) for r in mo_codes.mo_code_pairs(inc).collect())
    assert pairs == [("0100", "0200", 1), ("0100", "0300", 1), ("0200", "0300", 1)]
    toks = [tuple(r) for r in mo_codes.incident_mo_tokens(inc).orderBy("dr_no", "position").collect()]
    assert toks == [("1", 1, "0300"), ("1", 2, "0100"), ("1", 3, "0200"), ("1", 4, "0100"), ("2", 1, "0100")]


def test_master_merge_later_file_wins(spark):
    early = rows.incidents(spark, [{"dr_no": "1", "status_desc": "Invest Cont"}, {"dr_no": "2", "status_desc": "b"}, {"dr_no": "2", "status_desc": None}])
    late = rows.incidents(spark, [{"dr_no": "1", "status_desc": "Resolved"}, {"dr_no": "3", "status_desc": "x"}])
    got = {r.dr_no: r.status_desc for r in history.incident_master_merge(early, late).collect()}
    assert got == {"1": "Resolved", "2": None, "3": "x"}
    again = history.upsert(history.incident_master_merge(early, late), late)
    assert {r.dr_no: r.status_desc for r in again.collect()} == got


def test_status_changes_are_null_safe(spark):
    early = rows.incidents(spark, [{"dr_no": "1", "status_desc": None}, {"dr_no": "2", "status_desc": "UNK"}, {"dr_no": "3", "status_desc": "x"}])
    late = rows.incidents(spark, [{"dr_no": "1", "status_desc": "Invest Cont"}, {"dr_no": "2", "status_desc": "unk"}, {"dr_no": "3", "status_desc": "x"}])
    got = sorted(tuple(r) for r in history.status_changes_between_files(early, late).collect())
    assert got == [("1", None, "Invest Cont"), ("2", "UNK", "unk")]


def test_sequence_per_area_matches_window(spark):
    data = [{"dr_no": f"{i:03d}", "date_rptd": f"0{1 + i % 9}/1{i % 10}/2020 12:00:00 AM", "area_name": "A" if i % 3 else "B"} for i in range(60)]
    data += data[:5]
    df = rows.incidents(spark, data).repartition(7)
    got = sorted((r.area_name, r.seq, r.dr_no) for r in activity.incident_sequence_per_area(df).collect())
    by_area = {}
    for r in sorted(data, key=lambda r: (r["area_name"], r["date_rptd"][6:10] + r["date_rptd"][:5], r["dr_no"])):
        by_area.setdefault(r["area_name"], []).append(r["dr_no"])
    expected = sorted((a, i + 1, d) for a, ds in by_area.items() for i, d in enumerate(ds))
    assert got == expected


def test_quarantine_reasons_in_order(spark):
    data = [
        {"dr_no": "1", "date_rptd": DATE, "area_name": "A", "status_desc": "UNK", "vict_age": "5", "lat": "34", "lon": "-118"},
        {"dr_no": "2", "date_rptd": "2020-06-15", "area_name": "", "status_desc": None, "vict_age": "17.5", "lat": "0", "lon": "-118"},
    ]
    got = {r.dr_no: (r.valid, r.reasons) for r in quality.quarantine_bad_incidents(rows.incidents(spark, data)).collect()}
    assert got == {"1": (True, []), "2": (False, ["bad_date", "no_area", "no_status", "bad_age", "no_location"])}


def test_text_exports(spark):
    bands = spark.createDataFrame([(ADULT, 3), (CHILD, 5)], "age_group string, n bigint")
    assert [r.line for r in exports.age_band_lines(bands).collect()] == [f"('{CHILD}', 5)", f"('{ADULT}', 3)"]
    leaders = spark.createDataFrame([(2015, "Central Bay", 31.25, 1)], "year int, precinct string, closed_case_rate double, rank int")
    assert [r.line for r in exports.closure_leader_lines(leaders).collect()] == ["2015\tCentral Bay\t31.250000\t1"]


def test_text_export_refuses_existing_path(spark, scratch):
    lines = spark.createDataFrame([("a",)], "line string")
    exports.export_lines(lines, f"{scratch}/out")
    with pytest.raises(Exception):
        exports.export_lines(lines, f"{scratch}/out")
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["a"]


def test_zip_join_coverage(spark):
    pop = spark.createDataFrame([("501", "1"), ("90001", "x")], "zip_code string, average_household_size string")
    inc = spark.createDataFrame([("00501", "$1", "c"), ("12345", "$1", "c")], "zip_code string, estimated_median_income string, community string")
    got = sorted(tuple(r) for r in income.zip_join_coverage(pop, inc).collect())
    assert got == [("00501", True, True), ("12345", False, True), ("90001", True, False)]


def test_union_by_position_takes_first_names(spark):
    from blotter.operators.rows import union_by_position

    a = spark.createDataFrame([("1", "x")], "p string, q string")
    b = spark.createDataFrame([("2", "y")], "r string, s string")
    out = union_by_position(a, b)
    assert out.columns == ["p", "q"] and out.count() == 2
    assert out.filter(F.col("p") == "2").first().q == "y"


def test_division_case_load_agrees_with_parts(spark, odd_root):
    from blotter.plans import dashboard
    from blotter.sources import Tables

    t = Tables(spark, odd_root)
    board = {r.division: r for r in dashboard.division_case_load(t.incidents, t.stations, t.code_lines).collect()}
    roster = {r.division for r in stations.station_roster_clean(t.stations).collect()}
    assert set(board) == roster
    share = {r.area: r for r in mo_codes.weapon_share_by_area(t.incidents, t.code_lines).collect()}
    dist = {r.division: r for r in stations.station_distance_all_incidents(t.incidents, t.stations).collect()}
    for div, row in board.items():
        if div in share:
            assert (row.n_incidents, row.n_weapon_incidents) == (share[div].n_incidents, share[div].n_weapon)
        else:
            assert row.n_incidents == 0 and row.n_rows == 0
        if div in dist:
            assert row.n_located == dist[div].n
            assert row.average_distance_km == pytest.approx(dist[div].average_distance_km, rel=1e-12)


def test_sequence_splits_a_run_of_identical_rows(spark):
    from blotter.operators.sequence import sequence_within

    same = [("A", "1")] * 300 + [("A", "0")] * 5 + [("B", "2")] * 7
    df = spark.createDataFrame(same, "g string, k string").repartition(6)
    out = sequence_within(df, ["g"], ["k"], "seq")
    got = sorted((r.g, r.seq, r.k) for r in out.collect())
    expected = sorted([("A", i + 1, "0") for i in range(5)] + [("A", i + 6, "1") for i in range(300)] + [("B", i + 1, "2") for i in range(7)])
    assert got == expected
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    with_tie = [len(p) for p in tagged.repartitionByRange(6, "g", "k", "_tie").rdd.glom().collect()]
    without_tie = [len(p) for p in tagged.repartitionByRange(6, "g", "k").rdd.glom().collect()]
    assert max(without_tie) >= 300 and max(with_tie) < 300
