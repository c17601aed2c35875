"""Writers keep values intact and follow their overwrite rules."""

import pytest

from blotter.plans import history, income, mo_codes, quality
from blotter.sources import Tables, read_csv_strings
from tests import rows


def test_income_csv_keeps_leading_zeros(spark, scratch):
    pop = spark.createDataFrame([("501", "2")], "zip_code string, average_household_size string")
    inc = spark.createDataFrame([("00501", "$100", "c")], "zip_code string, estimated_median_income string, community string")
    result = income.income_per_person(pop, inc)
    income.write_income_per_person(result, f"{scratch}/p", f"{scratch}/c")
    income.write_income_per_person(result, f"{scratch}/p", f"{scratch}/c")
    assert [tuple(r) for r in read_csv_strings(spark, f"{scratch}/c").collect()] == [("00501", "50.0")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/p").collect()] == [("00501", 50.0)]


def test_quarantine_writes_two_tables(spark, odd_root, scratch):
    inc = Tables(spark, odd_root).incidents
    quality.write_quarantine(inc, f"{scratch}/valid", f"{scratch}/bad")
    valid = spark.read.parquet(f"{scratch}/valid")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert valid.count() + bad.count() == inc.count()
    assert dict(valid.dtypes)["reported_date"] == "date"
    assert bad.filter("size(reasons) = 0").count() == 0


def test_code_table_from_text(spark, scratch):
    path = f"{scratch}/codes.txt"
    # made-up code list, with a tab-indented line, a double space and a line without a code
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("0100 Handgun shown\n\t0200 WEAPON used \n0400  quiet\norphan\n\n")
    table = mo_codes.ingest_code_table(spark, path, f"{scratch}/codes.parquet")
    assert sorted(tuple(r) for r in table.collect()) == [("0100", "Handgun shown"), ("0200", "WEAPON used"), ("0400", " quiet")]


def test_upsert_table_is_idempotent(spark, scratch):
    early = rows.incidents(spark, [{"dr_no": "1", "status_desc": "Invest Cont"}, {"dr_no": "2", "status_desc": "x"}])
    late = rows.incidents(spark, [{"dr_no": "1", "status_desc": "Resolved"}, {"dr_no": "3", "status_desc": "y"}])
    history.write_current_table(history.incident_master_merge(early, early.limit(0)), f"{scratch}/v0", 2)
    v1 = history.upsert_table(spark, f"{scratch}/v0", late, f"{scratch}/v1", 2)
    v2 = history.upsert_table(spark, f"{scratch}/v1", late, f"{scratch}/v2", 2)
    expected = {"1": "Resolved", "2": "x", "3": "y"}
    assert {r.dr_no: r.status_desc for r in v1.collect()} == expected
    assert sorted(map(tuple, v2.collect())) == sorted(map(tuple, v1.collect()))
    with pytest.raises(ValueError):
        history.upsert_table(spark, f"{scratch}/v2", late, f"{scratch}/v2", 2)


def test_ingest_normalises_raw_headers(spark, scratch):
    from blotter.plans import age_bands
    from blotter.sources import Tables
    from blotter.sources.ingest import csv_to_parquet, normalize_header

    assert [normalize_header(h) for h in ["DR_NO", "Date Rptd", "AREA NAME", "Crm Cd Desc", "Part 1-2", "Zip Code"]] == [
        "dr_no", "date_rptd", "area_name", "crm_cd_desc", "part_1_2", "zip_code"
    ]
    path = f"{scratch}/crimes_2010_2019.csv"
    # made-up raw incident rows with spaced, mixed-case headers and an extra column
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("DR_NO,Date Rptd,AREA NAME,Crm Cd Desc,Vict Age,Part 1-2\n")
        fh.write('1,01/02/2020 12:00:00 AM,Central Bay,"AGGRAVATED ASSAULT, OTHER", 17 ,1\n')
        fh.write("2,01/03/2020 12:00:00 AM,Central Bay,AGGRAVATED ASSAULT,30,1\n")
    out = f"{scratch}/parquet"
    assert [tuple(r) for r in csv_to_parquet(spark, [path], out, normalize_headers=True).collect()] == [("crimes_2010_2019", 2)]
    early = Tables(spark, out).early
    assert sorted(tuple(r) for r in age_bands.assault_age_bands(early).collect()) == [("Ενήλικοι", 1), ("Παιδιά", 1)]


def test_command_line_streams_once(spark, odd_root, scratch):
    import glob
    import os
    import shutil

    from blotter.__main__ import main

    source = f"{scratch}/arriving"
    os.makedirs(source)
    for path in glob.glob(f"{odd_root}/crimes_*.parquet"):
        shutil.copy(path, source)
    assert main(["stream", "weapon_alerts", "--source", source, "--work", f"{scratch}/w", "--root", odd_root]) == 0
    from blotter.plans import mo_codes
    from blotter.sources import Tables

    t = Tables(spark, odd_root)
    assert spark.read.parquet(f"{scratch}/w/sink").count() == mo_codes.weapon_incidents(t.incidents, t.code_lines).count()


def test_typed_table_write_replaces_earlier_output(spark, odd_root, scratch):
    from blotter.plans import incidents as incident_plans

    inc = Tables(spark, odd_root).incidents
    incident_plans.write_typed_incidents(inc, f"{scratch}/typed")
    incident_plans.write_typed_incidents(inc, f"{scratch}/typed")
    typed = spark.read.parquet(f"{scratch}/typed")
    assert typed.count() == inc.count()
    assert dict(typed.dtypes) == {
        "dr_no": "string", "reported_date": "date", "occurred_date": "date", "area_name": "string", "offense_desc": "string",
        "victim_age": "int", "status_desc": "string", "mo_codes": "array<string>", "lat": "double", "lon": "double",
    }
