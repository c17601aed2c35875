"""Rows at the edge of what the jobs accept, with results worked out by hand on made-up rows."""

import os

from pyspark.sql import functions as F

from blotter.functions import strict_date
from blotter.operators.windows import min_row_per_key
from blotter.plans.age_bands import assault_age_bands
from blotter.plans.quality import REPORT_CHECKS, incident_quality_report
from blotter.sources import Tables
from blotter.sources.files import read_csv_strings


def test_date_followed_by_line_break_is_no_date(spark):
    df = spark.createDataFrame([("01/07/2010 12:00:00 AM",), ("01/07/2010 12:00:00 AM\n",)], "d string")
    assert [r[0] is None for r in df.select(strict_date("d")).collect()] == [False, True]
    assert [r[0] is None for r in df.select(strict_date(F.col("d"))).collect()] == [False, True]


def test_quoted_line_break_stays_in_its_row(spark, scratch):
    path = os.path.join(scratch, "rows.csv")
    with open(path, "w") as f:
        f.write('a,b\n"x\ny",1\nz,2\n')
    assert sorted((r.a, r.b) for r in read_csv_strings(spark, path).collect()) == [("x\ny", "1"), ("z", "2")]


def test_null_measure_never_wins(spark):
    df = spark.createDataFrame([("a", None), ("a", 2), ("b", None)], "g string, n int")
    assert sorted((r.g, r.n) for r in min_row_per_key(df, ["g"], ["n"]).collect()) == [("a", 2), ("b", None)]


def test_report_lists_files_without_rows(spark, odd_root):
    t = Tables(spark, odd_root)
    rows = t.incidents_with_source().filter("source = 'crimes_2010_2019'")
    report = incident_quality_report(rows, t.stations, t.code_lines, ["crimes_2010_2019", "crimes_2020_2025"]).collect()
    assert len(report) == 2 * len(REPORT_CHECKS)
    assert all((r.n_bad, r.n_rows) == (0, 0) for r in report if r.source == "crimes_2020_2025")
