"""The reusable operators on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from blotter.functions import flag_not_in, fold_case, format_line
from blotter.operators.aggregates import conditional_counts, count_and_mean, count_by, dedupe_by_key, rate_by, rounded_ratio
from blotter.operators.joins import join_ignore_case
from blotter.operators.lineage import stored
from blotter.operators.rows import (
    cast_columns,
    drop_missing,
    drop_zero_coordinates,
    filter_any_keyword,
    filter_contains,
    filter_positive,
    union_by_name,
)
from blotter.operators.windows import min_row_per_key, number_rows, sort_by_keys, sort_by_measure, top_k_per_group


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [("a", "x", 3, 1.0), ("a", "y", 1, 2.0), ("b", "", 2, None), ("b", None, 5, 4.0), ("c", "z", 4, float("nan"))],
        "g string, s string, n int, v double",
    )


def test_row_filters(spark, people):
    assert drop_missing(people, ["s"]).count() == 3
    assert drop_missing(people, ["s"], empty_is_missing=False).count() == 4
    assert [r.s for r in filter_contains(people, "s", "x").collect()] == ["x"]
    words = spark.createDataFrame([("Handgun",), ("begun",), ("WEAPON",), ("knife",), (None,)], "d string")
    assert filter_any_keyword(words, "d", ["gun", "weapon"]).count() == 3
    assert sorted(r.v for r in filter_positive(people, ["v"]).collect()) == [1.0, 2.0, 4.0]
    pts = spark.createDataFrame([(0.5, 1.0), (0.0, 1.0), (1.0, None), (2.0, -3.0)], "lat double, lon double")
    assert drop_zero_coordinates(pts).count() == 2


def test_cast_columns(spark):
    df = spark.createDataFrame([(" 7 ", "1.5", 3), ("x", "nan", 4)], "a string, b string, c int")
    got = cast_columns(df, {"a": "int", "b": "double", "c": "string"}).collect()
    assert [tuple(r) for r in got] == [(7, 1.5, "3"), (None, None, "4")]
    with pytest.raises(ValueError):
        cast_columns(df, {"a": "date"})


def test_unions(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int")
    assert sorted(tuple(r) for r in union_by_name(a, b, a).collect()) == [(1, "x"), (1, "x"), (2, "y")]


def test_aggregates(spark, people):
    assert sorted(tuple(r) for r in count_by(people, ["g"]).collect()) == [("a", 2), ("b", 2), ("c", 1)]
    cc = {r.g: (r.total, r.matched) for r in conditional_counts(people, ["g"], F.col("n") > 2).collect()}
    assert cc == {"a": (2, 1), "b": (2, 1), "c": (1, 1)}
    rates = {r.g: r.rate for r in rate_by(people, ["g"], F.col("n") > 2).collect()}
    assert rates == {"a": 50.0, "b": 50.0, "c": 100.0}
    means = {r.g: (r.n, r.mean) for r in count_and_mean(people, ["g"], "n").collect()}
    assert means == {"a": (2, 2.0), "b": (2, 3.5), "c": (1, 4.0)}
    r = spark.range(1).select(rounded_ratio(F.lit(1), F.lit(3)).alias("a"), rounded_ratio(F.lit(1), F.lit(0)).alias("b")).first()
    assert (r.a, r.b) == (0.333333, None)


def test_dedupe_by_key(spark, people):
    got = {r.g: r.n for r in dedupe_by_key(people, ["g"], ["n"]).collect()}
    assert got == {"a": 1, "b": 2, "c": 4}
    assert dedupe_by_key(people, ["g"]).count() == 3
    nulls = spark.createDataFrame([("k", None), ("k", "a")], "g string, s string")
    assert dedupe_by_key(nulls, ["g"], ["s"]).first().s is None


def test_windows_and_sorts(spark, people):
    ranked = {(r.g, r.n): r.rank for r in number_rows(people, ["g"], [F.col("n").desc()]).collect()}
    assert ranked[("a", 3)] == 1 and ranked[("a", 1)] == 2
    top = top_k_per_group(people, ["g"], [F.col("n").desc()], k=1).collect()
    assert sorted((r.g, r.n) for r in top) == [("a", 3), ("b", 5), ("c", 4)]
    assert sorted((r.g, r.n) for r in min_row_per_key(people, ["g"], ["n"]).collect()) == [("a", 1), ("b", 2), ("c", 4)]
    assert [r.n for r in sort_by_measure(people, "n", ["g"]).collect()] == [5, 4, 3, 2, 1]
    assert [(r.g, r.n) for r in sort_by_keys(people, ["g", "n"]).collect()][:2] == [("a", 1), ("a", 3)]


def test_join_and_text_helpers(spark):
    left = spark.createDataFrame([("North",), ("North ",), (None,)], "a string")
    right = spark.createDataFrame([("NORTH", 1), ("north", 2)], "d string, i int")
    assert join_ignore_case(left, right, "a", "d").count() == 2
    row = spark.range(1).select(
        fold_case(F.lit("Ab"), "lower").alias("l"),
        format_line("%d|%s|%.2f", F.lit(3), F.lit("x"), F.lit(1.005)).alias("f"),
        flag_not_in(F.lit("UNK"), ["UNK"]).alias("z"),
    ).first()
    assert (row.l, row.f, row.z) == ("ab", "3|x|1.01", 0)


def test_stored_rows_leave_no_shuffle_files(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before = files()
    kept = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test")
    assert files() <= before and kept.count() == 7
