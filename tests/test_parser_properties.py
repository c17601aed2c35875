"""Parsers agree with plain-Python statements of the same rules on random dirty strings."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.functions import pad_zip, parse_double, parse_int, parse_money, strict_date, tokens

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
NUMBERISH = st.text(alphabet="0123456789-+.eE $,\tNaIfy d", max_size=10)


def py_int(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_double(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def py_date(s):
    if s is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)", s):
        return None
    try:
        d = dt.date(int(s[6:10]), int(s[0:2]), int(s[3:5]))
    except ValueError:
        return None
    return d


def collect(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), NUMBERISH), min_size=1, max_size=40))
def test_parse_int_matches_rule(spark, values):
    assert collect(spark, values, parse_int("v")) == [py_int(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), NUMBERISH), min_size=1, max_size=40))
def test_parse_double_and_money_match_rule(spark, values):
    assert collect(spark, values, parse_double("v")) == [py_double(v) for v in values]
    money = [None if v is None else v.replace("$", "").replace(",", "") for v in values]
    assert collect(spark, values, parse_money("v")) == [py_double(v) for v in money]


DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=4)


@SETTINGS
@given(st.lists(st.tuples(DIGITS, DIGITS, st.text(alphabet="0123456789", min_size=4, max_size=4), DIGITS, st.sampled_from(["AM", "PM", "am", "XM"])), min_size=1, max_size=40))
def test_strict_date_matches_rule(spark, parts):
    values = [f"{m.zfill(2) if len(m) < 3 else m}/{d}/{y} {h.zfill(2)}:30:00 {ampm}" for m, d, y, h, ampm in parts]
    assert collect(spark, values, strict_date("v")) == [py_date(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123 ", max_size=12)), min_size=1, max_size=40))
def test_tokens_and_zip_match_rule(spark, values):
    expected_tokens = [None if v is None else [t for t in v.split(" ") if t] for v in values]
    assert collect(spark, values, tokens("v")) == expected_tokens
    def py_zip(v):
        if v is None:
            return None
        t = v.strip(" \t\n\r\f\v")
        return t.rjust(5, "0") if len(t) < 5 else t
    assert collect(spark, values, pad_zip("v")) == [py_zip(v) for v in values]
