"""The Python classifier agrees with the native age-band expression."""

from pyspark.sql import functions as F

from blotter.functions import age_band, parse_int
from blotter.operators.udf import age_group_label, classify_with_udf
from blotter.sources import Tables


def test_udf_band_equals_native_band(spark, odd_root):
    inc = Tables(spark, odd_root).incidents.select("dr_no", "vict_age")
    native = inc.withColumn("g", age_band(parse_int("vict_age")))
    python = classify_with_udf(inc, "vict_age", age_group_label, "g")
    diff = native.select("vict_age", "g").exceptAll(python.select("vict_age", "g"))
    assert diff.count() == 0
    assert python.filter(F.col("g").isNull()).count() == native.filter(F.col("g").isNull()).count()
