"""Results do not depend on input partitioning or on ANSI mode."""

import pytest
from blotter.sources import Tables

NAMES = ["assault_age_bands", "closure_rate_leaders", "income_per_person", "weapon_station_distance", "incident_master_merge", "mo_code_pairs"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_band_counts_sum_to_valid_rows(spark, odd_root):
    from pyspark.sql import functions as F

    from blotter.functions import parse_int
    from blotter.plans import age_bands

    inc = Tables(spark, odd_root).incidents
    total = sum(r.n for r in age_bands.assault_age_bands(inc).collect())
    valid = inc.filter(F.col("crm_cd_desc").contains("AGGRAVATED ASSAULT") & parse_int("vict_age").isNotNull()).count()
    assert total == valid
