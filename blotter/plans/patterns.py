"""Incidents that belong together: repeats nearby, and cases with a like modus operandi."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import OPEN_STATUSES, parse_double, strict_date, tokens
from blotter.operators.joins import join_crowded, join_recent_nearby
from blotter.operators.lineage import stored
from blotter.operators.windows import min_row_per_key, top_k_per_group
from blotter.sources import Tables


def near_repeat_incidents(incidents: DataFrame, radius_km: float = 0.4, days: int = 28) -> DataFrame:
    """Incidents that follow an earlier one of the same offense nearby within ``days`` days.

    One row per such report number with how many it follows (``n_earlier``) and the latest of them. Incidents at
    the same place on the same day count together, so a place that is reported over and over is compared once a day.
    """
    rows = incidents.select("dr_no", "crm_cd", strict_date("date_occ").alias("day"), parse_double("lat").alias("lat"), parse_double("lon").alias("lon"))
    located = rows.filter((F.col("lat") != 0) & (F.col("lon") != 0) & F.col("crm_cd").isNotNull() & F.col("day").isNotNull())
    event = ["crm_cd", "day", "lat", "lon"]
    cases = stored(min_row_per_key(located, ["dr_no"], event), "located-cases")
    events = stored(cases.groupBy(*event).agg(F.count(F.lit(1)).alias("n"), F.min("dr_no").alias("first")), "events")
    pairs = join_recent_nearby(events, ["crm_cd"], radius_km, days)
    latest = F.min(F.struct("days_before", F.col("earlier.first").alias("dr_no")))
    repeats = pairs.groupBy(*event).agg(F.sum("earlier.n").alias("n_earlier"), latest.alias("latest"))
    return cases.join(repeats, event).select("dr_no", "crm_cd", "n_earlier", F.col("latest.dr_no").alias("previous_dr_no"))


def _rarest_first(sets: DataFrame) -> DataFrame:
    """Add ``ranked``: the codes of each set, from the one in the fewest sets to the most common."""
    codes = sets.select("codes", F.explode("codes").alias("code"))
    spread = codes.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    ranked = codes.join(spread, "code").groupBy("codes").agg(F.sort_array(F.collect_list(F.struct("n", "code"))).alias("ranked"))
    return ranked.select("codes", F.col("ranked.code").alias("ranked"))


def meeting_points(sets: DataFrame, ranked: str, shared: Column) -> DataFrame:
    """One row for every way to take three codes, ``code_a, code_b, code_c``, of the array ``ranked`` in its order, among which are
    the first three that it has in common with any array of the same order that holds at least ``shared`` of its codes.

    If as few as two or one may be shared, two or one are taken, and the last of them is repeated.
    """
    taken = F.least(shared, F.lit(3))
    known = sets.withColumns({"_taken": taken, "_rare": F.size(ranked) - shared + taken})
    # Each code is followed by later ones, as long as enough are left for the others.
    places = known.withColumn("_a", F.explode(F.expr("sequence(0, _rare - _taken)")))
    places = places.withColumn("_b", F.explode(F.expr("if(_taken > 1, sequence(_a + 1, _rare - _taken + 1), array(_a))")))
    places = places.withColumn("_c", F.explode(F.expr("if(_taken > 2, sequence(_b + 1, _rare - 1), array(_b))")))
    return places.select(*sets.columns, *[F.get(ranked, F.col(f"_{k}")).alias(f"code_{k}") for k in "abc"])


def similar_code_sets(sets: DataFrame, others: DataFrame, least: float) -> DataFrame:
    """Pairs ``codes, other_codes, similarity`` whose shared codes are at least ``least`` of the codes in either.

    Each table holds distinct, sorted arrays ``codes`` without repeats, and ``least`` is above 0.5. The sizes of two sets tell how
    many codes they must share. So sets meet on both sizes and on the three shared codes that occur in the fewest sets
    (:func:`meeting_points`): a code that a quarter of all cases list, or two that often go together, bring hardly
    any together. Sets that meet on several such triples count at the first.
    """
    if least <= 0.5:
        raise ValueError("sets that share half of their codes or less are too many to compare")
    ranked = stored(_rarest_first(sets.select("codes").union(others.select("codes")).distinct()), "ranked-codes")

    def side(own: DataFrame, name: str, size: str, other_size: str) -> DataFrame:
        n = F.size(name)
        sizes = F.sequence(F.ceil(n * least - 1e-9).cast("int"), F.floor(n / least + 1e-9).cast("int"))
        met = ranked.join(own.select("codes"), "codes").select(F.col("ranked").alias(name)).select(name, n.alias(size), F.explode(sizes).alias(other_size))
        shared = F.ceil((F.col(size) + F.col(other_size)) * (least / (1 + least)) - 1e-9).cast("int")
        return meeting_points(met, name, shared)

    point = ["code_a", "code_b", "code_c"]
    met = join_crowded(side(sets, "ranked", "size", "other_size"), side(others, "other_ranked", "other_size", "size"), ["size", "other_size", *point])
    met = met.withColumn("both", F.array_intersect("ranked", "other_ranked"))
    met = met.withColumn("similarity", F.size("both") / (F.col("size") + F.col("other_size") - F.size("both"))).filter(F.col("similarity") >= least)
    first = [F.coalesce(F.get("both", F.lit(k)), F.element_at("both", -1)) == F.col(c) for k, c in enumerate(point)]
    return met.filter(first[0] & first[1] & first[2]).select(F.array_sort("ranked").alias("codes"), F.array_sort("other_ranked").alias("other_codes"), "similarity")


def open_case_leads(incidents: DataFrame, least: float = 0.75, least_codes: int = 3, k: int = 3) -> DataFrame:
    """For every open case, the ``k`` closed cases whose modus-operandi codes are most alike, as leads.

    A case is closed if any of its rows says so. Cases with the same codes are compared once, and of the closed ones
    only the first ``k`` can become leads.
    """
    known = F.col("status_desc") != ""
    is_open = F.col("status_desc").isin(*OPEN_STATUSES)
    flag = lambda c: F.max(F.when(known, c.cast("int")))
    cases = incidents.groupBy("dr_no").agg(F.collect_set("mocodes").alias("lists"), flag(~is_open).alias("closed"), flag(is_open).alias("open"))
    codes: Column = F.array_sort(F.array_distinct(F.flatten(F.transform("lists", lambda c: tokens(c)))))
    cases = stored(cases.filter("closed = 1 or open = 1").select("dr_no", "closed", codes.alias("codes")).filter(F.size("codes") >= least_codes), "cases-with-codes")
    unsolved, solved = cases.filter("closed = 0"), cases.filter("closed = 1")
    leads = top_k_per_group(solved.select("codes", "dr_no"), ["codes"], ["dr_no"], k)
    leads = leads.select(F.col("codes").alias("other_codes"), F.col("dr_no").alias("lead_dr_no"))
    pairs = similar_code_sets(unsolved.select("codes").distinct(), solved.select("codes").distinct(), least)
    best = top_k_per_group(pairs.join(leads, "other_codes"), ["codes"], [F.desc("similarity"), "lead_dr_no"], k)
    return unsolved.join(best, "codes").select("dr_no", "rank", "lead_dr_no", "similarity")


def near_repeat_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    return near_repeat_incidents(Tables(spark, root).incidents)


def open_case_leads_job(spark: SparkSession, root: str) -> DataFrame:
    return open_case_leads(Tables(spark, root).incidents)
