"""Incidents over time: unusual weeks, forecasts, rates as known at an earlier date, and totals of every level."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import is_closed, strict_date, strict_year, strip_outer
from blotter.operators.aggregates import percentage
from blotter.operators.joins import join_latest_before
from blotter.operators.windows import min_row_per_key
from blotter.sources import Tables


def area_key() -> Column:
    """``area_name`` without outer white space in upper case, so that its spellings count as one area; NULL when empty."""
    return F.upper(F.nullif(strip_outer("area_name"), F.lit("")))


def dated_areas(incidents: DataFrame, date: str) -> DataFrame:
    """Rows with an area and a readable ``date`` column, as (dr_no, area, day)."""
    rows = incidents.select("dr_no", area_key().alias("area"), strict_date(date).alias("day"))
    return rows.filter(F.col("area").isNotNull() & F.col("day").isNotNull())


def weekly_incident_spikes(incidents: DataFrame, weeks: int = 52, deviations: int = 3) -> DataFrame:
    """Weeks in which an area had more incidents than its mean of the ``weeks`` before plus ``deviations`` standard deviations.

    Weeks start on Monday. Those without incidents count as 0: the window covers a range of time, not of rows, and they
    add nothing to its sums. An area's first ``weeks`` weeks have no baseline. Mean and deviation come from whole
    sums, so a week that only equals the bound is never a spike.
    """
    monday = F.trunc("day", "week").cast("date")
    counts = dated_areas(incidents, "date_occ").groupBy("area", monday.alias("week")).agg(F.count_distinct("dr_no").alias("n"))
    number = (F.datediff("week", F.lit("1970-01-05").cast("date")) / 7).cast("int")
    area = Window.partitionBy("area")
    before = area.orderBy("number").rangeBetween(-weeks, -1)
    sums = counts.withColumn("number", number).select(
        "*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("s"), F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0)).alias("q"), F.min("number").over(area).alias("first")
    )
    above, spread = weeks * F.col("n") - F.col("s"), weeks * F.col("q") - F.col("s") * F.col("s")
    spikes = sums.filter((F.col("number") - F.col("first") >= weeks) & (above > 0) & (above * above > deviations**2 * spread))
    return spikes.select("area", "week", "n", (F.col("s") / weeks).alias("baseline_mean"), (F.sqrt(spread) / weeks).alias("baseline_sd"))


def monthly_series(incidents: DataFrame, end_year: int) -> DataFrame:
    """``area, number, n``: incidents of every month from an area's first one to the end of the year before ``end_year``.

    ``number`` counts months (12 times the year plus the month from 0). Months without incidents have 0.
    """
    past = dated_areas(incidents, "date_occ").filter(F.year("day") < end_year)
    number = (F.year("day") * 12 + F.month("day") - 1).alias("number")
    counts = past.groupBy("area", number).agg(F.count_distinct("dr_no").alias("n"))
    months = counts.groupBy("area").agg(F.min("number").alias("first"))
    months = months.select("area", F.explode(F.sequence("first", F.lit(end_year * 12 - 1))).alias("number"))
    return months.join(counts, ["area", "number"], "left").select("area", "number", F.coalesce("n", F.lit(0)).alias("n"))


def area_monthly_forecast(
    incidents: DataFrame, year: int = 2024, half_lives: tuple[int, ...] = (3, 6, 12, 24, 48), trials: int = 3, prior: int = 1000
) -> DataFrame:
    """Expected incidents of every area in each month of ``year``, from what occurred before it.

    A month's forecast is the area's level times a seasonal factor. Factors compare each month with the mean of
    its year; an area's own factor is drawn towards that of all areas, as if ``prior`` more incidents had followed
    it, so small areas don't take chance for season. The level is a mean of past months that halves their weight
    every so many months. How many is learned for each area: the half-life that would have forecast the last ``trials`` years best.
    """
    series = monthly_series(incidents, year).withColumn("month", F.col("number") % 12)
    in_year = Window.partitionBy("area", F.floor(F.col("number") / 12))
    whole_years = series.select("*", F.avg("n").over(in_year).alias("mean"), F.count("n").over(in_year).alias("months")).filter("months = 12")
    own = whole_years.groupBy("area", "month").agg(F.sum("n").alias("n"), F.sum("mean").alias("mean"))
    shared = whole_years.groupBy("month").agg(F.try_divide(F.sum("n"), F.sum("mean")).alias("shared"))
    drawn = (F.col("n") + prior * F.col("shared")) / (F.col("mean") + prior)
    factors = own.join(shared, "month").select("area", "month", F.greatest(drawn, F.lit(0.01)).alias("factor"))
    calendar = series.select("area").distinct().select("area", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("month"))
    factors = calendar.join(factors, ["area", "month"], "left").select("area", "month", F.coalesce("factor", F.lit(1.0)).alias("factor"))

    tried = series.join(factors, ["area", "month"])
    each = lambda values, name: F.explode(F.array(*map(F.lit, values))).alias(name)
    origins = tried.select("*", each(range(year - trials, year + 1), "origin")).filter(F.col("number") < F.col("origin") * 12)
    weighed = origins.select("*", each(half_lives, "half_life")).withColumn("w", F.pow(F.lit(0.5), (F.col("origin") * 12 - F.col("number")) / F.col("half_life")))
    levels = weighed.groupBy("area", "origin", "half_life").agg((F.sum(F.col("w") * F.col("n") / F.col("factor")) / F.sum("w")).alias("level"))
    actual = tried.select("area", F.floor(F.col("number") / 12).cast("int").alias("origin"), "n", "factor")
    missed = levels.join(actual, ["area", "origin"]).groupBy("area", "half_life").agg(F.sum(F.pow(F.col("n") - F.col("level") * F.col("factor"), F.lit(2))).alias("missed"))
    now = levels.filter(F.col("origin") == year).join(missed, ["area", "half_life"], "left")
    best = min_row_per_key(now, ["area"], ["missed", F.desc("half_life")]).select("area", "level")
    month = F.make_date(F.lit(year), F.col("month") + 1, F.lit(1)).alias("month")
    return best.join(factors, "area").select("area", month, (F.col("level") * F.col("factor")).alias("expected_n"))


def prior_closure_rate(incidents: DataFrame) -> DataFrame:
    """Each incident with its area's closed-case rate of the latest month before that of its report.

    Rates are monthly percentages over all rows with a status. Rows reported in the same month or later never
    affect an incident's rate. An incident is dated by its smallest (day, area).
    """
    rows = incidents.select("dr_no", "status_desc", area_key().alias("area"), strict_date("date_rptd").alias("report_date"))
    rows = rows.filter(F.col("area").isNotNull() & F.col("report_date").isNotNull()).withColumn("rate_month", F.trunc("report_date", "month").cast("date"))
    rated = rows.filter(F.col("status_desc") != "").groupBy("area", "rate_month")
    rates = rated.agg(percentage(F.sum(is_closed("status_desc")), F.count(F.lit(1))).alias("closed_case_rate"))
    cases = min_row_per_key(rows.select("dr_no", "area", "report_date", F.col("rate_month").alias("report_month")), ["dr_no"], ["report_date", "area"])
    known = join_latest_before(cases, rates, ["area"], "report_month", "rate_month")
    return known.select("dr_no", "area", "report_date", "rate_month", "closed_case_rate")


TOTAL_KEYS = ("year", "area", "offense")


def incident_totals_report(incidents: DataFrame) -> DataFrame:
    """Distinct incidents by year, area and offense, with every subtotal; ``level`` names the columns a row is grouped by.

    A missing value is a group of its own, NULL in its column. An incident with rows in several groups counts
    once in each, and once in a subtotal that covers them. So incidents are first grouped by the set of
    (year, area, offense) they are listed under, and only the few different sets are spread over the eight levels.
    """
    rows = incidents.select("dr_no", strict_year("date_rptd").alias("year"), area_key().alias("area"), F.nullif("crm_cd_desc", F.lit("")).alias("offense"))
    sets = rows.groupBy("dr_no").agg(F.sort_array(F.collect_set(F.struct(*TOTAL_KEYS))).alias("listed")).groupBy("listed").agg(F.count(F.lit(1)).alias("n"))

    def cells(row: Column) -> Column:
        chosen = [keys for size in range(4) for keys in combinations(TOTAL_KEYS, size)]
        one = lambda keys: F.struct(F.lit("+".join(keys) or "total").alias("level"), *[F.when(F.lit(k in keys), row[k]).alias(k) for k in TOTAL_KEYS])
        return F.array(*map(one, chosen))

    spread = sets.select(F.explode(F.array_distinct(F.flatten(F.transform("listed", cells)))).alias("cell"), "n")
    return spread.groupBy("cell.level", *[f"cell.{k}" for k in TOTAL_KEYS]).agg(F.sum("n").alias("n"))


def case_mix_closure_ratio(incidents: DataFrame) -> DataFrame:
    """Closed cases of each precinct and year beside what its mix of offenses would lead one to expect.

    A case is expected to close as often as all cases of its year and offense do. Rows count as often as they are
    listed. Only counts per year, precinct and offense are joined.
    """
    rows = incidents.filter((F.col("area_name") != "") & (F.col("status_desc") != "")).select(
        strict_year("date_rptd").alias("year"), F.col("area_name").alias("precinct"), "crm_cd", is_closed("status_desc").alias("closed")
    )
    counts = rows.filter("year is not null").groupBy("year", "precinct", "crm_cd").agg(F.count(F.lit(1)).alias("total"), F.sum("closed").alias("closed"))
    everywhere = counts.groupBy("year", "crm_cd").agg((F.sum("closed") / F.sum("total")).alias("share"))
    everywhere = everywhere.select(F.col("year").alias("_year"), F.col("crm_cd").alias("_offense"), "share")
    joined = counts.join(everywhere, (F.col("year") == F.col("_year")) & F.col("crm_cd").eqNullSafe(F.col("_offense")))
    ratio = joined.groupBy("year", "precinct").agg(
        F.sum("total").alias("total"), F.sum("closed").alias("closed"), F.sum(F.col("total") * F.col("share")).alias("expected_closed")
    )
    return ratio.withColumn("closure_ratio", F.try_divide(F.col("closed").cast("double"), F.col("expected_closed")))


def weekly_incident_spikes_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_incident_spikes(Tables(spark, root).incidents)


def area_monthly_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return area_monthly_forecast(Tables(spark, root).incidents)


def prior_closure_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return prior_closure_rate(Tables(spark, root).incidents)


def incident_totals_report_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_totals_report(Tables(spark, root).incidents)


def case_mix_closure_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return case_mix_closure_ratio(Tables(spark, root).incidents)
