"""Income per person per ZIP code, from census household sizes and median incomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import pad_zip, parse_double, parse_money
from blotter.operators.rows import filter_positive
from blotter.sources import Tables, read_csv_inferred, write_csv, write_parquet


def clean_population(population: DataFrame) -> DataFrame:
    """Census rows with a household size above 0 and a five-character ZIP (longer kept)."""
    df = population.select(
        pad_zip("zip_code").alias("zip_code"), parse_double("average_household_size").alias("average_household_size")
    )
    return filter_positive(df, ["average_household_size"])


def clean_income(income: DataFrame, keep_community: bool = False) -> DataFrame:
    """Income rows whose money amount ('$' and ',' removed) is above 0, with padded ZIPs."""
    cols = [pad_zip("zip_code").alias("zip_code"), parse_money("estimated_median_income").alias("median_income")]
    if keep_community:
        cols.append(F.col("community"))
    return filter_positive(income.select(*cols), ["median_income"])


def income_per_person_unrounded(population: DataFrame, income: DataFrame, keep_community: bool = False) -> DataFrame:
    """Inner join on the padded ZIP without deduplication: a ZIP listed twice gives two rows.

    The join is left unhinted: Spark broadcasts a side only when its estimated
    size is under the broadcast threshold, otherwise it shuffles both sides on
    the ZIP, and adaptive execution splits skewed ZIPs.
    """
    joined = clean_population(population).join(clean_income(income, keep_community), "zip_code", "inner")
    value = (F.col("median_income") / F.col("average_household_size")).alias("income_per_person")
    extra = [F.col("community")] if keep_community else []
    return joined.select("zip_code", value, *extra)


def income_per_person(population: DataFrame, income: DataFrame) -> DataFrame:
    """Median income divided by average household size per ZIP, half-up to 6 decimals; unordered."""
    df = income_per_person_unrounded(population, income)
    return df.select("zip_code", F.round("income_per_person", 6).alias("income_per_person"))


def income_per_person_from_csv(spark: SparkSession, population_path: str, income_path: str) -> DataFrame:
    """:func:`income_per_person` straight from headered CSV files whose column types are inferred.

    Inference reads ZIP codes as numbers and loses their leading zeros, which are padded again.
    """
    text = lambda path: (lambda df: df.select([F.col(c).cast("string").alias(c) for c in df.columns]))(read_csv_inferred(spark, path))
    return income_per_person(text(population_path), text(income_path))


def write_income_per_person(result: DataFrame, parquet_path: str, csv_path: str | None = None) -> None:
    """Write the result as Parquet and, optionally, as headered CSV (ZIPs stay text)."""
    write_parquet(result, parquet_path)
    if csv_path:
        write_csv(result, csv_path)


def income_per_person_ranking(population: DataFrame, income: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` joined rows with the highest income per person (ties by ZIP).

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no full sort is shuffled.
    """
    top = income_per_person(population, income).orderBy(F.col("income_per_person").desc(), F.col("zip_code").asc()).limit(k)
    w = Window.orderBy(F.col("income_per_person").desc(), F.col("zip_code").asc())
    return top.select(F.row_number().over(w).alias("rank"), "zip_code", "income_per_person").orderBy("rank")


def income_per_person_by_community(population: DataFrame, income: DataFrame) -> DataFrame:
    """Mean unrounded income per person over the joined ZIP rows of each community."""
    df = income_per_person_unrounded(population, income, keep_community=True)
    return df.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("income_per_person").alias("mean_income_per_person")
    )


def zip_join_coverage(population: DataFrame, income: DataFrame) -> DataFrame:
    """Each padded ZIP of either table, with whether it appears in each.

    One union and one aggregation; no join, so a ZIP repeated many times is
    combined inside each task before the shuffle.
    """
    pop = population.select(pad_zip("zip_code").alias("zip_code"), F.lit(True).alias("p"), F.lit(False).alias("i"))
    inc = income.select(pad_zip("zip_code").alias("zip_code"), F.lit(False).alias("p"), F.lit(True).alias("i"))
    return pop.unionByName(inc).groupBy("zip_code").agg(
        F.bool_or("p").alias("in_population"), F.bool_or("i").alias("in_income")
    )


def clean_population_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_population(Tables(spark, root).population)


def clean_income_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_income(Tables(spark, root).income)


def income_per_person_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return income_per_person(t.population, t.income)


def income_per_person_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return income_per_person_ranking(t.population, t.income)


def income_per_person_by_community_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return income_per_person_by_community(t.population, t.income)


def zip_join_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return zip_join_coverage(t.population, t.income)
