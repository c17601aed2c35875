"""Relations between the two period files: current table, relistings and status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import dedupe_by_key
from blotter.sources import Tables

PRIORITY = "_priority"


def tag_priority(df: DataFrame, priority: int) -> DataFrame:
    """Mark rows with their file's priority: the smaller number wins a key."""
    return df.withColumn(PRIORITY, F.lit(priority))


def resolve_current(tagged: DataFrame, key: str = "dr_no") -> DataFrame:
    """One row per key: lowest priority first, then the smallest row column by column, NULLs first.

    The choice does not depend on arrival order, and applying the same rows
    again changes nothing (the minimum of a set is unchanged by repeats), which
    makes upserts replay-safe. See :func:`blotter.operators.aggregates.dedupe_by_key`
    for how the shuffle stays safe when one key holds many rows.
    """
    cols = [c for c in tagged.columns if c != PRIORITY]
    return dedupe_by_key(tagged, [key], [PRIORITY]).select(*cols)


def incident_master_merge(early: DataFrame, late: DataFrame, key: str = "dr_no") -> DataFrame:
    """Current incident table: rows of ``late`` replace those of ``early`` with the same key."""
    return resolve_current(tag_priority(early, 1).unionByName(tag_priority(late, 0)), key)


def upsert(current: DataFrame, updates: DataFrame, key: str = "dr_no") -> DataFrame:
    """Upsert ``updates`` into an already-resolved ``current`` table (updates win their keys).

    Within the updates, differing rows of one key resolve to the smallest row.
    """
    return incident_master_merge(current, updates, key)


def write_current_table(current: DataFrame, path: str, num_files: int, key: str = "dr_no") -> None:
    """Write a resolved table clustered by key: ``num_files`` files hash-partitioned
    and sorted on ``key``, so readers can prune by key ranges inside each file."""
    current.repartition(num_files, key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def upsert_table(spark: SparkSession, current_path: str, updates: DataFrame, out_path: str, num_files: int, key: str = "dr_no") -> DataFrame:
    """Upsert ``updates`` into the table at ``current_path`` and write the result to ``out_path``.

    The output goes to a new path (Spark cannot overwrite a table it is
    reading); running it again with the same inputs writes the same rows.
    """
    if current_path.rstrip("/") == out_path.rstrip("/"):
        raise ValueError("write the upserted table to a new path")
    merged = upsert(spark.read.parquet(current_path), updates, key)
    write_current_table(merged, out_path, num_files, key)
    return spark.read.parquet(out_path)


def cross_file_duplicates(early: DataFrame, late: DataFrame) -> DataFrame:
    """Report numbers occurring at least twice over both files, with their count in each."""
    tagged = early.select("dr_no", F.lit(1).alias("e"), F.lit(0).alias("l")).unionByName(
        late.select("dr_no", F.lit(0).alias("e"), F.lit(1).alias("l"))
    )
    counts = tagged.groupBy("dr_no").agg(F.sum("e").cast("bigint").alias("n_early"), F.sum("l").cast("bigint").alias("n_late"))
    return counts.filter(F.col("n_early") + F.col("n_late") >= 2)


def status_changes_between_files(early: DataFrame, late: DataFrame) -> DataFrame:
    """Pairs of differing statuses (NULL-safe, exact) for report numbers present in both files.

    Statuses are made distinct per report number on each side before the join,
    so a report number repeated many times still joins a handful of rows.
    """
    e = early.select("dr_no", F.col("status_desc").alias("early_status")).distinct()
    l = late.select("dr_no", F.col("status_desc").alias("late_status")).distinct()
    pairs = e.join(l, "dr_no", "inner")
    return pairs.filter(~F.col("early_status").eqNullSafe(F.col("late_status")))


def incident_master_merge_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return incident_master_merge(t.early, t.late)


def cross_file_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cross_file_duplicates(t.early, t.late)


def status_changes_between_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status_changes_between_files(t.early, t.late)

