"""Row numbering within groups that scales to very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.lineage import materialize


def sequence_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    out: str = "seq",
    checkpoint: bool = True,
) -> DataFrame:
    """1-based position of each row within its group, ordered by ``order_by`` ascending.

    A window partitioned by the group would send a whole group to one task. Instead:

    1. a global sort on (group, order, row tag) range-partitions the rows, so a
       large group is split over many partitions; the row tag (unique per row,
       assigned before the sort) lets even a run of identical rows be split;
    2. each row gets its partition id and position within the partition, and the
       tagged rows are checkpointed so the two uses below read identical data;
    3. a small table of (partition, group) -> row count and first position gives,
       by a running sum over partitions, each group's offset in each partition;
    4. joining it back yields ``offset + position - first + 1``.

    Fully tied rows take consecutive numbers in an unspecified order.
    """
    keys = [F.col(c) for c in group_by]
    ordering = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*keys, *ordering, "_tie").drop("_tie")
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    tagged = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)).drop("_mid")
    if checkpoint:
        tagged = materialize(tagged)
    blocks = tagged.groupBy("_pid", *group_by).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    renamed = {c: f"_g{i}" for i, c in enumerate(group_by)}
    blocks = blocks.select(
        F.col("_pid").alias("_bpid"), *[F.col(c).alias(a) for c, a in renamed.items()], "_first", "_offset"
    )
    cond = [F.col("_pid") == F.col("_bpid")] + [F.col(c).eqNullSafe(F.col(a)) for c, a in renamed.items()]
    joined = tagged.join(blocks, cond, "inner")
    seq = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias(out)
    return joined.select(*df.columns, seq)
