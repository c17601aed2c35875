"""Grouped work in bounded memory: streaming over sorted groups, and block pairs for large groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_groups(df: DataFrame, keys: list[str], fn: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Call ``fn`` with the rows of each group of ``keys`` (non-null integers), as an Arrow table.

    Rows are shuffled and sorted by the keys and then streamed, so a task holds
    one group at a time and small groups cost no separate call to Spark. Groups
    must be bounded by the caller; see :func:`in_block_pairs`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_parts: list[pa.RecordBatch] = []
        open_key = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            change = np.zeros(n, bool)
            for c in cols:
                change[1:] |= c[1:] != c[:-1]
            cuts = [0, *np.flatnonzero(change).tolist(), n]
            for a, b in zip(cuts[:-1], cuts[1:]):
                key = tuple(c[a] for c in cols)
                if open_parts and key != open_key:
                    yield from fn(pa.Table.from_batches(open_parts))
                    open_parts = []
                open_parts.append(batch.slice(a, b - a))
                open_key = key
        if open_parts:
            yield from fn(pa.Table.from_batches(open_parts))

    # A fixed number of partitions: adaptive execution would merge them by bytes, but their work depends on the rows.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


RUN_ROWS = 16_384


def map_group_runs(df: DataFrame, keys: list[str], fn: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Like :func:`map_groups`, but ``fn`` gets many whole groups at once, one after the other, for work that numpy does on all together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < RUN_ROWS:
                continue
            table = pa.Table.from_batches(waiting)
            cols = [table.column(k).to_numpy() for k in keys]
            # The last group may go on in the next batch.
            same = np.logical_and.reduce([c == c[-1] for c in cols])
            cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            if cut:
                yield fn(table.slice(0, cut))
            waiting = table.slice(cut).to_batches()
        if sum(b.num_rows for b in waiting):
            yield fn(pa.Table.from_batches(waiting))

    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def in_block_pairs(df: DataFrame, key: str, member: str, block_rows: int, sizes_from: DataFrame | None = None, large: DataFrame | None = None) -> DataFrame:
    """Deal groups of two or more rows into pairs of blocks, so that any two rows of a group meet exactly once.

    Adds ``lo`` and ``hi``, the numbers of two blocks of about ``block_rows`` rows,
    and ``side`` (0 for rows of block ``lo``, 1 for block ``hi``). A group that fits
    one block appears once, as the pair (0, 0). Groups of one row are left out.
    Grouping by ``key, lo, hi`` then bounds every group, however large the key is.
    ``sizes_from`` may give a cheaper table with the same rows per key, to count groups on, or ``large`` the
    counts themselves, as ``group_rows`` of each key with more than ``block_rows`` rows. These are few, at most one for each
    ``block_rows`` rows, so they are broadcast and the rows stay where they are; groups of one row then stay in.
    """
    if large is None:
        sizes = (df if sizes_from is None else sizes_from).groupBy(key).agg(F.count(F.lit(1)).alias("group_rows")).filter("group_rows > 1")
        counted = df.join(sizes, key)
    else:
        counted = df.join(F.broadcast(large), key, "left").fillna(1, ["group_rows"])
    blocks = F.ceil(F.col("group_rows") / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64(F.col(member)), F.col("blocks")).cast("int")
    dealt = counted.withColumn("blocks", blocks).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(
        *df.columns,
        F.least("own", "other").alias("lo"),
        F.greatest("own", "other").alias("hi"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )


class Forest:
    """Disjoint sets over 0..n-1; ``roots[x]`` is the smallest member of the set of ``x``."""

    def __init__(self, n: int):
        self.roots = np.arange(n)

    def join(self, x: int, others: np.ndarray) -> None:
        """Merge the sets of ``x`` and of all ``others``. Costs little when they are one set already."""
        theirs = self.roots[others]
        if (theirs != self.roots[x]).any():
            merged = np.append(theirs, self.roots[x])
            self.roots[np.isin(self.roots, merged)] = merged.min()


FILTER_BITS = 1 << 24


class SlotFilter:
    """A set of integers from 0 to ``FILTER_BITS - 1``, one bit each, so that every task gets 2 MB."""

    def __init__(self):
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)

    def __getitem__(self, slots: np.ndarray) -> np.ndarray:
        """Which of ``slots`` are in the set."""
        slots = slots.astype(np.int64, copy=False)
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def slot_filter(df: DataFrame, slot: str) -> SlotFilter:
    """The values of ``slot``, integers from 0 to ``FILTER_BITS - 1``, as a bitmap.

    Its size is fixed. Scans use it to skip most rows that
    a following join would drop; passing rows that the join drops later is harmless.
    """
    width = 1 << 15
    parts = df.select((F.col(slot) / width).cast("long").alias("part"), (F.col(slot) % width).alias("bit"))
    taken = SlotFilter()
    for part, bitmap in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        taken.bits[part * width // 8 : (part + 1) * width // 8] = np.frombuffer(bitmap, np.uint8)
    return taken


def id_slot(column: str):
    """The filter slot of an id column."""
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
