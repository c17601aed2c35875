"""Near-duplicate vectors by collision-counting projections.

Two vectors with a high cosine lie close together on almost every random line. Each
vector's window on many one-dimensional projections is found in sorted order, and a
pair whose windows collide often enough is verified by its exact cosine. How often
is enough follows from the wanted recall. To avoid comparing everything with
everything, collisions are only counted among vectors on the same side of a few
further projections; this is repeated with fresh ones until a pair at the threshold
is all but sure to meet, and each pair counts where it meets first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.groups import Forest, in_block_pairs, map_groups
from blotter.llm.tables import read_table
from blotter.llm.vectors import matrix, usable
from blotter.operators.graph import connected_components
from blotter.operators.lineage import materialize

THRESHOLD = 0.9
#: Chance that a pair exactly at the threshold meets in a cell, and that it then passes the count.
CELL_RECALL = 0.995
COUNT_RECALL = 0.998
PROJECTIONS = 32
CELL_ROWS = 256
BLOCK_ROWS = 4096


def needed_collisions(threshold: float, window: float, projections: int, recall: float) -> int:
    """Largest count that a pair at the threshold reaches with probability ``recall``.

    On a random line such a pair is apart by a normal variable of variance ``2 - 2 * threshold``.
    """
    p = math.erf(window / math.sqrt(2 * (2 - 2 * threshold)))
    below = 0.0
    for count in range(projections + 1):
        below += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if below > 1 - recall:
            return count
    return projections


def _count_collisions(threshold: float, lines: np.ndarray):
    window = 2 * math.sqrt(2 - 2 * threshold)
    enough = needed_collisions(threshold, window, lines.shape[1], COUNT_RECALL)

    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        """Links that the vectors of one pair of blocks meet in this cell first."""
        ids, copies, side = (group.column(c).to_numpy() for c in ("id", "copies", "side"))
        table, cells = group.column("table")[0].as_py(), np.stack(group.column("cells").to_numpy())
        within = group.column("lo")[0].as_py() == group.column("hi")[0].as_py()
        order = np.lexsort((ids, side))
        ids, copies, side, cells = ids[order], copies[order], side[order], cells[order]
        unit = matrix(group.column("vector"))[order]
        n, links, forest = len(ids), np.zeros(len(ids), np.int64), Forest(len(ids))
        placed = unit @ lines[: unit.shape[1]]
        ordered = np.sort(placed, axis=0)
        rank, low, high = (np.empty(placed.shape, np.int16) for _ in range(3))
        for k in range(placed.shape[1]):
            rank[:, k] = np.searchsorted(ordered[:, k], placed[:, k])
            low[:, k] = np.searchsorted(ordered[:, k], placed[:, k] - window)
            high[:, k] = np.searchsorted(ordered[:, k], placed[:, k] + window)
        rank = np.ascontiguousarray(rank.T)
        for a in range(0, n if within else int((side == 0).sum()), 128):
            rows = slice(a, min(a + 128, n))
            hits = np.zeros((rows.stop - a, n), np.uint8)
            for k in range(len(rank)):
                hits += (rank[k] >= low[rows, k, None]) & (rank[k] < high[rows, k, None])
            for i, row in enumerate(hits >= enough, a):
                if not within and side[i]:
                    break
                mates = np.flatnonzero(row[i + 1 :]) + i + 1 if within else np.flatnonzero(row & (side == 1))
                if table and len(mates):
                    mates = mates[~(cells[mates, :table] == cells[i, :table]).any(1)]
                mates = mates[unit[mates] @ unit[i] >= threshold]
                if len(mates):
                    links[i] += copies[mates].sum()
                    links[mates] += copies[i]
                    forest.join(i, mates)
        keep = links > 0
        if keep.any():
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (ids, links, ids[forest.roots])], names=["id", "links", "root"])

    return run


def by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, apart by the length of their vectors."""
    length = pc.list_value_length(batch.column("vector")).to_numpy()
    for n in np.unique(length):
        yield batch.filter(pa.array(length == n))


def link_similar_vectors(table: DataFrame, id: str, vector: str, threshold: float = THRESHOLD, seed: int = 9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    ``table`` has a unique integer ``id``. Returns per row ``id, n_links, component_id, kept``:
    the number of other vectors linked directly, the smallest id reachable by links,
    and whether that is the row's own. Vectors that are NULL, zero, or hold NULL or non-finite
    components link with nothing, as do rows without an id. Only vectors of equal length are compared.
    """
    every = table.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows = every.filter(usable("vector") & F.col("id").isNotNull())
    classes = materialize(rows.groupBy("vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    count, dim = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    bits = max(0, math.ceil(math.log2(max(1, count) / CELL_ROWS)))
    meets = (1 - math.acos(threshold) / math.pi) ** bits
    tables = 1 if bits == 0 else math.ceil(math.log(1 - CELL_RECALL) / math.log(1 - meets))
    rng = np.random.default_rng(seed)
    sides, lines = rng.standard_normal((dim, tables * bits)), rng.standard_normal((dim, PROJECTIONS))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_length(whole)):
            v = matrix(batch.column("vector"))
            unit = v / np.abs(v).max(1, keepdims=True)
            unit /= np.sqrt((unit * unit).sum(1, keepdims=True))
            above = ((unit @ sides[: v.shape[1]]) > 0).reshape(len(v), tables, bits)
            cell = above.astype(np.int64) @ (1 << np.arange(bits, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rep"), batch.column("copies"), pa.array(list(unit), pa.list_(pa.float64())), pa.array(list(cell), pa.list_(pa.int64()))],
                names=["id", "copies", "vector", "cells"],
            )

    placed = classes.select("rep", "copies", "vector").mapInArrow(cells, "id long, copies long, vector array<double>, cells array<long>")
    dealt = placed.select("*", F.posexplode("cells").alias("table", "cell")).withColumn("cell", (F.col("cell") * tables + F.col("table")) * (dim + 1) + F.size("vector"))
    pairs = in_block_pairs(dealt, "cell", "id", BLOCK_ROWS)
    found = materialize(map_groups(pairs, ["cell", "lo", "hi"], _count_collisions(threshold, lines), "id long, links long, root long"))

    edges = found.filter("id != root").select(F.col("root").alias("a"), F.col("id").alias("b")).distinct()
    linked = connected_components(found.select("id").distinct(), edges).withColumnRenamed("id", "rep")
    counted = classes.join(found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left").join(linked, "rep", "left")
    counted = counted.select("vector", F.coalesce("component", "rep").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = every.filter(~usable("vector") | F.col("id").isNull()).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    out = rows.join(counted, "vector").select("id", "n_links", "component_id").unionByName(alone)
    return out.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def vector_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate component of every embedding, at a cosine of 0.9 or more."""
    return link_similar_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")
