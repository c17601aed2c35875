"""Approximate nearest neighbours with an adaptive dimension scan.

Vectors are dealt into lists around centroids. A query scans the lists nearest to
it. All vectors are rotated at random first, so that the distance over the first
few dimensions estimates the whole distance: within a list, dimensions are read
in blocks of columns, and after each block a hypothesis test abandons candidates
that are very unlikely to come near enough. Survivors are ranked by exact distance.
The number of lists to scan is calibrated on a sample for a wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.groups import map_groups
from blotter.llm.tables import read_table
from blotter.llm.vectors import matrix, usable, vector_dim

SAMPLE_ROWS = 20_000
BLOCK_DIMS = 16
#: Width of the test: a true neighbour is abandoned about once in 10,000 tests.
TEST_WIDTH = 2.1
TARGET_RECALL = 0.98
PART_ROWS = 8192
QUERY_PART_ROWS = 1024


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def adaptive_scan(query: np.ndarray, columns: list[np.ndarray], limit: float) -> np.ndarray:
    """Indexes of rows that may lie within squared distance ``limit`` of ``query``.

    ``columns`` holds the rotated vectors in blocks of columns. After ``d`` of ``D``
    dimensions a row goes if its distance so far, scaled by ``D / d``, exceeds the
    limit by more than chance and rounding explain.
    """
    dims = sum(c.shape[1] for c in columns)
    alive, partial, done = np.arange(len(columns[0])), np.zeros(len(columns[0])), 0
    # Copies of the query differ from it in the last bits, since they were rotated in another product.
    rounding = 1e-20 * float(query @ query)
    for block in columns:
        width = block.shape[1]
        part = block[alive] if len(alive) < len(block) else block
        partial = partial + ((part - query[done : done + width]) ** 2).sum(1)
        done += width
        bound = limit * done / dims * (1 + TEST_WIDTH / np.sqrt(done)) ** 2 if done < dims else limit * (1 + 1e-9)
        keep = partial <= bound + rounding
        alive, partial = alive[keep], partial[keep]
    return alive


class ListIndex:
    """Centroids, a random rotation, and how many lists a query scans."""

    def __init__(self, sample: np.ndarray, lists: int, k: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
        sample = sample @ self.rotation
        lists = max(1, min(lists, len(sample)))
        centroids = sample[rng.choice(len(sample), lists, replace=False)]
        for _ in range(10):
            nearest = squared_distances(sample, centroids).argmin(1)
            count = np.bincount(nearest, minlength=lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, sample)
            centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
        self.centroids = centroids
        self.probes = self._calibrate(sample, k)

    def _calibrate(self, sample: np.ndarray, k: int) -> int:
        """Lists that must be scanned to find ``TARGET_RECALL`` of the true neighbours of 300 sample vectors."""
        asked = np.random.default_rng(1).permutation(len(sample))[:300]
        queries = sample[asked]
        near = squared_distances(queries, sample)
        near[np.arange(len(queries)), asked] = np.inf
        true = np.argsort(near, axis=1)[:, : min(k, max(1, len(sample) - 1))]
        home = squared_distances(sample, self.centroids).argmin(1)
        rank = np.argsort(np.argsort(squared_distances(queries, self.centroids), axis=1), axis=1)
        needed = np.sort(np.take_along_axis(rank, home[true], axis=1).ravel())
        return int(needed[int(np.ceil(TARGET_RECALL * len(needed))) - 1]) + 1


def _search_list(k: int, rotation: np.ndarray):
    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        """The ``k`` nearest rows of one part of a list, for each query that scans it."""
        is_query = group.column("is_query").to_numpy()
        ids, vectors = group.column("id").to_numpy(), matrix(group.column("vector"))
        rows, row_ids = vectors[~is_query], ids[~is_query]
        if not len(rows) or not is_query.any():
            return
        order = np.argsort(row_ids)
        rows, row_ids = rows[order], row_ids[order]
        turned = rows @ rotation
        columns = [np.ascontiguousarray(turned[:, d : d + BLOCK_DIMS]) for d in range(0, turned.shape[1], BLOCK_DIMS)]
        first = turned[:: max(1, len(turned) // (8 * k))]
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query_id, query in zip(ids[is_query], vectors[is_query]):
            # A few rows spread over the list set the distance that the others must beat.
            spread = np.sort(((first - query @ rotation) ** 2).sum(1))
            limit = spread[k] if len(spread) > k else np.inf
            alive = adaptive_scan(query @ rotation, columns, limit)
            alive = alive[row_ids[alive] != query_id]
            exact = np.sqrt(((rows[alive] - query) ** 2).sum(1))
            best = np.lexsort((row_ids[alive], exact))[:k]
            out.append((np.full(len(best), query_id), row_ids[alive][best], exact[best]))
        columns_out = [pa.array(np.concatenate(x)) for x in zip(*out)]
        yield pa.RecordBatch.from_arrays(columns_out, names=["query_id", "id", "distance"])

    return run


def nearest_neighbours(table: DataFrame, is_query: Column, id: str, vector: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each query row by Euclidean distance: ``query_id, rank, id, distance``.

    ``table`` has a unique integer ``id``. Vectors that are NULL, zero, of another length
    than most, or hold NULL or non-finite components take no part. The index is fitted on at most
    ``SAMPLE_ROWS`` vectors and holds all of them. Distances are exact, in double
    precision; ties go to the smaller id.
    """
    dim = vector_dim(table, vector)
    rows = table.filter(usable(vector, dim) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    spark, total = table.sparkSession, rows.count()
    if total < 2:
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    share = min(1.0, SAMPLE_ROWS / total)
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("id", "vector").toArrow().sort_by("id")
    index = ListIndex(matrix(sample.column("vector")), int(np.sqrt(min(total, SAMPLE_ROWS))), k)
    rotation, centroids = index.rotation, index.centroids

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = squared_distances(matrix(batch.column("vector")) @ rotation, centroids).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], names=["id", "vector", "is_query", "list"])

    listed = rows.mapInArrow(home, "id long, vector array<double>, is_query boolean, list long")
    sizes = {r["list"]: r["count"] for r in listed.groupBy("list").count().collect()}
    size = np.array([sizes.get(i, 0) for i in range(len(centroids))])
    parts = np.maximum(1, -(-size // PART_ROWS))
    probes = index.probes

    def scans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeat each query for every part of the lists it scans: the nearest ones, and more if they hold too few rows."""
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(squared_distances(matrix(batch.column("vector")) @ rotation, centroids), axis=1, kind="stable")
            enough = (np.cumsum(size[order], axis=1) <= k).sum(1) + 1
            at, lists, numbers = [], [], []
            for i, need in enumerate(np.minimum(np.maximum(enough, probes), len(size))):
                chosen = order[i, :need]
                at.append(np.full(parts[chosen].sum(), i))
                lists.append(np.repeat(chosen, parts[chosen]))
                numbers.append(np.concatenate([np.arange(p) for p in parts[chosen]]))
            at = pa.array(np.concatenate(at))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("vector").take(at), pa.array(np.concatenate(lists)), pa.array(np.concatenate(numbers))], names=["id", "vector", "list", "part"]
            )

    queries = rows.filter("is_query")
    query_parts = max(1, -(-queries.count() // QUERY_PART_ROWS))
    asked = queries.mapInArrow(scans, "id long, vector array<double>, list long, part long").select(
        "list", "part", F.pmod(F.xxhash64("id"), F.lit(query_parts)).alias("query_part"), "id", "vector", F.lit(True).alias("is_query")
    )
    split = F.element_at(F.array(*[F.lit(int(p)) for p in parts]), F.col("list").cast("int") + 1)
    held = listed.select(
        "list", F.pmod(F.xxhash64("id"), split).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))).alias("query_part"), "id", "vector", F.lit(False).alias("is_query")
    )
    found = map_groups(held.unionByName(asked), ["list", "part", "query_part"], _search_list(k, rotation), "query_id long, id long, distance double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def similar_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, by id."""
    found = nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
