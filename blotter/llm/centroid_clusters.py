"""Exact k-means clustering of integer vectors, with a filter from rotated coordinates.

Vectors are rotated onto the principal axes of the table. Stored are the leading rotated
coordinates and the length of what they leave out. For a vector and a centroid, the squared
distance of the leading coordinates plus the squared difference of the two lengths never
exceeds the true squared distance, so most centroids are ruled out by a few numbers. Only the
others are compared in full, in integers, and results don't depend on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_table
from blotter.llm.vectors import matrix
from blotter.operators.lineage import materialize

#: Rotated coordinates that are stored with each vector.
LEADING = 16
#: Largest component that keeps sums of squared differences within 64 bits, for up to 64 components.
MOST = 1 << 27
#: Vectors compared at a time.
ROWS = 4096


def integer_vectors(vectors: DataFrame, id: str, vector: str, dim: int, scale: int) -> DataFrame:
    """``id, whole``: each component times ``scale``, rounded down.

    Left out are vectors that are NULL, have another length than ``dim``, hold a NULL or non-finite
    component, or one too large for exact distances in 64 bits.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    exact = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= MOST))
    kept = vectors.filter((F.size(vector) == dim) & exact)
    return kept.select(F.col(id).cast("long").alias("id"), scaled.cast("array<int>").alias("whole"))


def principal_axes(whole: DataFrame, dim: int, leading: int) -> np.ndarray:
    """The ``leading`` directions in which the vectors vary most. Any other directions would only filter less."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            if batch.num_rows:
                x = np.pad(matrix(batch.column(0)), ((0, 0), (0, 1)), constant_values=1.0)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "moment"])

    total = np.zeros((dim + 1) ** 2)
    for at, moment in whole.select("whole").mapInArrow(moments, "at long, moment double").groupBy("at").agg(F.sum("moment")).collect():
        total[at] = moment
    total = total.reshape(dim + 1, dim + 1)
    n = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / n
    return np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))[1][:, ::-1][:, :leading]


def rotated(whole: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading rotated coordinates of each row, followed by the length of the rest."""
    x = whole.astype(np.float64)
    led = x @ axes
    rest = np.sqrt(np.maximum((x * x).sum(1) - (led * led).sum(1), 0))
    return np.column_stack([led, rest])


def nearest_centroids(whole: np.ndarray, lead: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each vector's nearest centroid (the smaller on a tie), the squared distance, and how many pairs were compared in full."""
    marks = rotated(centroids, axes)
    least = np.maximum((lead * lead).sum(1)[:, None] + (marks * marks).sum(1) - 2 * lead @ marks.T, 0)
    # Room for rounding in the bound, far more than the numbers can lose.
    least -= 1e-9 * ((lead * lead).sum(1)[:, None] + (marks * marks).sum(1) + 1)
    n = np.arange(len(whole))
    exact = lambda rows, numbers: ((whole[rows] - centroids[numbers]) ** 2).sum(1)
    first = least.argmin(1)
    best, distance = first.copy(), exact(n, first)
    least[n, first] = np.inf
    rows, numbers = np.nonzero(least <= distance[:, None])
    full = np.full(least.shape, np.iinfo(np.int64).max)
    full[n, first] = distance
    for a in range(0, len(rows), ROWS):
        full[rows[a : a + ROWS], numbers[a : a + ROWS]] = exact(rows[a : a + ROWS], numbers[a : a + ROWS])
    best = full.argmin(1)
    return best, full[n, best], len(whole) + len(rows)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray):
    for batch in batches:
        for a in range(0, batch.num_rows, ROWS):
            part = batch.slice(a, ROWS)
            whole = part.column("whole").flatten().to_numpy().astype(np.int64).reshape(part.num_rows, -1)
            cluster, distance, _ = nearest_centroids(whole, matrix(part.column("lead")), centroids, axes)
            yield part, whole, cluster, distance


def moved_centroids(table: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """One round: every centroid becomes the mean of its vectors, rounded down; those without vectors stay."""
    k, dim = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dim + 1), np.int64)
        for _, whole, cluster, _ in _assigned(batches, centroids, axes):
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            total[present, :dim] += np.add.reduceat(whole[order], first)
            total[:, dim] += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])

    total = np.zeros(k * (dim + 1), np.int64)
    for at, n in table.mapInArrow(sums, "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        total[at] = n
    total = total.reshape(k, dim + 1)
    return np.where(total[:, dim:] > 0, total[:, :dim] // np.maximum(total[:, dim:], 1), centroids)


def cluster_vectors(
    vectors: DataFrame, id: str, vector: str, dim: int = 64, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2, leading: int = LEADING
) -> DataFrame:
    """Cluster the vectors of length ``dim`` around ``clusters`` centroids, exactly.

    Components count as integers, ``scale`` times their value rounded down. The first centroids are
    the vectors whose ``<seed>:<id>`` has the smallest SHA-256, all vectors if there are fewer. Returns
    ``id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia`` (its sums over the cluster
    and over all), and ``centroid`` (an array of integers). Vectors that :func:`integer_vectors` leaves out have no row; rows
    that repeat an id have one each. Other columns are left out.
    """
    whole = integer_vectors(vectors, id, vector, dim, scale)
    ordered = whole.withColumn("hash", F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)).orderBy("hash", "whole")
    centroids = np.array([r.whole for r in ordered.limit(clusters).collect()], np.int64).reshape(-1, dim)
    axes = principal_axes(whole, dim, min(leading, dim))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                led = rotated(matrix(batch.column("whole")), axes)
                offsets = np.arange(len(led) + 1, dtype=np.int32) * led.shape[1]
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(led.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=["id", "whole", "lead"])

    table = materialize(whole.mapInArrow(lead, "id long, whole array<int>, lead array<double>"))
    for _ in range(rounds):
        centroids = moved_centroids(table, centroids, axes)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    placed = materialize(table.mapInArrow(final, "id long, cluster int, distance long"))
    inertia = {c: n for c, n in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(c, n, sum(inertia.values()), centroids[c].tolist()) for c, n in inertia.items()]
    # One row a cluster, so its size is bounded by a parameter.
    known = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(known), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: str):
    """Hexadecimal SHA-256 of a centroid's components, as decimal integers joined by commas."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ","), 256)


def vector_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Per vector of 64 components: its cluster of 40, the squared distance to the centroid, inertias, and a digest of the centroid."""
    found = cluster_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    names = [F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia"]
    return found.select(*names, centroid_digest("centroid").alias("centroid_sha256"))
