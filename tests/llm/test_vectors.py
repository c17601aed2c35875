"""The vector operators against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import vector_copies, vector_search

SCHEMA = "vec_id long, embedding array<double>, links string, copies string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    near = rng.standard_normal((60, 24))
    spread = np.repeat(near, 10, axis=0) + rng.standard_normal((600, 24)) * rng.uniform(0, 0.6, (600, 1))
    return np.concatenate([spread, rng.standard_normal((600, 24)), spread[:20]])


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0], [float("inf")] * 24]
    rows = [(i, [float(x) for x in v], "l", "c") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(len(rows) + i, v, "l", "c") for i, v in enumerate(odd)], SCHEMA)


def test_links_match_brute_force(table, vectors):
    got = vector_copies.link_similar_vectors(table, "vec_id", "embedding").toPandas().sort_values("id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    n = len(vectors)
    found = got.n_links.to_numpy()
    assert (found[:n] <= linked.sum(1)).all() and found.sum() >= 0.98 * linked.sum()
    assert (found[n:] == 0).all() and (got.component_id.to_numpy()[n:] == np.arange(n, n + 6)).all()
    assert (got.kept == (got.id == got.component_id)).all()


def test_nearest_neighbours_recall(table, vectors):
    got = vector_search.nearest_neighbours(table, F.col("vec_id") % 25 == 0, "vec_id", "embedding").toPandas()
    hits = 0
    for query in range(0, len(vectors), 25):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        np.testing.assert_allclose(own.distance, distance[own.id], atol=1e-12)
        hits += len(set(own.id) & set(np.lexsort((np.arange(len(distance)), distance))[:10].tolist()))
    assert hits >= 0.9 * len(got)


def test_few_and_no_vectors(spark, table):
    few = table.filter("vec_id < 4")
    assert vector_search.nearest_neighbours(few, F.lit(True), "vec_id", "embedding").count() == 12
    none = table.limit(0)
    assert vector_search.nearest_neighbours(none, F.lit(True), "vec_id", "embedding").count() == 0
    assert vector_copies.link_similar_vectors(none, "vec_id", "embedding").count() == 0


def test_scan_keeps_copies_that_differ_by_rounding():
    rng = np.random.default_rng(8)
    rotation = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    query = rng.standard_normal(64) @ rotation
    copies = np.tile(np.nextafter(query, np.inf), (30, 1))
    rows = np.concatenate([copies, rng.standard_normal((30, 64))])
    columns = [rows[:, d : d + vector_search.BLOCK_DIMS] for d in range(0, 64, vector_search.BLOCK_DIMS)]
    assert vector_search.adaptive_scan(query, columns, 0.0).tolist() == list(range(30))
