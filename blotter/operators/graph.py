"""Graph algorithms on edge DataFrames: connected components and weighted PageRank.

Both iterate Spark jobs. Each step reads the previous result more than once,
so an uncut plan would double in size every step; each step's result is
therefore written to the session's shared checkpoint folder, which also
means a lost executor costs at most one step of recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.lineage import materialize, materialize_with, stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    d = _both_ways(edges)
    m = d.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return d.join(m, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    d = _both_ways(edges).filter(F.col("b") < F.col("a"))
    m = d.groupBy("a").agg(F.min("b").alias("m"))
    j = d.join(m, "a")
    moved = j.filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = m.select("a", F.col("m").alias("b"))
    return moved.unionByName(own).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes`` has a column ``id``; ``edges`` has columns ``a`` and ``b`` (undirected,
    same type as ``id``). Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which converge in O(log² n) rounds; each step is a grouped minimum (partial
    aggregation) and a join, never a per-component collection. Converged when
    a round leaves the edge set unchanged; then every edge points from a node
    to its component's minimum.
    """
    e = edges.select("a", "b").filter(F.col("a") != F.col("b"))
    e = e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    e = stored(e, "edges")
    signature = None
    for step in range(1, max_rounds + 1):
        e = stored(_small_star(_large_star(e)), "edges")
        sig = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sig == signature:
            break
        signature = sig
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.groupBy("a").agg(F.min("b").alias("label"))
    return nodes.select("id").join(labels, nodes["id"] == labels["a"], "left").select(
        "id", F.coalesce(F.least("label", "id"), F.col("id")).alias("component")
    )


ROWS_PER_PARTITION = 1_000_000


def _parts(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_PARTITION))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """PageRank on an undirected weighted graph.

    ``nodes`` has ``id``; ``edges`` has ``a``, ``b``, ``w`` with each unordered pair
    once. A walker at ``u`` moves to neighbour ``v`` with probability
    ``w(u, v) / W(u)``; a node without edges spreads its score evenly over all
    nodes; teleport is uniform. Iterates until the summed absolute change is
    below ``tol``. Returns ``(id, score)``; scores are positive and sum to 1.
    """
    ids = materialize(nodes.select("id").distinct())
    edges = materialize(edges.select("a", "b", "w"))
    n = ids.count()
    if n == 0:
        return ids.withColumn("score", F.lit(0.0))
    directed = edges.select("a", "b", "w").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    strength = directed.groupBy("a").agg(F.sum("w").alias("total_w"))
    trans = directed.join(strength, "a").select(F.col("a").alias("src"), F.col("b").alias("dst"), (F.col("w") / F.col("total_w")).alias("p"))
    # Size partitions by row counts: the graph is as large as the code vocabulary,
    # which does not grow with the incidents, so default shuffle widths are mostly empty tasks.
    trans = materialize(trans.repartition(_parts(2 * edges.count()), "src"))
    info = ids.join(strength, ids["id"] == strength["a"], "left").select("id", F.col("total_w").isNull().alias("dangling"))
    info = materialize(info.repartition(_parts(n), "id"))
    rank = materialize(info.select("id", "dangling", F.lit(1.0 / n).alias("r")))
    dangling_mass = rank.filter("dangling").agg(F.sum("r")).first()[0] or 0.0
    for step in range(1, max_iter + 1):
        contrib = trans.join(rank.select(F.col("id").alias("src"), "r"), "src").groupBy("dst").agg(F.sum(F.col("p") * F.col("r")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = rank.join(contrib, rank["id"] == contrib["dst"], "left").repartition(_parts(n), "id").select(
            "id", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("r_new"), F.col("r").alias("r_old")
        )
        new, stats = materialize_with(
            new, F.sum(F.abs(F.col("r_new") - F.col("r_old"))), F.sum(F.when(F.col("dangling"), F.col("r_new")))
        )
        rank = new.select("id", "dangling", F.col("r_new").alias("r"))
        dangling_mass = stats[1] or 0.0
        if stats[0] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    return rank.select("id", F.col("r").alias("score"))
