"""Near-duplicate documents: an n-gram Jaccard join with MinHash banding.

A document is the set of its five-word shingles. MinHash signatures are cut
into bands; documents that share a band are candidates. The number of bands
follows from the wanted recall at the similarity threshold. Candidates are
verified on their full shingle sets, so no pair below the threshold is linked.

Documents with equal sets form one class first, so thousands of exact copies
cost one row. Candidates that hang together are dealt into pairs of bounded
blocks, which keeps every task small even if a third of all documents resemble
one another. Tasks return link counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.groups import Forest, id_slot, in_block_pairs, map_groups, slot_filter
from blotter.llm.tables import read_table
from blotter.llm.textbytes import shingles, utf8_slices, word_hashes
from blotter.operators.graph import connected_components
from blotter.operators.lineage import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9995
ROWS_PER_BAND = 6
BLOCK_ROWS = 4096
_TILE = 512


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes needed to catch a pair at ``threshold`` with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))


def _text_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of every text."""
    for a, b, data, offsets in utf8_slices(column):
        hashes, _, words = word_hashes(data, offsets)
        grams, bounds = shingles(hashes, words, width)
        for i in range(b - a):
            yield a + i, np.unique(grams[bounds[i] : bounds[i + 1]])


def _digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def signatures(documents: DataFrame, width: int = SHINGLE_WORDS, bands: int = 28, rows: int = ROWS_PER_BAND, seed: int = 5) -> DataFrame:
    """``doc_id, digest, node, bands`` per document: a digest of its shingle set, the digest's
    first half as a number, and one hash per band. All but ``doc_id`` are NULL for documents without words.
    """
    rng = np.random.default_rng(seed)
    factor = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    blend = rng.integers(0, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)
    salt = rng.integers(0, 1 << 63, bands, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests: list[bytes | None] = []
            keys: list[np.ndarray | None] = []
            for _, found in _text_sets(batch.column(1), width):
                if not len(found):
                    digests.append(None)
                    keys.append(None)
                    continue
                short = (found >> np.uint64(32)).astype(np.uint32)
                low = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
                for k in range(0, len(short), 512):
                    np.minimum(low, (short[k : k + 512, None] * factor + shift).min(0), out=low)
                band = (low.reshape(bands, rows).astype(np.uint64) * blend).sum(1, dtype=np.uint64)
                band = (band ^ (band >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + salt
                digests.append(_digest(found))
                keys.append(band.view(np.int64))
            nodes = [None if d is None else int.from_bytes(d[:8], "little", signed=True) for d in digests]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "node", "bands"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, digest binary, node long, bands array<long>")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements for every pair of one set from ``left`` and one from ``right``."""
    a, b = np.concatenate(left), np.concatenate(right)
    row = np.repeat(np.arange(len(left)), [len(x) for x in left])
    col = np.repeat(np.arange(len(right)), [len(x) for x in right])
    in_both = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    if not len(in_both):
        return out
    ia, ib = np.searchsorted(in_both, a), np.searchsorted(in_both, b)
    ka = in_both[np.minimum(ia, len(in_both) - 1)] == a
    kb = in_both[np.minimum(ib, len(in_both) - 1)] == b
    ia, row, ib, col = ia[ka], row[ka], ib[kb], col[kb]
    na, nb = np.bincount(ia, minlength=len(in_both)), np.bincount(ib, minlength=len(in_both))
    common = na * nb > 256
    # Elements in many sets: a product of small dense matrices. The others: their few pairs one by one.
    dense = np.flatnonzero(common)
    place = np.full(len(in_both), -1)
    place[dense] = np.arange(len(dense))
    pa_, pb_ = place[ia], place[ib]
    for k in range(0, len(dense), 2048):
        m = np.zeros((2, max(len(left), len(right)), min(2048, len(dense) - k)), np.float32)
        for side, (p, r) in enumerate(((pa_, row), (pb_, col))):
            here = (p >= k) & (p < k + 2048)
            m[side, r[here], p[here] - k] = 1
        out += m[0, : len(left)] @ m[1, : len(right)].T
    rare_a, rare_b = ~common[ia], ~common[ib]
    ia, row, ib, col = ia[rare_a], row[rare_a], ib[rare_b], col[rare_b]
    if len(ia):
        order = np.argsort(ib, kind="stable")
        ib, col = ib[order], col[order]
        first = np.searchsorted(ib, ia)
        count = np.searchsorted(ib, ia, "right") - first
        pick = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        cells = np.repeat(row, count) * len(right) + col[pick]
        out += np.bincount(cells, minlength=out.size).reshape(out.shape)
    return out


def _verify(threshold: float):
    """Group function: links among the sets of one pair of blocks."""

    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        group = group.combine_chunks()
        ids = group.column("node").to_numpy()
        copies = group.column("copies").to_numpy()
        side = group.column("side").to_numpy()
        same_block = group.column("lo")[0].as_py() == group.column("hi")[0].as_py()
        order = np.unique(np.stack([side.astype(np.int64), ids]), axis=1, return_index=True)[1]  # repeated rows count once
        ids, copies, side = ids[order], copies[order], side[order]
        blobs = group.column("grams").combine_chunks()
        sets = [np.frombuffer(blobs[int(i)].as_buffer(), np.uint64) for i in order]
        size = np.array([len(s) for s in sets], np.float64)
        n, cut = len(ids), int((side == 0).sum())
        links = np.zeros(n, np.int64)
        forest = Forest(n)
        lefts = range(0, n if same_block else cut, _TILE)
        for a in lefts:
            a_end = min(a + _TILE, n if same_block else cut)
            for b in range(a if same_block else cut, n, _TILE):
                b_end = min(b + _TILE, n)
                shared = shared_counts(sets[a:a_end], sets[b:b_end]).astype(np.float64)
                linked = shared >= threshold * (size[a:a_end, None] + size[None, b:b_end] - shared) - 1e-9
                if same_block and a == b:
                    linked = np.triu(linked, 1)
                links[a:a_end] += linked @ copies[b:b_end]
                links[b:b_end] += copies[a:a_end] @ linked
                for i in np.flatnonzero(linked.any(1)):
                    forest.join(a + int(i), b + np.flatnonzero(linked[i]))
        roots = forest.roots
        smallest = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(smallest, roots, ids)
        keep = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (ids, links, smallest[roots])], names=["node", "links", "root"])

    return run


def ngram_jaccard_join(documents: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS, recall: float = RECALL) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``documents`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Words are separated by white space, ASCII case folded; a text shorter than
    ``width`` words is one shingle. Returns one row per input row: ``doc_id``,
    ``class_id`` (smallest id reachable by links, itself included), ``n_links``
    (rows linked directly, exact copies included) and ``kept`` (whether the row
    has the class's id). NULL, empty and blank texts link with nothing. Rows
    without an id link with their exact copies only.
    """
    signed = materialize(signatures(documents, width, bands_for(threshold, recall, ROWS_PER_BAND)))
    classes = signed.filter("digest is not null").groupBy("digest", "node").agg(
        F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z")).filter("a < z")
    candidates = banded.join(shared.select("band", "a"), "band").filter("node != a").select("a", F.col("node").alias("b")).distinct()
    candidates = materialize(candidates)
    nodes = candidates.select(F.col("a").alias("id")).union(candidates.select(F.col("b").alias("id"))).distinct()
    cluster = materialize(connected_components(nodes, candidates).select(F.col("id").alias("node"), F.col("component").alias("cluster")))

    members = materialize(classes.select("digest", "node", "rep", "copies").join(cluster, "node").filter("rep is not null"))
    wanted = slot_filter(members.select(id_slot("rep").alias("slot")), "slot")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column("slot").to_numpy()]))
            found = [x for _, x in _text_sets(batch.column("text"), width)]
            digests, grams = pa.array(map(_digest, found), pa.binary()), pa.array((x.tobytes() for x in found), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("rep"), digests, grams], names=["rep", "digest", "grams"])

    texts = documents.select(F.col("doc_id").cast("long").alias("rep"), "text").filter("rep is not null").withColumn("slot", id_slot("rep"))
    with_sets = texts.mapInArrow(sets, "rep long, digest binary, grams binary").join(members, ["rep", "digest"]).select("node", "copies", "cluster", "grams")
    blocks = in_block_pairs(with_sets, "cluster", "node", BLOCK_ROWS, sizes_from=cluster)
    found = materialize(map_groups(blocks, ["cluster", "lo", "hi"], _verify(threshold), "node long, links long, root long"))

    edges = found.filter("node != root").select(F.col("root").alias("a"), F.col("node").alias("b"))
    linked = connected_components(found.select(F.col("node").alias("id")).distinct(), edges).withColumnRenamed("id", "node")
    counted = (
        classes.select("digest", "node", "rep", "copies")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(linked, "node", "left")
        .select("digest", "rep", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    first = counted.groupBy("component").agg(F.min("rep").alias("class_id"))
    per_class = counted.join(first, "component").select("digest", "class_id", "n_links")
    return signed.select("doc_id", "digest").join(per_class, "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.coalesce("class_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return ngram_jaccard_join(read_table(spark, root, "documents"))
