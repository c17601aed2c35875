"""Importance resampling: draw the documents of a corpus that read most like a target corpus.

Runs of words are hashed into buckets, and every bucket gains weight by how much more
frequent it is in the target than in the corpus. A document's weight is the sum over its
runs; a random term that depends on its id turns the highest scores into a weighted draw
without replacement.

The ranks come from parallel sorting by regular sampling: each partition sorts its scores
and gives regular samples, splitters taken from these deal all rows into segments, segments
are sorted on their own, and the number of rows in the segments before gives exact ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_table
from blotter.llm.textbytes import utf8_slices
from blotter.operators.lineage import materialize

BUCKETS = 10_000
#: Samples that each sorted run gives. They only steer how evenly segments are filled, not the result.
SAMPLES = 64
#: Longer runs of words are hashed one by one.
SHORT_BYTES = 48

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _crc_steps() -> np.ndarray:
    """What each byte adds to a CRC-32, by the polynomial 0xEDB88320."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC = _crc_steps()


def range_crc32(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[begin:end]`` for many ranges at once."""
    out = np.zeros(len(begin), np.uint32)
    at, size = np.arange(len(begin)), end - begin
    crc, step = np.full(len(begin), 0xFFFFFFFF, np.uint32), 0
    while len(at):
        done = size == step
        if done.any():
            out[at[done]] = ~crc[done]
            at, begin, size, crc = at[~done], begin[~done], size[~done], crc[~done]
        if step == SHORT_BYTES:
            break
        crc = _CRC[(crc ^ data[np.minimum(begin + step, len(data) - 1)]) & 0xFF] ^ crc >> np.uint32(8)
        step += 1
    for i, first, n in zip(at.tolist(), begin.tolist(), size.tolist()):
        out[i] = zlib.crc32(data[first : first + n].tobytes())
    return out


def run_buckets(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to ``longest`` words, the text it belongs to, and the number of words of each text.

    Words are runs of ASCII letters, digits and all characters outside ASCII, with A-Z in lower case.
    """
    texts = len(offsets) - 1
    data = _FOLD[data]
    inside = _IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    # Words of one text stay apart by exactly one space, so that a run of words is one range of bytes.
    keep = inside.copy()
    keep[1:] |= last[:-1]
    place = np.cumsum(keep) - 1
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    joined = np.where(inside, data, np.uint8(32))[keep]
    begin, end = place[starts], place[stops] + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    found, owner = [], []
    for extra in range(longest):
        whole = text[: len(text) - extra] == text[extra:] if len(text) > extra else np.zeros(0, bool)
        at = np.flatnonzero(whole)
        found.append(range_crc32(joined, begin[at], end[at + extra]).astype(np.int64) % buckets)
        owner.append(text[at])
    return np.concatenate(found), np.concatenate(owner), np.bincount(text, minlength=texts)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all ``text`` rows fall into each bucket. One number a bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in utf8_slices(batch.column(0)):
                total += np.bincount(run_buckets(data, offsets, longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratio = lambda s, t: (t + 1.0) * in_corpus / ((s + 1.0) * in_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def random_term(seed: int, doc_id: int | None) -> int:
    """Thousandths of a Gumbel variable that depends on ``seed`` and ``doc_id`` alone, rounded down."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def score_like_target(documents: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in utf8_slices(batch.column(1)):
                bucket, text, words = run_buckets(data, offsets, longest, len(gains))
                order = np.argsort(text, kind="stable") if longest > 1 else slice(None)
                sums = np.concatenate([[0], np.cumsum(gains[bucket[order]])])
                features = np.bincount(text, minlength=b - a)
                ends = np.cumsum(features)
                weight = sums[ends] - sums[ends - features]
                ids = batch.column(0).slice(a, b - a)
                noise = np.array([random_term(seed, i) for i in ids.to_pylist()], np.int64)
                columns = [ids, pa.array(words), pa.array(features), pa.array(weight), pa.array(weight + noise)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight", "score"])

    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """Columns ``k0, k1, k2`` as byte strings that sort like the three numbers."""
    numbers = np.stack([batch.column(k).to_numpy() for k in ("k0", "k1", "k2")], axis=1)
    return np.ascontiguousarray((numbers.view(np.uint64) ^ np.uint64(1 << 63)).astype(">u8")).view("S24").ravel()


def rank_highest(scored: DataFrame, share_percent: int) -> DataFrame:
    """Add ``rank`` to the ``share_percent`` of rows with the highest ``score``, ties by ``doc_id`` with NULL last.

    ``scored`` is read more than once, so it should be a written table or a checkpoint. Rows that
    repeat an id and its score take ranks of their own.
    """
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = scored.withColumn("k0", -F.col("score")).withColumn("k1", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    runs = keyed.coalesce(parts).sortWithinPartitions("k0", "k1")
    runs = materialize(runs.withColumn("run", F.spark_partition_id()).withColumn("k2", F.monotonically_increasing_id()))
    sizes = runs.groupBy("run").agg(F.count(F.lit(1)).alias("rows"))
    # At most ``parts`` rows. Every run shifts its samples, so that equal runs don't all sample the same values.
    at, step = F.col("k2").bitwiseAND((1 << 33) - 1), F.lit(SAMPLES) / F.col("rows")
    shift = F.col("run") * F.lit(0.6180339887) % 1
    sampled = runs.join(F.broadcast(sizes), "run").filter(F.floor((at + 1) * step + shift) > F.floor(at * step + shift))
    samples = sampled.select("k0", "k1", "k2").toArrow().combine_chunks()
    samples = np.sort(_keys(samples.to_batches()[0])) if samples.num_rows else np.zeros(0, "S24")
    splitters = samples[np.arange(1, parts) * len(samples) // parts] if len(samples) else samples
    names = scored.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.searchsorted(splitters, _keys(batch), "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], names=[*batch.schema.names, "segment"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scored.schema)
    dealt = runs.drop("run").mapInArrow(deal, f"{fields}, k0 long, k1 long, k2 long, segment int")
    before, total = {}, 0
    for segment, n in sorted(dealt.groupBy("segment").count().collect()):
        before[segment] = total
        total += n
    wanted = total * share_percent // 100
    last = max((s for s, n in before.items() if n < wanted), default=-1)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranks of rows that come sorted by segment and key; a task may hold several segments."""
        open_segment, seen = None, 0
        for batch in batches:
            segment = batch.column("segment").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(segment)) + 1).tolist(), len(segment)]
            rank = np.zeros(len(segment), np.int64)
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if segment[a] != open_segment:
                    open_segment, seen = segment[a], 0
                rank[a:b] = before[int(open_segment)] + seen + np.arange(1, b - a + 1)
                seen += b - a
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(rank, mask=rank > wanted)], names=[*names, "rank"])

    drawn = dealt.filter(F.col("segment") <= last).repartition(parts, "segment").sortWithinPartitions("segment", "k0", "k1", "k2")
    rest = dealt.filter(F.col("segment") > last).select(*names, F.lit(None).cast("long").alias("rank"))
    return drawn.mapInArrow(number, f"{fields}, rank long").unionByName(rest)


def resample_like_target(
    documents: DataFrame, target: DataFrame, share_percent: int = 10, longest: int = 1, least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS
) -> DataFrame:
    """Weigh documents by their likeness to ``target`` and rank the share that is drawn.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` for every document, other columns
    left out. ``rank`` is NULL for documents that are not drawn. Features are runs of 1 to ``longest``
    words. Documents with fewer than ``least_words`` words can't be drawn and don't count for the share.
    NULL and empty texts have no features and weight 0. Without target texts, rare words weigh most.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    scored = materialize(score_like_target(documents, gains, longest, seed))
    able = F.col("n_words") >= least_words
    return rank_highest(scored.filter(able), share_percent).unionByName(scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))


def target_resample_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its features, their weight, its score, and its rank if it is among the tenth drawn for likeness to the benchmark texts."""
    found = resample_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
