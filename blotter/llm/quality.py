"""Text quality classifier on supervised subword embeddings.

Every word, pair of neighbouring words and character n-gram is hashed to one of
the learned vectors. A document is the average of its vectors, and a softmax
layer turns it into class probabilities. Training is stochastic gradient descent in numpy on a
bounded sample of labelled documents. Scoring uses the fact that the softmax
input is linear in the average: each bucket's vector is folded into one number
per class first, so a document costs one table lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_table
from blotter.llm.textbytes import mix64, utf8_slices, word_hashes

NGRAMS = (3, 4)
MAX_TRAINING_ROWS = 6000
KEEP_SCORE = 0.3
#: Features without effect that count in every average, so that a handful of words can't give an extreme score.
NEUTRAL_FEATURES = 50


def features(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all words, word pairs and character n-grams, text by text, and each text's bounds.

    Character n-grams are runs of 3 and 4 bytes, spaces included, so punctuation
    habits and casing count as well as letters. All pairs of a word with itself
    share bucket 0, which lets the model learn stuttering text.
    """
    shift = np.uint32(32 - bits)
    hashes, _, words = word_hashes(data, offsets)
    pairs = mix64(hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(64 - bits)
    pairs = np.where(hashes[:-1] == hashes[1:], np.uint64(0), pairs).astype(np.int32)
    within = np.ones(len(pairs), bool)
    edges = words[1:-1] - 1
    within[edges[(edges >= 0) & (edges < len(pairs))]] = False
    parts = [
        ((hashes >> np.uint64(64 - bits)).astype(np.int32), words),
        (pairs[within], np.concatenate([[0], np.cumsum(within)])[np.minimum(words, len(pairs))]),
    ]
    n = len(data)
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    gram = wide[:n] | wide[1 : n + 1] << np.uint32(8) | wide[2 : n + 2] << np.uint32(16)
    for size in NGRAMS:
        if size == 4:
            gram = gram | wide[3 : n + 3] << np.uint32(24)
        ids = ((gram * np.uint32(0x9E3779B1) ^ np.uint32(size * 0x01000193)) * np.uint32(0x85EBCA6B) >> shift).astype(np.int32)
        ends = np.maximum(offsets[1:] - size + 1, offsets[:-1])
        inside = np.zeros(n + 1, np.int32)
        np.add.at(inside, offsets[:-1], 1)
        np.add.at(inside, ends, -1)
        keep = np.cumsum(inside[:n]) > 0
        parts.append((ids[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]))
    total = sum(b for _, b in parts)
    out = np.empty(int(total[-1]), np.int32)
    shifts = total[:-1].copy()
    for ids, bounds in parts:
        count = np.diff(bounds)
        out[np.arange(len(ids)) + np.repeat(shifts - bounds[:-1], count)] = ids
        shifts = shifts + count
    return out, total


@dataclass
class QualityModel:
    """Folded model: ``weights[bucket]`` is the bucket's share of the log-odds of class 1."""

    bits: int
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text; a text without features gets the bias alone."""
        out = np.empty(len(column))
        for a, b, data, offsets in utf8_slices(column):
            ids, bounds = features(data, offsets, self.bits)
            sums = np.concatenate([[0.0], np.cumsum(self.weights[ids], dtype=np.float64)])[bounds]
            out[a:b] = self.bias + np.diff(sums) / (np.diff(bounds) + NEUTRAL_FEATURES)
        return 1.0 / (1.0 + np.exp(-np.clip(out, -500, 500)))


def train(texts: pa.Array, labels: np.ndarray, bits: int = 17, dim: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Fit bucket vectors and softmax weights by stochastic gradient descent on the log loss.

    With only one class in the sample, every text gets that class.
    """
    share = float(labels.mean()) if len(labels) else 1.0
    if share in (0.0, 1.0):
        return QualityModel(bits, np.zeros(1 << bits), 500.0 if share else -500.0)
    # One array for all texts, not one each: thousands of small ones would leave the driver's memory in pieces that it never gives back.
    # A text of n bytes has 3 n + 1 features at most, and room that is not used takes no memory.
    room = 3 * texts.nbytes + len(texts)
    buckets, parts, starts = np.empty(room, np.int32), np.empty(room, np.float32), [0]
    for a, b, data, offsets in utf8_slices(texts):
        ids, bounds = features(data, offsets, bits)
        for i in range(b - a):
            unique, count = np.unique(ids[bounds[i] : bounds[i + 1]], return_counts=True)
            here = slice(starts[-1], starts[-1] + len(unique))
            buckets[here], parts[here] = unique, count / (count.sum() + NEUTRAL_FEATURES)
            starts.append(here.stop)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1.0 / dim, 1.0 / dim, (1 << bits, dim)).astype(np.float32)
    out = np.zeros((2, dim), np.float32)
    bias = np.zeros(2, np.float32)
    steps, total = 0, epochs * len(texts)
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            ids, part = buckets[starts[i] : starts[i + 1]], parts[starts[i] : starts[i + 1]]
            hidden = part @ vectors[ids] if len(ids) else np.zeros(dim, np.float32)
            logits = out @ hidden + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[labels[i]] -= 1.0
            step = rate * (1 - steps / total) * p
            back = step @ out
            out -= np.outer(step, hidden)
            bias -= step
            if len(ids):
                # Scaled so that the document's average moves by one full step, however many features it has.
                vectors[ids] -= np.outer(part / (part @ part), back)
            steps += 1
    direction = out[1] - out[0]
    return QualityModel(bits, (vectors @ direction).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of the document id.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``
    (0 or 1). ``usable`` restricts the labelled rows.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.filter(usable)
    known = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").toArrow().sort_by("doc_id")
    return train(rows.column("text").combine_chunks(), rows.column("label").to_numpy().astype(int))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of class 1, to every row, in place of a column of that name.

    NULL and empty texts are scored as empty.
    """
    documents = documents.drop("score")
    names = documents.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema) + ", score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*names, "score"])

    return documents.mapInArrow(run, schema)


def text_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, trained on four fifths of the labelled documents.

    Returns ``doc_id, held_out, score, predicted``. Held-out documents are those
    whose ``crc32`` of the id, written as text, is divisible by 5.
    """
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(documents, labels, usable=~held_out)
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
