"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)``, works on all documents that the stage before
it kept, and returns a DataFrame. :func:`run` writes each result as Parquet below
``spark.checkpoint.dir`` and hands what it reads back to the next stage, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.fuzzy_lines import drop_repeated_lines
from blotter.llm.mixing import mix_sources, word_count
from blotter.llm.ngram_join import ngram_jaccard_join
from blotter.llm.packing import pack_documents
from blotter.llm.quality import KEEP_SCORE, fit_quality, score_quality
from blotter.llm.tables import read_table
from blotter.operators.lineage import scratch_path, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the ``labels`` below ``root``, rejects."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return score_quality(docs, model).filter(F.col("score") >= KEEP_SCORE).select(docs.columns)


def drop_known_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that repeat earlier ones. Documents of which nothing is left go; empty ones from before stay."""
    cleaned = drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    cleaned = cleaned.filter(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def _distinct_rows(docs: DataFrame) -> DataFrame:
    """Every document once, with ``_row``, a number of its own also where different documents share an id."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))
    repeated = stored(rows.groupBy("_row").count().filter("count > 1").select("_row"), "repeated-rows")
    once = rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return rows.join(repeated, "_row", "left_anti").unionByName(once)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, and repeated rows once."""
    rows = _distinct_rows(docs)
    extra = ngram_jaccard_join(rows.select(F.col("_row").alias("doc_id"), "text")).filter("not kept")
    return rows.join(extra.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for: not at all, once, or repeated."""
    numbered = docs.withColumn("doc_id", F.xxhash64("doc_id", "source", "text"))
    copies = mix_sources(numbered, word_count("text")).filter("copies > 0").groupBy(F.col("doc_id").alias("_row")).agg(F.sum("copies").alias("_copies"))
    taken = _distinct_rows(docs).join(copies, "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_known_lines),
    ("near-duplicate join", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet`` and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
