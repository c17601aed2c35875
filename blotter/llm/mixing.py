"""Mixing document sources to target weights by pivotal dependent rounding.

Every document gets a fractional number of copies, the same throughout its
source. The whole part is taken as is. The fractional parts are rounded in
pairs: two documents exchange mass, in words, until one of them is integral, and
the other goes on. The expected number of copies of each document is kept, and
so is the source's total. Documents are rounded in bounded groups, and what each
group leaves over is combined in a reduction tree. One document per source can
stay fractional to the end; others of the source then make up for rounding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.groups import map_groups
from blotter.llm.tables import read_table
from blotter.operators.lineage import materialize

WEIGHT_CYCLE = 3
MAX_REPEATS = 3
GROUP_ROWS = 20_000
FAN_IN = 256


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the total of all sizes over the sources by weight, none above ``max_repeats`` times its own size.

    ``sizes`` has ``source_no`` (unique), ``source_size`` and ``weight``. What a capped
    source cannot take is shared again among the others. Adds ``target`` (double).
    """
    shared = sizes.withColumn("capped", F.col("source_size") == 0)
    while True:
        free = shared.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(F.col("capped"), max_repeats * F.col("source_size"))).alias("fixed"),
            F.sum(F.when(~F.col("capped"), F.col("weight"))).alias("weights"),
        ).first()
        level = (float(free.total or 0) - float(free.fixed or 0)) / float(free.weights) if free.weights else 0.0
        share = F.when(F.col("capped"), (max_repeats * F.col("source_size")).cast("double")).otherwise(F.col("weight") * F.lit(level))
        over = ~F.col("capped") & (share > max_repeats * F.col("source_size"))
        if shared.filter(over).isEmpty():
            return shared.withColumn("target", share).drop("capped")
        shared = materialize(shared.withColumn("capped", F.col("capped") | over))


def pivotal_round(part: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round fractions to 0 or 1, keeping the sum of ``part * size``, except for one element.

    Returns the rounded parts and the index of the element still fractional, or -1.
    Rows are taken in the given order; large ones should come first, since
    later, smaller ones then settle them.
    """
    part, draws = part.tolist(), rng.random(len(part)).tolist()
    size, open_at = size.tolist(), -1
    for i, p in enumerate(part):
        if p <= 1e-12 or p >= 1 - 1e-12:
            part[i] = float(round(p))
        elif open_at < 0:
            open_at = i
        else:
            q, a, b = part[open_at], size[open_at], size[i]
            up, down = min((1 - q) * a, p * b), min(q * a, (1 - p) * b)
            shift = up if draws[i] * (up + down) < down else -down
            q, p = q + shift / a, p - shift / b
            part[open_at], part[i] = q, p
            if 1e-12 < p < 1 - 1e-12:
                part[open_at], open_at = float(round(q)), i
            else:
                part[i] = float(round(p))
                if not 1e-12 < q < 1 - 1e-12:
                    part[open_at], open_at = float(round(q)), -1
    return np.array(part), open_at


def _round_groups(seed: int):
    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        """One node of the reduction tree."""
        ids, size, part = (group.column(c).to_numpy() for c in ("row", "size", "part"))
        source, node = group.column("source_no")[0].as_py(), group.column("node")[0].as_py()
        order = np.lexsort((ids, -size))
        rng = np.random.default_rng([seed, source, node, len(ids)])
        part, left = pivotal_round(part[order], size[order], rng)
        settled = np.ones(len(ids), bool)
        settled[left if left >= 0 else slice(0, 0)] = False
        columns = [group.column("source_no"), group.column("node"), pa.array(ids[order]), pa.array(size[order]), pa.array(part), pa.array(settled)]
        yield from pa.table(columns, names=["source_no", "node", "row", "size", "part", "settled"]).to_batches()

    return run


def fill(words: float, size: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """How many of the ``n`` documents of each size fit into ``words``, largest first, and the words left over."""
    taken = np.zeros(len(size), np.int64)
    for i in np.argsort(-size):
        taken[i] = min(n[i], int((words + 1e-6) // size[i]))
        words -= taken[i] * size[i]
    return taken, abs(words)


def _round_last(group: pa.Table) -> Iterator[pa.RecordBatch]:
    """Round the last fractional document of a source, and say how many others of each size change to make up for it.

    Either it is left out and others come in, or it is taken and others go: whichever
    ends nearer to the target. Its own row has ``n`` = 0.
    """
    size, part, n = (group.column(c).to_numpy() for c in ("size", "part", "n"))
    last = np.flatnonzero(n == 0)
    if not len(last):
        return
    last = last[0]
    out, taken = np.flatnonzero((n > 0) & (part < 0.5)), np.flatnonzero(part * (n > 0) > 0.5)
    come, short = fill(part[last] * size[last], size[out], n[out])
    go, over = fill((1 - part[last]) * size[last], size[taken], n[taken])
    at, changed, up = (out, come, 0.0) if short <= over else (taken, go, 1.0)
    at, changed = np.append(at[changed > 0], last), np.append(changed[changed > 0], 0)
    rounded = np.append(part[at[:-1]], up)
    yield pa.RecordBatch.from_arrays([group.column("source_no").take(pa.array(at)).combine_chunks(), pa.array(size[at]), pa.array(rounded), pa.array(changed)], names=["source_no", "size", "part", "changed"])


def _make_up(rounded: DataFrame, last: DataFrame) -> DataFrame:
    """Changes of ``extra`` copies that round the ``last`` document of each source: ``source_no, row, size, extra``."""
    kind = ["source_no", "size", "part"]
    counts = rounded.groupBy(kind).agg(F.count(F.lit(1)).alias("n")).unionByName(last.select(*kind, F.lit(0).cast("long").alias("n")))
    changes = materialize(map_groups(counts, ["source_no"], _round_last, "source_no long, size double, part double, changed long"))
    # Documents of one size are numbered node by node, so that no task has to sort all of them.
    alike = rounded.join(changes.filter("changed > 0"), kind)
    before = F.sum("n").over(Window.partitionBy(kind).orderBy("node")) - F.col("n")
    nodes = alike.groupBy(*kind, "node").agg(F.count(F.lit(1)).alias("n")).select(*kind, "node", before.alias("before"))
    place = F.row_number().over(Window.partitionBy(*kind, "node").orderBy("row"))
    others = alike.withColumn("place", place).join(nodes, [*kind, "node"]).filter(F.col("place") + F.col("before") <= F.col("changed"))
    taken = last.drop("part").join(changes.filter("changed = 0 and part = 1"), ["source_no", "size"])
    return others.select("source_no", "row", "size", (1 - 2 * F.col("part")).alias("extra")).unionByName(taken.select("source_no", "row", "size", F.lit(1.0).alias("extra")))


def _number_repeats(rows: DataFrame) -> DataFrame:
    """Give rows that repeat a ``row``, size and source numbers of their own in ``row``; the first keeps its number.

    Repeats are counted partition by partition, so that no task has to number all rows of one id.
    """
    key = ["source_no", "row", "size"]
    rows = materialize(rows.withColumn("part_no", F.spark_partition_id()))
    parts = rows.groupBy(*key, "part_no").agg(F.count(F.lit(1)).alias("here"))
    before = F.sum("here").over(Window.partitionBy(key).orderBy("part_no")) - F.col("here")
    place = F.row_number().over(Window.partitionBy(*key, "part_no").orderBy(F.lit(0)))
    placed = rows.withColumn("place", place).join(parts.select(*key, "part_no", before.alias("before")), [*key, "part_no"])
    number = F.col("before") + F.col("place") - 1
    return placed.withColumn("row", F.when(number > 0, F.xxhash64("row", number)).otherwise(F.col("row"))).select(rows.columns).drop("part_no")


def mix_sources(documents: DataFrame, size: Column, seed: int = 11, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how many copies of each document a mix takes so that sources meet their target weights.

    ``documents`` has unique ``doc_id`` and ``source``. Sources in code point order, NULL
    last, weigh 1, 2, 3, repeating; their targets add up to the size of all documents
    unless every source is at its limit. Returns ``doc_id, source, size, source_size,
    target, copies``. Documents of size 0 are taken 0 times. The same rows give the
    same mix; rows that repeat an id, a size and a source are decided one by one.
    """
    sized = documents.select("doc_id", "source", size.alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    ranked = totals.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex().map(lambda x: (*x[0], x[1]))
    ranked = documents.sparkSession.createDataFrame(ranked, "source string, source_size long, n long, source_no long")
    ranked = materialize(ranked.withColumn("weight", F.col("source_no") % WEIGHT_CYCLE + 1))
    sources = materialize(source_targets(ranked, max_repeats))
    most = sources.agg(F.max("n")).first()[0] or 0

    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    joined = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", sized["source"], "size", "source_size", "target", "source_no", "n", rate.alias("rate")
    )
    joined = materialize(_number_repeats(joined.withColumn("row", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)))))
    nodes = F.ceil(F.col("n") / GROUP_ROWS).cast("long")
    level = joined.filter("size > 0").select(
        "source_no", F.pmod(F.xxhash64("row"), nodes).alias("node"), "row", F.col("size").cast("double").alias("size"), (F.col("rate") - F.floor("rate")).alias("part")
    ).dropDuplicates(["source_no", "row", "size"])
    width, settled = -(-most // GROUP_ROWS), []
    schema = "source_no long, node long, row long, size double, part double, settled boolean"
    while True:
        done = materialize(map_groups(level, ["source_no", "node"], _round_groups(seed + len(settled)), schema))
        settled.append(done.filter("settled").drop("settled"))
        level = done.filter("not settled").drop("settled").withColumn("node", F.floor(F.col("node") / FAN_IN).cast("long"))
        if width <= 1:
            break
        width = -(-width // FAN_IN)
    rounded = settled[0]
    for more in settled[1:]:
        rounded = rounded.unionByName(more)
    extra = rounded.filter("part > 0.5").select("source_no", "row", "size", F.col("part").alias("extra")).unionByName(_make_up(rounded, level))
    extra = extra.withColumn("size", F.col("size").cast("long")).groupBy("source_no", "row", "size").agg(F.sum("extra").cast("int").alias("extra"))
    copies = F.when(F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("long")
    return joined.join(extra, ["source_no", "row", "size"], "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix takes of every document, with sources weighing 1, 2, 3, repeating."""
    mixed = mix_sources(read_table(spark, root, "documents"), word_count("text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
