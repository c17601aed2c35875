"""Search for secrets in texts: known formats, and random strings told apart by Markov models.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Other long tokens are scored by two character Markov models,
one of random strings and one of ordinary identifiers: a token whose
log-likelihood ratio is high enough counts as a secret too. Everything runs as
built-in column functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_table

KINDS = ("assign", "access", "hex", "random")
#: Pattern of each kind, the group that holds the secret itself, and the least length of that group.
#: A run of fewer characters than the least can't contain another match, so the two run patterns state it themselves.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "random": (r"[A-Za-z0-9+/_=-]{16,}", 0, 16),
}
#: Characters from "+" to "z", which include all that tokens consist of.
FIRST_CODE, CODES = 43, 80
SMOOTHING = 0.5
#: Weight of a class's overall character frequencies in the prediction of what follows a character.
BACKOFF = 5.0
#: A token is random if that is e^8 times as likely: about one ordinary token in 3000 would pass by chance.
LEAST_RATIO = 8.0


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind_no:int,end:int,value:string>>")


def matches(text: Column, kind: str) -> Column:
    """Array of ``start, kind_no, end, value`` for the matches of one kind, in code points, end exclusive."""
    pattern, group, least = PATTERNS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # What lies between the matches gives their positions.
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    kind_no = KINDS.index(kind)
    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("found"))

    def step(state: Column, row: Column) -> Column:
        begin = state["at"] + F.length(row["gap"])
        end = begin + F.coalesce(F.length(row["whole"]), F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), row["value"].alias("value"))
        found = F.when(F.length(row["value"]) >= least, F.concat(state["found"], F.array(one))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(rows, start, step, lambda state: state["found"])).otherwise(_no_spans())


def _code(token: Column, at: Column) -> Column:
    return F.ascii(F.substring(token, at, F.lit(1))) - FIRST_CODE


def fit_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters, random against ordinary.

    ``samples`` has ``token`` and ``is_random``. After a character that a class has rarely
    seen, the class's overall frequencies count; without samples it is uniform. At most
    2 x 80 x 80 counts reach the driver.
    """
    known = samples.filter(F.col("token").rlike(r"^[+-z]{2,}$") & F.col("is_random").isNotNull())
    at = known.select("token", "is_random", F.explode(F.sequence(F.lit(1), F.length("token") - 1)).alias("at"))
    counts = at.groupBy("is_random", _code(F.col("token"), F.col("at")).alias("a"), _code(F.col("token"), F.col("at") + 1).alias("b")).count()
    seen = {True: [[0] * CODES for _ in range(CODES)], False: [[0] * CODES for _ in range(CODES)]}
    for is_random, a, b, n in counts.collect():
        seen[is_random][a][b] = n
    chance = {}
    for is_random, table in seen.items():
        overall = [SMOOTHING + sum(row[b] for row in table) for b in range(CODES)]
        share = [x / sum(overall) for x in overall]
        chance[is_random] = [(row[b] + BACKOFF * share[b]) / (sum(row) + BACKOFF) for row in table for b in range(CODES)]
    return [math.log(r / o) for r, o in zip(chance[True], chance[False])]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token under the two models."""
    weights = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    pair = lambda i: F.get(weights, _code(token, i) * CODES + _code(token, i + 1))
    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda total, i: total + pair(i))


def training_tokens(documents: DataFrame) -> DataFrame:
    """Labelled tokens from the texts themselves: secrets of the known formats are random, other long tokens ordinary."""
    text = F.coalesce("text", F.lit(""))
    secret = reduce(lambda a, b: F.concat(a, b), [matches(text, k)["value"] for k in KINDS[:3]])
    plain = F.regexp_extract_all(F.regexp_replace(text, PATTERNS["assign"][0], " "), F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0))
    return documents.select(F.explode(secret).alias("token")).withColumn("is_random", F.lit(True)).unionByName(
        documents.select(F.explode(plain).alias("token")).filter(~F.col("token").rlike("^(AKIA[A-Z0-9]{12,}|[0-9a-f]{32,})$")).withColumn("is_random", F.lit(False))
    )


def find_secrets(documents: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add ``secrets``: an array of ``start, kind_no, end, value``, by start and then kind.

    ``kind_no`` counts in ``KINDS``. Random tokens that overlap a secret of a known format
    are left out. NULL and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    known = documents.withColumn("_known", F.concat(*[matches(text, k) for k in KINDS[:3]])).withColumn("_tokens", matches(text, "random"))
    clear = lambda t: ~F.exists("_known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
    random = F.filter("_tokens", lambda t: clear(t) & (randomness(t["value"], ratios) >= least_ratio))
    return known.withColumn("secrets", F.array_sort(F.concat("_known", random))).drop("_known", "_tokens")


def _listed(spans: Column) -> Column:
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind_no"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of each known format, a digest of their places, and the places of all secrets."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(documents, fit_markov(training_tokens(documents))).select("doc_id", "secrets")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind_no"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    known = F.filter("secrets", lambda s: s["kind_no"] < 3)
    return found.select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
