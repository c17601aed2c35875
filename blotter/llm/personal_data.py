"""Search for personal data, and for the words that give it away.

Mail addresses, IP addresses, card numbers and phone numbers are found by their formats.
Removing them may not be enough: a name that stands beside one address in several texts, and
hardly anywhere else, still tells whose text it is. How much a word reveals of an entity is
estimated from the corpus: their pointwise mutual information as a share of the entity's own
information. It is 1 if the word occurs in no text without the entity, and 0 if the
word says nothing about it. Words above a first threshold are generalised, those above a second removed.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.spans import let, pattern_spans, running
from blotter.llm.tables import read_table
from blotter.operators.lineage import scratch_path

KINDS = ("email", "ip", "card", "phone", "term")
#: Runs are taken whole and given up at once when they fail, so long runs cost no repeated attempts.
#: Card numbers state their least length: a shorter run of digits can't hold a longer one.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A number of at most 255, with any zeros before it.
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"(?<!\p{L})\p{L}{3,}+"
#: Characters on each side of an entity whose words may reveal it.
NEARBY = 80
#: A word counts only if it stands near the entity in so many different surroundings; copies of a text count once.
LEAST_SURROUNDINGS = 3
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95


def _digits(value: Column) -> Column:
    return F.translate(value, "+ ().-", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit: every second from the end doubled, digits added, a multiple of 10."""
    doubled = F.array(*[F.lit(sum(divmod(2 * d, 10))) for d in range(10)])

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(size.between(14, 19), passes_luhn(_digits(value))).otherwise(False)
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def known_formats(text: Column, kind: str, around: int = 0) -> Column:
    """Matches of one kind that pass its check, as :func:`pattern_spans` gives them."""
    return F.filter(pattern_spans(text, PATTERNS[kind], around), lambda s: _valid(kind, s["value"]))


def _text_key(text: Column) -> list[Column]:
    """128 bits that stand for a whole text. Equal texts share their spans, so rows need no id."""
    return [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b")]


def _written(df: DataFrame, label: str) -> DataFrame:
    """The rows as a table whose size the planner knows, so that it broadcasts small ones only."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def entity_mentions(documents: DataFrame) -> DataFrame:
    """``key_a, key_b, entity, words``: every place of personal data with the words around it, in lower case."""
    text = F.coalesce("text", F.lit(""))
    plain = {"email": F.lower, "ip": lambda v: v, "card": _digits, "phone": _digits}
    entity = lambda k: lambda s: F.struct(F.concat(F.lit(k + ":"), plain[k](s["value"])).alias("entity"), s["before"].alias("before"), s["after"].alias("after"))
    found = F.concat(*[F.transform(known_formats(text, k, NEARBY), entity(k)) for k in KINDS[:4]])
    # Words that the cut may have shortened are left out.
    before = F.regexp_extract_all(F.lower("m.before"), F.lit(r"(?<=\P{L})\p{L}{3,}+"), F.lit(0))
    after = F.regexp_extract_all(F.lower("m.after"), F.lit(r"(?<!\p{L})\p{L}{3,}+(?=\P{L})"), F.lit(0))
    # Outer: a plain explode would first compute all matches once more, to filter on their number.
    rows = documents.select(*_text_key(text), F.explode_outer(found).alias("m")).filter("m is not null")
    return rows.select("key_a", "key_b", "m.entity", F.array_sort(F.array_distinct(F.concat(before, after))).alias("words"))


def revealing_words(documents: DataFrame, mentions: DataFrame, least_surroundings: int = LEAST_SURROUNDINGS, least_share: float = GENERALISE_FROM) -> DataFrame:
    """``entity, word, share``: words that reveal at least ``least_share`` of an entity's information."""
    information = F.log(F.lit(float(max(documents.count(), 1))) / F.col("n_entity"))
    share = lambda texts: F.when(information > 0, 1 + F.log(F.least(F.lit(1.0), F.col("n_both") / F.col(texts))) / information)
    surroundings = mentions.select("entity", "words").distinct()
    near = surroundings.select("entity", F.explode("words").alias("word")).groupBy("entity", "word").agg(F.count(F.lit(1)).alias("n_both"))
    spread = surroundings.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    # A word occurs in at least the texts where it stands near any entity. That rules out common words before all texts are searched.
    seen = mentions.select("key_a", "key_b", F.explode("words").alias("word")).distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_seen"))
    pairs = near.filter(F.col("n_both") >= least_surroundings).join(spread, "entity").join(seen, "word").filter(share("n_seen") >= least_share)
    pairs = _written(pairs, "word-pairs")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    texts = documents.select(F.explode_outer(words).alias("word")).join(pairs.select("word").distinct(), "word")
    pairs = pairs.join(texts.groupBy("word").agg(F.count(F.lit(1)).alias("n_word")), "word")
    return pairs.select("entity", "word", share("n_word").alias("share")).filter(F.col("share") >= least_share)


def find_personal_data(documents: DataFrame, least_surroundings: int = LEAST_SURROUNDINGS, least_share: float = GENERALISE_FROM) -> DataFrame:
    """Add ``private``: an array of ``start, kind_no, end, value, share``, by start and then kind.

    ``kind_no`` counts in ``KINDS``. A ``term`` is a word that reveals a known entity of the same
    text, wherever it stands in it, and ``share`` says how much; known formats have a share of 1. A column
    ``private`` is replaced. NULL and empty texts have no spans.
    """
    documents = documents.drop("private")
    text = F.coalesce("text", F.lit(""))
    mentions = _written(entity_mentions(documents), "entity-mentions")
    revealing = _written(revealing_words(documents, mentions, least_surroundings, least_share), "revealing-words")
    keys = ["key_a", "key_b"]
    beside = mentions.select(*keys, "entity", F.explode("words").alias("word")).join(revealing, ["entity", "word"])
    beside = _written(beside.groupBy(*keys, "word").agg(F.max("share").alias("share")), "words-by-text")
    told = documents.select(*_text_key(text), text.alias("text")).join(beside.select(*keys).distinct(), keys, "left_semi")
    words = told.select(*keys, F.explode_outer(pattern_spans(F.col("text"), WORD)).alias("s")).withColumn("word", F.lower("s.value"))
    term = F.struct("s.start", F.lit(4).alias("kind_no"), "s.end", "s.value", "share")
    terms = _written(words.join(beside, [*keys, "word"]).groupBy(*keys).agg(F.collect_set(term).alias("_terms")), "terms-by-text")

    span = lambda k: lambda s: F.struct(s["start"], F.lit(KINDS.index(k)).alias("kind_no"), s["end"], s["value"], F.lit(1.0).alias("share"))
    known = F.concat(*[F.transform(known_formats(text, k), span(k)) for k in KINDS[:4]])
    a, b = _text_key(text)
    marked = documents.join(terms.select(F.col("key_a").alias("_a"), F.col("key_b").alias("_b"), "_terms"), (a == F.col("_a")) & (b == F.col("_b")), "left")
    clear = lambda spans: F.filter("_terms", lambda t: ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    every = lambda spans: F.when(F.col("_terms").isNull(), spans).otherwise(F.concat(spans, clear(spans)))
    return marked.select(*documents.columns, F.array_sort(let(known, every)).alias("private"))


def sanitise(documents: DataFrame, remove_from: float = REMOVE_FROM) -> DataFrame:
    """Replace the text of documents from :func:`find_personal_data` by one without personal data.

    Known formats become their kind in brackets. Words that reveal a share of ``remove_from`` or more
    become ``[removed]``, other revealing words their first letter. Overlapping spans are hidden as a whole.
    """
    label = lambda s: F.when(s["kind_no"] < 4, F.concat(F.lit("["), _kind(s), F.lit("]"))).when(
        s["share"] >= remove_from, F.lit("[removed]")
    ).otherwise(F.concat(F.left(s["value"], F.lit(1)), F.lit(".")))

    def hidden(p: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            shown = F.coalesce(F.get(p["ends"], i - 1), F.lit(0))
            between = F.slice(p["letters"], shown + 1, F.greatest(s["start"] - shown, F.lit(0)))
            return F.concat(F.array_join(between, ""), F.when(s["start"] >= shown, label(s)).otherwise(""))

        rest = F.slice(p["letters"], F.element_at(p["ends"], -1) + 1, F.size(p["letters"]))
        return F.concat(F.array_join(F.transform("private", piece), ""), F.array_join(rest, ""))

    parts = F.struct(F.split("text", "").alias("letters"), running(F.col("private")["end"], F.greatest).alias("ends"))
    return documents.withColumn("text", F.when(F.size("private") > 0, let(parts, hidden)).otherwise(F.col("text")))


def _kind(span: Column) -> Column:
    return F.get(F.array(*map(F.lit, KINDS)), span["kind_no"])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", _kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: personal data of each known format, a digest of their places, and the places of all that was found."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("private", lambda s: s["kind_no"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    known = F.filter("private", lambda s: s["kind_no"] < 4)
    return found.select("doc_id", *[count(k) for k in KINDS[:4]], F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("private")).alias("spans"))
