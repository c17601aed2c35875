"""The search for personal data against Python's own patterns. All names, addresses and numbers are made up for these tests."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from blotter.llm.personal_data import KINDS, find_personal_data, passes_luhn, sanitise
from blotter.llm.spans import pattern_spans, running

SCHEMA = "doc_id long, text string, private string, key_a string, word string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m.group())]
    return sorted(found)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "p", "a", "w") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    pieces = ["a.b@c.de", "x_y@mail.example.com_z@q.org", "@", ".", "-", " ", "+", "é", "🙂", "\n", "(", ")", "10.0.0.1", "256.1.1.1", "001.2.3.004",
              "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "79927398713", "+1 (415) 555-0123", "+49.30.1234567", "12", "0", "7", "name", "%"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    return [None, "", "plain words", "a" * 8_000, "1" * 8_000, "+" + "(" * 50_000, *texts]


def test_known_formats_match_plain_patterns(spark, texts):
    got = find_personal_data(documents(spark, texts))
    assert got.columns == ["doc_id", "text", "key_a", "word", "private"]
    for row in got.collect():
        assert [(s.start, s.kind_no, s.end) for s in row.private if s.kind_no < 4] == plain_spans(texts[row.doc_id]), texts[row.doc_id]


def test_words_that_reveal_an_entity(spark):
    filler = "lorem ipsum dolor sit amet consectetur adipiscing elit sed eiusmod tempor incididunt labore magna aliqua".split()
    rng = random.Random(2)
    some = lambda n: " ".join(rng.choice(filler) for _ in range(n))
    texts = [f"{some(30)} Zephyrina {some(3)} zq@mail.example.com {some(30)}" for _ in range(6)]
    texts += [f"{some(30)} Quillon {some(2)} qu@mail.example.com {some(20)} 🙂 Quillon" for _ in range(6)] + [f"{some(10)} Quillon {some(20)}" for _ in range(5)]
    # Copies of one text are no evidence: "Hapaxia" stands beside its address in one surrounding only.
    texts += [f"Hapaxia {' '.join(filler)} hx@mail.example.com {' '.join(filler)}"] * 40 + [some(60) for _ in range(600)] + [texts[0]]
    found = find_personal_data(documents(spark, texts))
    rows = {r.doc_id: r for r in found.collect()}
    terms = {i: {s.value for s in r.private if KINDS[s.kind_no] == "term"} for i, r in rows.items()}
    assert all(terms[i] == {"Zephyrina"} for i in [*range(6), len(texts) - 1])
    assert all(terms[i] == {"Quillon"} and len(rows[i].private) == 3 for i in range(6, 12))
    assert not any(terms[i] for i in range(12, len(texts) - 1))
    for r in rows.values():
        assert all(r.text[s.start : s.end] == s.value for s in r.private)
    clean = {r.doc_id: r.text for r in sanitise(found).collect()}
    assert clean[0] == texts[0].replace("Zephyrina", "[removed]").replace("zq@mail.example.com", "[email]")
    assert clean[6] == texts[6].replace("Quillon", "Q.").replace("qu@mail.example.com", "[email]")
    assert clean[20] == texts[20].replace("hx@mail.example.com", "[email]") and clean[100] == texts[100]


def test_overlapping_spans_are_hidden_whole(spark):
    text = "call +1 4111 1111 1111 1 or 10.0.0.1@host.example.org now"
    row = sanitise(find_personal_data(documents(spark, [text]))).first()
    assert not re.search("[0-9]", row.text) and row.text.startswith("call [") and row.text.endswith("] now")


def test_luhn(spark):
    numbers = ["4111111111111111", "4111111111111112", "79927398713", "79927398710", "0"]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", passes_luhn(F.col("n")).alias("right")).collect()
    assert {r.n: r.right for r in rows} == {n: luhn(n) for n in numbers}


def test_running_totals(spark):
    sizes = [0, 1, 255, 256, 257, 1000]
    table = spark.createDataFrame([([(7 * i) % 5 for i in range(n)],) for n in sizes], "x array<int>")
    for row in table.select("x", running(F.col("x"), lambda a, b: a + b).alias("s"), running(F.col("x"), F.greatest).alias("m")).collect():
        assert row.s == [sum(row.x[: i + 1]) for i in range(len(row.x))]
        assert row.m == [max(row.x[: i + 1]) for i in range(len(row.x))]


def test_very_many_matches_take_time_in_proportion(spark):
    def seconds(n):
        table = spark.createDataFrame([("ab 12 " * n,)], "text string")
        start = time.perf_counter()
        assert table.select(F.size(pattern_spans(F.col("text"), "[0-9]+"))).first()[0] == n
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(80_000) < 12 * max(seconds(20_000), 0.2)


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
