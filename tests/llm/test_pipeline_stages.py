"""What the pipeline's stages keep, on small rows made up for these tests."""

import random
from collections import Counter

import corpus_pipeline
from blotter.llm import mixing, vector_copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(words))


def test_near_copies_go_row_by_row(spark):
    near = _text(1) + " end"
    rows = [(1, _text(1)), (2, near), (2, _text(2)), (3, _text(3)), (3, _text(3)), (4, None), (None, _text(5))]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], SCHEMA)
    kept = Counter((r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect())
    assert kept[(1, _text(1))] + kept[(2, near)] == 1
    assert all(kept[x] == 1 for x in [(2, _text(2)), (3, _text(3)), (4, None), (None, _text(5))])
    assert sum(kept.values()) == 5


def test_mix_takes_rows_that_share_an_id_by_themselves(spark):
    docs = spark.createDataFrame([(7, _text(i, 10), "en", "ab"[i % 2], 0) for i in range(400)], SCHEMA)
    words = Counter()
    for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect():
        words[r.source] += len(r.text.split())
    assert abs(words["a"] - 4000 / 3) <= 10 and abs(words["b"] - 8000 / 3) <= 10


def test_repeated_rows_are_mixed_one_by_one(spark):
    rows = [(i if i < 500 else 0, "w " * 10, "en", "a", 0) for i in range(1000)] + [(2000 + i, "w " * 10, "en", "b", 0) for i in range(1000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), mixing.word_count("text")).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.size * r.copies
    assert len(mixed) == 2000 and abs(taken["a"] - 20000 / 3) <= 10 and abs(taken["b"] - 40000 / 3) <= 10


def test_vectors_are_compared_within_each_length(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [2.0, 0.0]), (6, [1.0]), (7, []), (8, None)]
    got = vector_copies.link_similar_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()
    assert {r.id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7), 8: (0, 8)}
