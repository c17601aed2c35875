"""The text operators against plain versions of the same result, on small rows made up for these tests."""

import hashlib
import os
import pickle
import random
import subprocess
import sys
import tracemalloc
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import groups, language_id, mixing, ngram_join, packing, quality, repeated_spans, secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string, copies string"


def documents(spark, texts, lang="en", source="a"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, "s", "k", "c") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))
    base = [" ".join(word() for _ in range(160)) for _ in range(12)]
    out = [None, "", "  \n ", "one", "a" * 3000, "xy " * 400, base[0] + "\n" + base[0]]
    for text in base * 4:
        words = text.split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(160)] = word()
        out.append(" ".join(words[:80]) + "\n" + " ".join(words[80:]))
    return [*out, base[1], base[1]]


def test_near_copies_match_brute_force(spark, texts):
    got = {r.doc_id: r for r in ngram_join.ngram_jaccard_join(documents(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = {i: [j for j, b in enumerate(sets) if i != j and a and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(sets)}
    for i in links:
        reach, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - reach
            reach |= new
            todo += new
        assert (got[i].n_links, got[i].class_id, got[i].kept) == (len(links[i]), min(reach), min(reach) == i)


@pytest.mark.parametrize("segments_per_shard", [2000, 5])
def test_repeated_strings_match_brute_force(spark, texts, monkeypatch, segments_per_shard):
    monkeypatch.setattr(repeated_spans, "SHARD_SEGMENTS", segments_per_shard)
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(documents(spark, texts), 100).collect()}
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 100] for t in raw for i in range(len(t) - 99))
    for i, text in enumerate(raw):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 99):
            if seen[text[k : k + 100]] > 1:
                gone[k : k + 100] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if text else 0
        assert (got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(text) - len(kept), runs, kept)


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "c", None])) for i in range(900)]
    df = spark.createDataFrame([*rows, (900, None, "a")], "doc_id long, text string, source string")
    got = mixing.mix_sources(df, mixing.word_count("text")).toPandas()
    assert (got.copies.between(0, 3)).all() and len(got) == 901
    total = got["size"].sum()
    sources = got.assign(taken=got["size"] * got.copies).groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sources.target.sum() - total) < 1e-6
    weights = dict(zip(["a", "b", "c"], (1, 2, 3)))
    for source, row in sources.iterrows():
        assert abs(row.target - total * weights.get(source, 1) / 7) < 1e-6
        assert abs(row.taken - row.target) <= 60
    again = mixing.mix_sources(df.repartition(5), mixing.word_count("text")).toPandas()
    assert got.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()


@pytest.mark.parametrize(("short", "words"), [(90, (2000, 770)), (90, (20_000, 300)), (2000, (6900, 20_000))])
def test_mix_makes_up_for_one_very_long_document(spark, monkeypatch, short, words):
    """With several levels of groups, whether the long document is better left out or taken."""
    monkeypatch.setattr(mixing, "GROUP_ROWS", 100)
    monkeypatch.setattr(mixing, "FAN_IN", 2)
    rows = [(i, 5, "a") for i in range(1000)] + [(1000, words[0], "a")] + [(2000 + i, 7, "b") for i in range(short)] + [(9000, words[1], "b")]
    df = spark.createDataFrame(rows, "doc_id long, size long, source string")
    got = mixing.mix_sources(df, F.col("size")).toPandas()
    assert len(got) == len(rows) and got.copies.between(0, 3).all()
    for _, of_source in got.groupby("source"):
        assert abs((of_source["size"] * of_source.copies).sum() - of_source.target.iloc[0]) <= 7


def test_mix_caps_small_sources(spark):
    sizes = spark.createDataFrame([(0, 1000, 1), (1, 10, 2), (2, 0, 3)], "source_no long, source_size long, weight long")
    assert {r.source_no: r.target for r in mixing.source_targets(sizes).collect()} == {0: 980.0, 1: 30.0, 2: 0.0}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["word " * 500, None, "", "a  b\n \n c<|endoftext|>d", *("long text é " * k for k in range(1, 40))]
    got = packing.pack_documents(documents(spark, texts), folder, 128).toPandas()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = got[got.doc_id == i].sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length.iloc[1:] == 128).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 128
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 128) + 1


def test_bin_completion_beats_best_fit():
    rng = random.Random(2)
    fewer = 0
    for _ in range(60):
        sizes = [rng.randint(20, 60) for _ in range(rng.randint(1, 50))]
        bins = packing.complete_bins(sizes, 100, 1000)
        assert sorted(x for b in bins for x in b) == sorted(sizes) and max(map(sum, bins)) <= 100
        fewer += len(packing.best_fit(sizes, 100)) - len(bins)
    assert fewer > 0


def test_secrets(spark):
    # All credentials are made up for this test.
    key, random_token = "AKIA" + "Q7" * 8, "q9Zx7LmP2vKd8RtW4sNb"
    texts = [f'é Password: "hunter2hunter2" {key}', "token = short", "0123456789abcdef" * 2, random_token, "internationalisation_of_words", None, ""]
    samples = [(x, False) for x in ("international_words", "organisation", "of_the_nation", "isation_words")] * 40
    rng = random.Random(3)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    samples += [("".join(rng.choice(alphabet) for _ in range(40)), True) for _ in range(300)]
    ratios = secret_scan.fit_markov(spark.createDataFrame(samples, "token string, is_random boolean"))
    found = {r.doc_id: [(secret_scan.KINDS[s.kind_no], s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(documents(spark, texts), ratios).collect()}
    assert found[0] == [("assign", 2, 27), ("access", 29, 49)]
    assert found[1] == found[4] == found[5] == found[6] == []
    assert found[2] == [("hex", 0, 32)] and found[3] == [("random", 0, 20)]


def test_secret_spans_match_regex(spark, sample_root):
    assign = re.compile(secret_scan.PATTERNS["assign"][0], re.A)
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sample_root}/documents.parquet").collect()}
    for row in secret_scan.secret_spans_job(spark, sample_root).collect():
        t = text[row.doc_id]
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 8]
        for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 16), (2, "[0-9a-f]+", 32)):
            spans += [(m.start(), kind, m.end()) for m in re.finditer(pattern, t) if len(m[0]) >= least]
        listed = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_quality_on_held_out_rows(spark, sample_root):
    root = os.path.join(os.path.dirname(sample_root), "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    held = quality.text_quality_job(spark, root).filter("held_out").join(labels, "doc_id")
    right = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


MEMORY_AFTER_TRAINING = """
import re
import numpy as np, pyarrow as pa
from blotter.llm import quality

def used():
    return sum(map(int, re.findall(r"\\nPrivate_Dirty:\\s+(\\d+)", open("/proc/self/smaps_rollup").read()))) / 1024

letters = np.random.default_rng(1).integers(97, 123, (6000, 3000), np.uint8)
letters[:, ::6] = 32
texts = pa.array([row.tobytes().decode() for row in letters])
quality.train(texts.slice(0, 10), np.arange(10) % 2, epochs=1)
before = used()
quality.train(texts, np.arange(6000) % 2, epochs=1)
print(used() - before)
"""


def test_training_gives_its_memory_back():
    folder = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(quality.__file__))))
    done = subprocess.run([sys.executable, "-c", MEMORY_AFTER_TRAINING], cwd=folder, capture_output=True, text=True, check=True)
    assert float(done.stdout) < 60


def test_slot_filters_are_sent_as_bits(spark):
    values = [0, 5, 32_767, 32_768, groups.FILTER_BITS - 1]
    found = groups.slot_filter(spark.createDataFrame([(v,) for v in values], "slot long"), "slot")
    assert found[np.array([*values, 1, 32_766, 32_769])].tolist() == [True] * 5 + [False] * 3
    assert len(pickle.dumps(found)) < groups.FILTER_BITS / 7


def test_language_on_held_out_rows(spark, sample_root):
    root = os.path.join(os.path.dirname(sample_root), "sf0.01")
    known = spark.read.parquet(f"{root}/documents.parquet").filter("lang is not null and text rlike '[a-z]'").select("doc_id", "lang")
    held = language_id.text_language_job(spark, root).filter("held_out").join(known, "doc_id")
    assert held.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark):
    model = language_id.LanguageModel(["x"], [" a"], np.ones((1, 1)), 0.01)
    got = language_id.identify_language(documents(spark, [None, "", "12 !", "a"]), model).collect()
    assert [r.lang_pred for r in sorted(got)] == ["und", "und", "und", "x"]


def test_numbers_are_no_letters():
    assert language_id.words_of("½ ² ① 12 _") == [] and language_id.words_of(None) == []
    assert language_id.words_of("a½b ÉtÉ x1") == ["a", "b", "été", "x"]
