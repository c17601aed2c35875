"""Resampling towards a target against a plain version of the same draw, on small rows made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from blotter.llm import target_resampling
from blotter.llm.target_resampling import resample_like_target

SCHEMA = "doc_id long, text string, score string, segment string, k0 string"


def features(text, longest):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, share, longest, least, buckets):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    found = [(i, *features(t, longest)) for i, t in rows]
    s = Counter(bucket(f) for _, _, fs in found for f in fs)
    t = Counter(bucket(f) for x in target for f in features(x, longest)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    out = []
    for i, n, fs in found:
        weight = sum(gain(bucket(f)) for f in fs)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, n, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = [(*r, k) for k, r in enumerate(able[: len(able) * share // 100], 1)]
    return drawn + [(*r, None) for r in able[len(drawn) :]] + [(*r, None) for r in out if r[1] < least]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["Alpha", "beta", "été", "g4mma", "x" * 60, "naïve", "日本", "delta", "to", "be"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", ",", "-", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    out = list(enumerate([None, "", " ,. ", "one", "a" * 5000, *texts]))
    return out + [(None, texts[0])] + [out[-1]] * 150


@pytest.mark.parametrize("longest,share,samples", [(1, 10, 64), (3, 45, 2), (1, 100, 64), (1, 0, 64)])
def test_matches_plain_version(spark, rows, monkeypatch, longest, share, samples):
    monkeypatch.setattr(target_resampling, "SAMPLES", samples)
    target = ["été alpha beta", None, "to be or not to be"]
    docs = spark.createDataFrame([(i, t, "s", "g", "k") for i, t in rows], SCHEMA).repartition(5)
    got = resample_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), share, longest, 20, buckets=97)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain(rows, target, share, longest, 20, 97), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert resample_like_target(docs, docs).collect() == []
    one = spark.createDataFrame([(1, "word " * 30, "s", "g", "k")], SCHEMA)
    assert [(r.doc_id, r.n_features, r["rank"]) for r in resample_like_target(one, docs, 100).collect()] == [(1, 30, 1)]
