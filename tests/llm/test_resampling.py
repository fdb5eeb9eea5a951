"""Importance resampling against a plain loop over features and a full sort."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus import documents, texts
from orderscrub.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def plain_resample(rows, target, percent, buckets):
    found = [(i, *features(t, buckets)) for i, t in rows]
    corpus, wanted = np.zeros((2, buckets), int)
    for _, _, own in found:
        np.add.at(corpus, own, 1)
    for text in target:
        np.add.at(wanted, features(text, buckets)[1], 1)
    gain = [math.floor(1000 * math.log((t + 1) * (corpus.sum() + buckets) / ((s + 1) * (wanted.sum() + buckets)))) for s, t in zip(corpus.tolist(), wanted.tolist())]
    out = []
    for i, words, own in found:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        out.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    able = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = [(*r[:4], rank) for rank, r in enumerate(able[:percent * len(able) // 100], 1)]
    return drawn, out


@pytest.mark.parametrize("percent", [0, 5, 60, 100])
def test_equals_a_plain_draw(spark, percent):
    rows = [*enumerate(texts()), (None, texts()[-1]), (None, texts()[-1]), (11, texts()[11])]
    target = ["seven stones under the harbour", None, "Quiet light of the garden", ""]
    items = spark.createDataFrame([(t, 1) for t in target], "text string, weight int")
    got = resampling.resample(documents(spark, rows).withColumnRenamed("lang", "rank"), items, percent, buckets=500).collect()
    drawn, every = plain_resample(rows, target, percent, 500)
    assert sorted((tuple(r) for r in got if r["rank"]), key=lambda r: r[4]) == drawn
    assert sorted(map(str, (tuple(r)[:4] for r in got))) == sorted(str(r[:4]) for r in every)


def test_features_of_long_texts(monkeypatch):
    rng = random.Random(3)
    long = " ".join("".join(rng.choice("abcé") for _ in range(rng.choice([1, 3, 40, 200]))) for _ in range(3000))
    column = pa.array(["a b", None, long, "", "c d e f"])
    whole = [features(t, 997) for t in column.to_pylist()]
    runs = resampling.word_runs
    monkeypatch.setattr(resampling, "word_runs", lambda *a, **b: runs(*a, size=1000, **b))
    sizes, found = np.zeros(len(column), int), [[] for _ in column]
    for a, words, text, bucket in resampling.feature_buckets(column, 997):
        sizes[a:a + len(words)] += words
        for t, b in zip(text.tolist(), bucket.tolist()):
            found[a + t].append(b)
    assert [(n, sorted(own)) for n, own in zip(sizes.tolist(), found)] == [(n, sorted(own)) for n, own in whole]


@pytest.mark.parametrize("k", [1, 2, 499, 777, 1000])
def test_smallest_key_with_many_ties(spark, k):
    keys = spark.range(1000).select((F.col("id") % 3).alias("a"), (F.col("id") % 7).alias("b"), F.col("id").alias("c")).repartition(5)
    want = sorted((i % 3, i % 7, i) for i in range(1000))[k - 1]
    assert tuple(resampling.smallest_key(keys, k)) == want


def test_empty_tables(spark):
    none = documents(spark, [])
    assert resampling.resample(none, none).count() == 0
    assert resampling.resample(documents(spark), none).count() == len(texts())
