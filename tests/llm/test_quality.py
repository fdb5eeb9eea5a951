"""Counts against a plain version; cutoffs keep their guarantee on labelled documents."""

import collections
import math
import random
import re

from pyspark.sql import functions as F

from corpus import documents, prose, texts
from orderscrub.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    grams = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if grams[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_a_plain_version(spark):
    line = prose(random.Random(1), 9).replace("\n", " ")
    rows = list(enumerate(texts() + [f"{line}\n{line} \n{line}\n\n", "a b " * 30, "# * x|y & <é> $%" * 3, "one two three four five six seven eight " * 2]))
    got = quality.measured(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {i: plain_counts(t) for i, t in rows}


def test_binomial_bound(spark):
    tail = lambda k, n, p: sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
    got = spark.createDataFrame([(n,) for n in (0, 10, 100, 500, 3000)], "n long").select("n", quality.most_rejected(F.col("n"), 0.02, 0.01).alias("k")).collect()
    for n, k in got:
        assert k == max([-1, *(j for j in range(math.ceil(n * 0.02) + 1) if n and tail(j, n, 0.02) <= 0.01)])


def test_bad_documents_go_and_good_ones_stay(spark):
    rng = random.Random(5)
    good = [prose(rng, 60) for _ in range(6000)]
    bad = [" ".join(w + "###" for w in prose(rng, 60).split()) for _ in range(600)]
    docs = documents(spark, list(enumerate(good + bad)))
    labels = spark.createDataFrame([(i, int(i < 6000) if i % 50 else None) for i in range(6600)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge(docs.withColumn("kept", F.lit(1)), labels).where("kept").collect()}
    assert not kept & set(range(6000, 6600))
    assert len(kept) >= 0.98 * 6000
    few = quality.judge(docs, labels.where("doc_id < 20"))
    assert few.where("kept = base_failed").count() == 0


def test_a_few_hundred_labels_are_enough(spark):
    rng = random.Random(8)
    rows = [prose(rng, 60) for _ in range(400)] + [" ".join(w + "###" for w in prose(rng, 60).split()) for _ in range(60)]
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(460)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge(documents(spark, list(enumerate(rows))), labels).where("kept").collect()}
    assert not kept & set(range(400, 460))
    assert len(kept) >= 0.98 * 400


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(documents(spark, []), labels).count() == 0
    assert quality.judge(documents(spark), labels).count() == len(texts())
