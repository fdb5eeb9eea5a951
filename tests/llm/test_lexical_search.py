"""Ranked search against a plain loop over all documents and items."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from corpus import documents, texts
from orderscrub.llm import arrays, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(rows, items, k):
    found = [(i, Counter(terms(t)), len(terms(t))) for i, t in rows]
    found = [row for row in found if row[2]]
    n, total = len(found), sum(row[2] for row in found)
    held = Counter(term for _, own, _ in found for term in own)
    out = []
    for item, text in items:
        scores = []
        for doc, own, length in found:
            m = 100 - 75 + (75 * length * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in terms(text) if t in own)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores, key=lambda r: r[:3])[:k], 1)]
    return out


def items_table(spark, items):
    return spark.createDataFrame([(i, t, 1) for i, t in items], "item_id string, text string, score int")


@pytest.mark.parametrize("k", [1, 10])
def test_equals_a_plain_search(spark, k):
    rows = [*enumerate(texts()), (None, "seven stones"), (None, "under the harbour"), (3, "word")]
    items = [("a", "the SEVEN stones of harbour"), ("b", None), ("c", "nothing-known ~ zzz"), ("d", "Öl été 12 12 12 river"), ("e", "word " * 500 + "quiet"), ("f", texts(2)[6])]
    got = lexical_search.search(documents(spark, rows), items_table(spark, items), k).collect()
    assert sorted(map(tuple, got)) == sorted(plain_search(rows, items, k))


def test_several_blocks_of_queries_and_repeated_items(spark):
    items = [("a", "seven stones"), ("a", "seven stones"), ("b", "river light"), ("c", "quiet garden")]
    blocks = list(lexical_search.query_blocks(items_table(spark, items), most_bytes=20))
    assert [i for block in blocks for i in block.ids] == ["a", "a", "b", "c"] and len(blocks) > 2
    docs = documents(spark)
    got = lexical_search.search(docs, items_table(spark, items), 3).where("item_id = 'a'").collect()
    assert len(got) == 6 and len(set(got)) == 3


def test_weights_beyond_one_digit_stay_exact():
    queries = lexical_search.Queries(["a", "b"], ["x " * 5000 + "y", "y z"])
    weights = np.array([20_000, 7, 11])
    tiles = queries.tiles(weights)
    assert len(tiles[0][1]) == 2  # 5,000 * 20,000 needs a second digit
    scores = lexical_search._scores(np.array([0, 0, 1]), np.array([0, 1, 2]), np.array([999_999, 3, 5]), 2, tiles, 2)
    assert scores.tolist() == [[5000 * 20_000 * 999_999 + 21, 0], [21, 55]]


def test_empty_tables(spark):
    some, none = items_table(spark, [("a", "seven")]), items_table(spark, [])
    assert lexical_search.search(documents(spark, []), some).count() == 0
    assert lexical_search.search(documents(spark), none).count() == 0


def test_long_texts_come_in_runs():
    rng = np.random.default_rng(5)
    raw = [b"", b"ab cd", bytes(rng.choice(list(b"ab   "), 3000)), b"x" * 900 + b" y", b"z"]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    found = {i: [] for i in range(len(raw))}
    for a, b, part, starts, ends, first, known in arrays.word_runs(data, offsets, arrays.SPACES, 100, overlap=2):
        for i in range(a, b):
            own = [part[s:e].tobytes() for s, e in zip(starts[first[i - a]:first[i - a + 1]], ends[first[i - a]:first[i - a + 1]])]
            assert own[:known] == found[i][len(found[i]) - known:]
            found[i] += own[known:]
    assert found == {i: text.split() for i, text in enumerate(raw)}
