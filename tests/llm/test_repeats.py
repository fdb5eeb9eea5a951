"""Removed passages against a plain search through all earlier text."""

import hashlib
import random
import re

import pytest

from corpus import documents, prose, texts
from orderscrub.llm import blocks, repeated_bytes, repeated_passages


@pytest.fixture(params=[8 << 20, 3000])
def block_bytes(request, monkeypatch):
    dealt = blocks.dealt
    monkeypatch.setattr(blocks, "dealt", lambda docs, *_: dealt(docs, request.param))


def plain_passages(rows, n=20):
    seen, out = set(), {}
    for i, text in sorted(rows):
        own = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        gone = set()
        for a in range(len(own) - n + 1):
            window = tuple(own[a:a + n])
            if window in seen:
                gone |= set(range(a, a + n))
            seen.add(window)
        left = b" ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(left).hexdigest())
    return out


def test_repeated_passages_equal_a_plain_search(spark, block_bytes):
    rows = [(7 * i % 1009, t) for i, t in enumerate([*texts(), "a " * 25, "a b " * 15, "a b c " * 7])]
    got = repeated_passages.remove_repeats(documents(spark, rows), with_text=True).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == plain_passages(rows)
    assert len(got) == len(rows) and sum(r.n_removed > 0 for r in got) > 20
    assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256 for r in got)


def plain_bytes(rows, n=100):
    seen, out = set(), {}
    for i, text in sorted(rows):
        own = (text or "").encode()
        gone = bytearray(len(own))
        for a in range(len(own) - n + 1):
            window = own[a:a + n]
            if window in seen:
                gone[a:a + n] = b"x" * n
            seen.add(window)
        left = bytes(c for c, g in zip(own, gone) if not g)
        out[i] = (len(own), sum(map(bool, gone)), len(re.findall(b"x+", gone)), hashlib.sha256(left).hexdigest())
    return out


def test_repeated_bytes_equal_a_plain_search(spark, block_bytes):
    rows = [(7 * i % 1009, t) for i, t in enumerate([*texts(), "ab" * 400, "ab" * 300 + "c" * 120, "é" * 101, "y" * 99, "y" * 100, "y" * 101])]
    got = repeated_bytes.remove_repeated_bytes(documents(spark, rows), with_text=True).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain_bytes(rows)
    assert len(got) == len(rows) and all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_no_task_compares_a_whole_crowd(spark, monkeypatch):
    index = repeated_bytes.RunLengthIndex

    def bounded(text, *rest):
        assert len(text) < 12_000
        return index(text, *rest)

    monkeypatch.setattr(repeated_bytes, "_CROWD", 50, raising=False)
    monkeypatch.setattr(repeated_bytes, "_INDEX_BYTES", 1000)
    rng = random.Random(2)
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, 30)} {passage} {prose(rng, 30)}") for i in range(300)] + [(300, "y" * 300), (301, "y" * 170)]
    monkeypatch.setattr(repeated_bytes, "RunLengthIndex", bounded)
    got = repeated_bytes.remove_repeated_bytes(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain_bytes(rows)


def test_rows_without_an_id_and_with_equal_ids(spark, block_bytes):
    rng = random.Random(3)
    one, two, other = prose(rng, 80), prose(rng, 80), prose(rng, 80)
    rows = [(1, one), (None, f"{one} {two}"), (None, other), (None, None), (5, "a " + two), (5, "b " + other), (None, other)]
    for remove, found in ((repeated_passages.remove_repeats, "n_removed"), (repeated_bytes.remove_repeated_bytes, "n_removed")):
        got = remove(documents(spark, rows), with_text=True).collect()
        assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
        assert all(r[found] == 0 for r in got if r.doc_id is not None)
        assert sum(r[found] > 0 for r in got if r.doc_id is None) == 3


def test_no_documents(spark):
    assert repeated_bytes.remove_repeated_bytes(documents(spark, [])).count() == 0
    assert repeated_passages.remove_repeats(documents(spark, [])).count() == 0
