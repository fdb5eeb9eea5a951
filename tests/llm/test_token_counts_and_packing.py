"""Token counts and packed sequences against the tokenizer library itself."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus import documents, texts
from orderscrub.llm import packing, token_counts
from orderscrub.llm.vocabulary import tokenizer_definition

EXTRA = ["<|endoftext|> end<|endoftext|>x", "it's WE'RE 2024", "x" * 5000, "á ́b ÀÉ ﬁ"]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("chunk", [8 << 20, 50])
def test_counts_equal_the_library(spark, chunk):
    rows = list(enumerate(texts() + EXTRA))
    got = token_counts.count_tokens(documents(spark, rows), tokenizer_definition("word_bpe_49k.json"), limit=100, chunk=chunk).collect()
    tokenizer = library("word_bpe_49k.json")
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows}
    assert {r.doc_id: r.n_tokens for r in got} == want
    assert {r.doc_id: r.n_bytes for r in got} == {i: len((t or "").encode()) for i, t in rows}
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)


@pytest.mark.parametrize("limits", [{}, {"most_documents": 3, "most_cost": 3000}])
def test_packing_is_an_exact_round_trip(spark, limits):
    rows = [*enumerate(texts() + EXTRA), (3, "word")]  # one row twice
    size = 64
    got = packing.pack_documents(documents(spark, rows).withColumnRenamed("lang", "offset"), tokenizer_definition("byte_bpe_50k.json"), 2, size, **limits).collect()
    tokenizer = library("byte_bpe_50k.json")
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in rows}
    assert sum(r.length for r in got) == sum(len(ids[i]) for i, _ in rows)
    sequences = {}
    for r in got:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert len(ids[r.doc_id]) > size or (r.piece, r.length) == (0, len(ids[r.doc_id]))
        assert r.piece == 0 or r.length == size
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        assert sum(n for _, n in own) <= size
        if limits and len(own) > 1:
            assert len(own) <= 3 and sum(n * n for _, n in own) <= 3000
    if not limits:
        assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / size + 2


def test_empty_tables(spark):
    none = documents(spark, [])
    assert token_counts.count_tokens(none, tokenizer_definition("word_bpe_49k.json")).count() == 0
    assert packing.pack_documents(none, tokenizer_definition("byte_bpe_50k.json"), 2).count() == 0
