"""Token files against the tokenizer library, and the code against an optimal one."""

import heapq
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus import documents, texts
from orderscrub.llm import token_files
from orderscrub.llm.vocabulary import tokenizer_definition, word_tokens


def huffman_size(counts):
    """Bits of the whole text under an unlimited Huffman code."""
    heap, total = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


@pytest.mark.parametrize("seed", range(5))
def test_code_lengths_are_optimal_and_limited(seed):
    counts = np.random.default_rng(seed).zipf(1.3, 300).clip(1, 10**12)
    free = token_files.code_lengths(counts, 62)
    assert (free * counts).sum() == huffman_size(counts.tolist())
    short = token_files.code_lengths(counts, 9)
    assert short.max() <= 9 and (2.0 ** -short).sum() == 1 and (short * counts).sum() >= (free * counts).sum()
    assert token_files.code_lengths(np.ones(512, int), 9).tolist() == [9] * 512
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(513, int), 9)


@pytest.mark.parametrize("n", [1, 127, 128, 129, 70_000, 1_200_000])
def test_codes_round_trip(n):
    ids = np.random.default_rng(n).geometric(0.001, n) * 3
    symbols, counts = np.unique(ids, return_counts=True)
    code = token_files.Code(symbols, token_files.code_lengths(counts))
    bits, runs = code.encode(ids)
    again, more = code.encode(ids[:100])
    assert (code.decode(bits + again, runs + more, np.array([n, min(n, 100)])) == np.concatenate([ids, ids[:100]])).all()


def read(spark, rows, path, **options):
    token_files.write_token_files(documents(spark, rows), path, tokenizer_definition("byte_bpe_50k.json"), end_id=0, **options)
    return token_files.read_token_files(spark, path).collect()


@pytest.mark.parametrize("options", [{}, {"vocabulary": 50_257}])
def test_files_hold_every_document_in_order(spark, tmp_path, options):
    rows = [*enumerate(texts()), (5000, "it's <|endoftext|> x"), (None, "no id"), (3, "word"), (-7, "before all")]
    got = sorted(read(spark, rows, str(tmp_path), **options), key=lambda r: r.start)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(((i is None, i or 0, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows))
    assert [(r.doc_id is None, r.doc_id or 0) for r in got] == [w[:2] for w in want]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert sorted(zip([w[:2] for w in want], ids)) == [(w[:2], w[2]) for w in want]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]] and [len(i) for i in ids] == [r.n_tokens for r in got]


def test_long_texts_are_cut_without_a_trace():
    tokens = word_tokens(tokenizer_definition("byte_bpe_50k.json"))
    for text in [texts()[6], "x" * 9000 + " y", "été   　 été\n\n  " * 500]:
        data = np.frombuffer(text.encode(), np.uint8)
        cuts = token_files._cuts(data, 0, len(data), 1000)
        parts = [token_files._ids(data[i:j], np.array([0, j - i]), tokens)[0] for i, j in zip(cuts, cuts[1:])]
        assert np.concatenate(parts).tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(parts) > 1


def test_empty_table(spark, tmp_path):
    assert read(spark, [], str(tmp_path)) == []
