"""Rank all documents for each of a set of query texts, by dense matrix products that are exact to the last unit.

The score of a document is a sum over the query's terms: weight of the term
times its impact in the document, both whole numbers.  Only terms that occur in
queries matter, so a task turns its texts into tiles of (query term x document)
impacts and multiplies them with tiles of (query x query term) weights.  The
products run in float64, which BLAS does fastest; weights are cut into digits so
that no partial sum in a tile reaches 2**53, hence nothing is ever rounded.

Queries come in blocks of bounded size.  Each block is sent to all tasks, which
read the documents twice: for the number of documents with each term, and for
the scores.  A task keeps the best few documents of every query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.llm.arrays import NON_ALPHANUMERIC, flat_bytes, lower, word_runs
from orderscrub.llm.tables import read_table

#: Terms in a tile, bits of a weight's digit and greatest impact: their product stays below 2**53.
_TERMS, _DIGIT, _IMPACT = 512, 24, 1_000_000
assert _TERMS * _IMPACT << _DIGIT < 2**53

#: Documents in a tile.
_DOCUMENTS = 1024

#: Stands for a null doc_id, which comes last among equal scores.
_NO_ID = 2**63 - 1

#: Keys in the table of statistics beside the terms' own numbers.
_N, _L = -1, -2


def _terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words as an Arrow column; ``data`` has nothing but them and separators."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~NON_ALPHANUMERIC[data]])])


class Queries:
    """A block of query texts: their distinct terms in order of appearance, and how often each stands in each text."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        data, offsets = flat_bytes(pa.array(texts, pa.large_string()))
        data = lower(data)
        found, owners = [], []
        for a, b, part, starts, ends, first, _ in word_runs(data, offsets, NON_ALPHANUMERIC):
            found.append(_terms(part, starts, ends))
            owners.append(np.repeat(np.arange(a, b), np.diff(first)))
        encoded = pa.concat_arrays(found or [pa.array([], pa.large_binary())]).dictionary_encode()
        self.terms = encoded.dictionary
        pairs = np.concatenate(owners or [np.empty(0, np.int64)]) * max(len(self.terms), 1) + encoded.indices.to_numpy()
        pairs, self.times = np.unique(pairs, return_counts=True)
        self.query, self.term = np.divmod(pairs, max(len(self.terms), 1))

    def tiles(self, weights: np.ndarray) -> list[tuple[int, list[tuple[int, np.ndarray, np.ndarray]]]]:
        """For each tile of terms its first term and, for each digit of the weights, a factor, queries and a matrix.

        A matrix only has the queries in which its terms occur; rare terms stand
        in the tiles of the few queries that brought them.
        """
        out, value = [], self.times * weights[self.term]
        for begin in range(0, len(self.terms), _TERMS):
            inside, digits = (self.term >= begin) & (self.term < begin + _TERMS) & (value > 0), []
            while inside.any():
                shift = _DIGIT * len(digits)
                rows, row = np.unique(self.query[inside], return_inverse=True)
                matrix = np.zeros((len(rows), _TERMS))
                matrix[row, self.term[inside] - begin] = (value[inside] >> shift) & ((1 << _DIGIT) - 1)
                digits.append((1 << shift, rows, matrix))
                inside &= value >> (shift + _DIGIT) > 0
            out.append((begin, digits))
        return out


def occurrences(column: pa.Array, terms: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For a few texts at a time: number of the first, words of each, and (text, term, times) for the known terms in them."""
    data, offsets = flat_bytes(column)
    data, held = lower(data), None
    for a, b, part, starts, ends, first, _ in word_runs(data, offsets, NON_ALPHANUMERIC):
        at = pc.index_in(_terms(part, starts, ends), value_set=terms).fill_null(-1).to_numpy()
        text = np.repeat(np.arange(b - a), np.diff(first))
        pairs, times = np.unique((text * len(terms) + at)[at >= 0], return_counts=True)
        sizes = np.diff(first)
        if held and held[0] == a:  # one more run of a long text
            pairs, where = np.unique(np.concatenate([held[2], pairs]), return_inverse=True)
            times, sizes = np.bincount(where, np.concatenate([held[3], times])).astype(np.int64), held[1] + sizes
        elif held:
            yield held[0], held[1], *np.divmod(held[2], max(len(terms), 1)), held[3]
        held = a, sizes, pairs, times
    if held:
        yield held[0], held[1], *np.divmod(held[2], max(len(terms), 1)), held[3]


def statistics(docs: DataFrame, terms: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a term, words in all of them, and the number of documents with each of the given terms."""

    def count(batches):
        documents, total, held = 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, sizes, _, term, _ in occurrences(batch.column("text"), terms):
                documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
                held += np.bincount(term, minlength=len(terms))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([_N, _L, *some.tolist()], pa.int64()), pa.array([documents, total, *held[some].tolist()], pa.int64())], ["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    known = dict(zip(found["term"], found["n"]))
    return int(known.pop(_N, 0)), int(known.pop(_L, 0)), np.array([known.get(i, 0) for i in range(len(terms))], np.int64)


class _Best:
    """The ``k`` best documents of each query so far: greatest score first, then smallest id."""

    def __init__(self, queries: int, k: int):
        self.k, self.bar = k, np.ones(queries, np.int64)
        self.query = self.score = self.doc = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of all queries (rows) for some documents.  All ties with the last place are looked at."""
        bar = self.bar
        if scores.shape[1] > self.k:
            bar = np.maximum(bar, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, at = np.nonzero(scores >= bar[:, None])
        if not len(query):
            return
        query, score, doc = (np.concatenate(pair) for pair in ((self.query, query), (self.score, scores[query, at]), (self.doc, ids[at])))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.query, self.score, self.doc = query[best], score[best], doc[best]
        last = place == self.k - 1
        self.bar[query[last]] = score[last]


def _scores(text: np.ndarray, term: np.ndarray, impact: np.ndarray, n_texts: int, tiles: list, n_queries: int) -> np.ndarray:
    """Scores of (query x text), from the impacts of the terms that occur."""
    order = np.argsort(term, kind="stable")
    text, term, impact = text[order], term[order], impact[order]
    scores = np.zeros((n_queries, n_texts), np.int64)
    for first, digits in tiles:
        own = slice(*np.searchsorted(term, [first, first + _TERMS]))
        if own.start == own.stop:
            continue
        matrix = np.zeros((_TERMS, n_texts))
        matrix[term[own] - first, text[own]] = impact[own]
        for factor, queries, weights in digits:
            scores[queries] += (weights @ matrix).astype(np.int64) * factor
    return scores


def _best_documents(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Number of the query in its block, doc_id and score of the ``k`` best documents for each query."""
    terms = queries.terms
    documents, total, held = statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def score(batches):
        best, tiles = _Best(len(queries.ids), k), queries.tiles(weights)
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
            for begin, sizes, text, term, times in occurrences(batch.column("text"), terms):
                length = 25 + 75 * sizes * documents // max(total, 1)
                impact = 1_000_000_000 * times // (1000 * times + 8 * length[text])
                for low in range(0, len(sizes), _DOCUMENTS):
                    high = min(low + _DOCUMENTS, len(sizes))
                    own = slice(*np.searchsorted(text, [low, high]))
                    best.add(_scores(text[own] - low, term[own], impact[own], high - low, tiles, len(queries.ids)), ids[begin + low:begin + high])
        doc = pa.array(best.doc, mask=best.doc == _NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(best.query), doc, pa.array(best.score)], ["query", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(score, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def query_blocks(items: DataFrame, most_bytes: int = 1 << 18, most_items: int = 1000) -> Iterator[Queries]:
    """The query texts in blocks; a longer text is a block of its own."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        own = len((text or "").encode())
        if ids and (size + own > most_bytes or len(ids) == most_items):
            yield Queries(ids, texts)
            ids, texts, size = [], [], 0
        ids, texts, size = [*ids, item_id], [*texts, text], size + own
    if ids:
        yield Queries(ids, texts)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters and digits and of all characters outside
    ASCII, A to Z in lower case.  Equal scores come by doc_id, documents without
    an id last.  Null texts have no terms: such a document is never found, such
    an item finds nothing.  Every row of ``items`` and of ``docs`` counts for
    itself, repeated or not.  Other columns aren't read.
    """
    spark = docs.sparkSession
    folder, kind = config.run_folder(spark, "search"), items.schema["item_id"].dataType
    spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long").write.parquet(folder)
    for queries in query_blocks(items):
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {kind.simpleString()}")
        ranked = _best_documents(docs, queries, k).join(F.broadcast(names), "query")
        ranked.select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item, to see where its subjects stand in the corpus."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
