"""Draw the documents of a corpus that look most like a target set, by importance resampling.

Every run of one to three words falls into a bucket by its checksum.  A bucket's
gain is the log-ratio of its share in the target to its share in the corpus; a
document's weight is the sum of its features' gains.  Weight plus Gumbel noise,
fixed by a seed and the document's id, is its score, and the documents with the
highest scores are a weighted draw without replacement.

The last score that is drawn is found without sorting the corpus.  Each task
reports the median of the keys that are still in question.  The median of these
medians, weighted by their numbers of keys, splits all keys so that at least a
quarter falls away in each pass.  Only the winners are then sorted.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.llm.arrays import NON_ALPHANUMERIC, flat_bytes, lower, word_runs
from orderscrub.llm.tables import read_table
from orderscrub.operators.profiling import global_positions

#: Longest run of words that is a feature.
_LONGEST = 3

#: Words of up to this many bytes are summed up together, longer ones one by one.
_SHORT = 32


def _byte_table() -> np.ndarray:
    """What a checksum's low byte becomes when one more byte is read (the CRC-32 of zlib and gzip)."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0xEDB88320), value >> 1)
    return value


_BYTE = _byte_table()

#: Most bytes that a checksum is moved by in one step.
_STEP = 63


def _shift_table() -> np.ndarray:
    """For 0 to _STEP zero bytes, each of a checksum's four bytes and its value: its part in the checksum behind them."""
    out = np.empty((_STEP + 1, 4, 256), np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(_STEP):
        out[n + 1] = _BYTE[out[n] & 255] ^ (out[n] >> 8)
    return out.ravel()


_SHIFTED = _shift_table()


def shifted(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums as they enter that of a longer text in which ``lengths`` bytes follow."""
    base = np.minimum(lengths, _STEP) * 1024
    out = _SHIFTED[base + (checksums & 255)]
    for byte in (1, 2, 3):
        out ^= _SHIFTED[base + 256 * byte + ((checksums >> (8 * byte)) & 255)]
    left = lengths - _STEP
    at = np.flatnonzero(left > 0)
    while len(at):
        out[at] = shifted(out[at], np.minimum(left[at], _STEP))
        left[at] -= _STEP
        at = at[left[at] > 0]
    return out


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every word."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    begins, sizes = starts[order], lengths[order]
    out = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for step in range(min(int(sizes[0]) if len(sizes) else 0, _SHORT)):
        own = out[:np.searchsorted(-sizes, -step)]
        own[:] = _BYTE[(own ^ data[begins[:len(own)] + step]) & 255] ^ (own >> 8)
    out = ~out
    for i in range(int(np.searchsorted(-sizes, -_SHORT))):
        out[i] = zlib.crc32(data[begins[i]:begins[i] + sizes[i]])
    back = np.empty_like(out)
    back[order] = out
    return back


def feature_buckets(column: pa.Array, buckets: int):
    """For a few texts at a time: number of the first, words of each, and text and bucket of every feature."""
    data, offsets = flat_bytes(column)
    data, space = lower(data), np.uint32(zlib.crc32(b" "))
    for a, b, part, starts, ends, first, known in word_runs(data, offsets, NON_ALPHANUMERIC, overlap=_LONGEST - 1):
        single, lengths = checksums(part, starts, ends), ends - starts
        text = np.repeat(np.arange(b - a), np.diff(first))
        place = np.arange(len(text)) - first[text]  # of a word in its text
        found, owners, run = [single[known:]], [text[known:]], single
        one = np.ones(len(single), np.int64)
        for n in range(1, _LONGEST):
            run = shifted(shifted(run[:-1], one[:len(run) - 1]) ^ space, lengths[n:]) ^ single[n:]
            whole = place[n:] >= n
            whole[:max(known - n, 0)] = False  # counted with the words before
            found.append(run[whole])
            owners.append(text[n:][whole])
        sizes = np.diff(first)
        sizes[0] -= known
        yield a, sizes, np.concatenate(owners), np.concatenate(found) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, bucket in feature_buckets(batch.column("text"), buckets):
                total += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of shares in target and corpus, with one more feature in every bucket."""
    size, above = float(len(corpus)), target.sum()
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (above + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""

    def weigh(batches):
        for batch in batches:
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for a, sizes, text, bucket in feature_buckets(batch.column("text"), len(gain)):
                words[a:a + len(sizes)] += sizes
                features[a:a + len(sizes)] += np.bincount(text, minlength=len(sizes))
                total = np.append(0, np.cumsum(gain[bucket[(order := np.argsort(text, kind="stable"))]]))
                ends = np.searchsorted(text[order], np.arange(len(sizes) + 1))
                weight[a:a + len(sizes)] += np.diff(total[ends])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (words, features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


_SIDE = "above boolean, n long, a long, b long, c long"


def _sides(keys: DataFrame, low: tuple | None, high: tuple | None, pivot: tuple | None) -> list:
    """Each task's keys over ``low`` and up to ``high``, split behind ``pivot``: number and median of both sides."""

    def upto(a, b, c, key):
        return (a < key[0]) | ((a == key[0]) & ((b < key[1]) | ((b == key[1]) & (c <= key[2]))))

    def split(batches):
        found = []
        for batch in batches:
            own = tuple(batch.column(i).to_numpy() for i in range(3))
            inside = np.ones(len(own[0]), bool)
            if low:
                inside &= ~upto(*own, low)
            if high:
                inside &= upto(*own, high)
            found.append([v[inside] for v in own])
        a, b, c = (np.concatenate(v) for v in zip(*found)) if found else np.empty((3, 0), np.int64)
        above = ~upto(a, b, c, pivot) if pivot else np.ones(len(a), bool)
        rows = []
        for side in (False, True):
            at = np.flatnonzero(above == side)
            if len(at):
                middle = at[np.lexsort((c[at], b[at], a[at]))[(len(at) - 1) // 2]]
                rows.append((side, len(at), int(a[middle]), int(b[middle]), int(c[middle])))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["above", "n", "a", "b", "c"])

    if low:
        keys = keys.where(F.col("a") >= low[0])
    if high:
        keys = keys.where(F.col("a") <= high[0])
    return keys.mapInArrow(split, _SIDE).collect()  # two rows for each task at most


def smallest_key(keys: DataFrame, k: int) -> tuple[int, int, int]:
    """The ``k``-th smallest (from 1) of distinct keys (a, b, c), by weighted medians of medians."""
    low = high = pivot = None
    while True:
        found = _sides(keys, low, high, pivot)
        if pivot:
            under = sum(r.n for r in found if not r.above)
            if k > under:
                low, k = pivot, k - under
            else:
                high = pivot
            found = [r for r in found if r.above == (low == pivot)]
        total, seen = sum(r.n for r in found), 0
        if total == 1:
            return found[0][2:]
        for row in sorted(found, key=lambda r: r[2:]):
            seen += row.n
            if 2 * seen >= total:
                pivot = tuple(row[2:])
                break


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` percent (rounded down) of the documents with ``least_words`` words or more.

    Returns doc_id, n_features, weight, score and rank for every row of
    ``docs``; rank is 1 for the highest score and null where a document isn't
    drawn.  Words are ASCII letters and digits and all characters outside ASCII,
    A to Z in lower case.  Null texts have none, and weight 0.  Equal scores go
    by doc_id, those without an id last (they share one noise value); rows that
    are equal in both are drawn one by one.  Other columns aren't read.
    """
    spark, order = docs.sparkSession, ["a", "b", "c"]
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    path = f"{config.run_folder(spark, 'resampling')}/scored"
    scored = weighted(docs, gain).withColumn("score", F.col("weight") + noise)
    scored.select("*", (-F.col("score")).alias("a"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("b"),
                  F.monotonically_increasing_id().alias("c")).write.parquet(path)
    scored = spark.read.parquet(path)
    enough = F.col("n_words") >= least_words
    k = percent * scored.where(enough).count() // 100
    shown = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*shown, F.lit(None).cast("long").alias("rank"))
    last = F.struct(*(F.lit(v).cast("long").alias(name) for name, v in zip(order, smallest_key(scored.where(enough).select(*order), k))))
    wins = enough & (F.struct(*order) <= last)
    winners = global_positions(scored.where(wins), [F.col(c) for c in order], "rank")
    return winners.select(*shown, F.col("rank").cast("long")).unionByName(scored.where(~wins).select(*shown, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the documents that reads most like the benchmark's texts, to train on its subjects."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
