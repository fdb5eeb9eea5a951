"""Find documents that contain passages of a benchmark, by winnowed fingerprints.

Both sides are read as words in lower case.  A window is ten consecutive words
of a benchmark item (an item with fewer words is one window).  Of the 5-word
grams in each window the one with the least hash is its fingerprint.  Equal
windows have equal fingerprints, so every shared window is met when document
fingerprints are joined with those of the benchmark.  Each hit is then extended
to the whole window and compared word by word.

The benchmark is the stated query set: it is read in slices of bounded size,
and each slice is sent to the tasks that read the documents.  Documents aren't
shuffled, and copies of a passage cost no more than other text.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub.llm.arrays import NON_ALPHANUMERIC, flat_bytes, gram_hashes, lower, slices, sliding_min, span_hashes, within, words
from orderscrub.llm.tables import read_table, text_bytes

#: UTF-8 bytes of benchmark text that are sent to the tasks at a time.
SLICE_BYTES = 16 << 20

_SLOTS = 1 << 22


class Fingerprints:
    """Windows of benchmark items, found by their fingerprints."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int, gram: int):
        self.window, self.gram = window, gram
        self.items: dict[bytes, set[int]] = defaultdict(set)  # by the window's words, joined by spaces
        self.names = [name for name, _ in items]
        short = set()
        data, offsets = flat_bytes(pa.array([text for _, text in items], pa.string()))
        data = lower(data)
        starts, ends, first = words(data, offsets, NON_ALPHANUMERIC)
        raw = data.tobytes()
        for item, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            own = [raw[starts[i]:ends[i]] for i in range(a, b)]
            if own:
                short |= {len(own)} if len(own) < window else set()
                for i in range(max(1, len(own) - window + 1)):
                    self.items[b" ".join(own[i:i + window])].add(item)
        hashes = span_hashes(data, starts, ends)
        counts = np.diff(first)
        self.found = {}  # by window length: sorted fingerprints and a table of their low bits
        for n in (window, *sorted(short)):
            prints = self.prints(hashes, n)
            fits = np.repeat(counts, counts)[:len(prints)] == n if n < window else slice(None)
            values = np.unique(prints[within(first, n, len(hashes)) & fits] if n < window else prints[within(first, n, len(hashes))])
            slots = np.zeros(_SLOTS, bool)
            slots[values & np.uint64(_SLOTS - 1)] = True
            self.found[n] = values, slots

    def prints(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """The fingerprint of each run of ``n`` words."""
        gram = min(n, self.gram)
        grams = gram_hashes(hashes, gram)
        return sliding_min(grams, n - gram + 1) if len(hashes) >= n else grams[:0]

    def hits(self, data: np.ndarray, offsets: np.ndarray):
        """Number of each text's first word, marks of hit words, and (text, item) pairs."""
        starts, ends, first = words(data, offsets, NON_ALPHANUMERIC)
        hashes = span_hashes(data, starts, ends)
        marks, pairs, raw = np.zeros(len(starts), bool), set(), None
        for n, (values, slots) in self.found.items():
            prints = self.prints(hashes, n)
            at = np.flatnonzero(slots[prints & np.uint64(_SLOTS - 1)])
            at = at[np.isin(prints[at], values)]
            owner = np.searchsorted(first, at, "right") - 1
            inside = at + n <= first[owner + 1] if len(at) else at > 0
            for i, text in zip(at[inside].tolist(), owner[inside].tolist()):
                raw = raw or data.tobytes()
                items = self.items.get(b" ".join([raw[a:b] for a, b in zip(starts[i:i + n].tolist(), ends[i:i + n].tolist())]))
                if items:
                    marks[i:i + n] = True
                    pairs.update((text, item) for item in items)
        return first, marks, pairs


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """All columns of ``docs``, and n_words, n_hit, hit_items (array of item ids as text) and contaminated.

    n_hit counts the words inside any benchmark window; contaminated means that
    there are some.  A null or empty text, or one of signs only, has no words
    and no hits.  Items without words match nothing; an item without an id
    marks words but isn't listed.  An empty benchmark marks nothing.  Repeated
    rows are judged alike.  Columns named like the new ones are dropped.
    """
    docs = docs.drop("n_words", "n_hit", "hit_items", "contaminated", "hit_words")
    kept, spark = docs.columns, docs.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_words long, n_hit long, hit_items array<string>, hit_words binary"
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text")
    parts = max(1, math.ceil(text_bytes(items) / SLICE_BYTES))
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "hit_items": F.array().cast("array<string>"), "hit_words": F.lit(b"")})
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast([tuple(r) for r in rows])

        def mark(batches, sent=sent):
            prints = Fingerprints(sent.value, window, gram)
            for batch in batches:
                data, offsets = flat_bytes(batch.column("text"))
                for a, b in slices(offsets, 2 << 20):
                    own, rows = offsets[a:b + 1], batch.slice(a, b - a)
                    first, marks, pairs = prints.hits(lower(data[own[0]:own[-1]]), own - own[0])
                    items = rows.column("hit_items").to_pylist()
                    for text, item in pairs:
                        if prints.names[item] is not None:
                            items[text].append(prints.names[item])
                    bits = rows.column("hit_words").to_pylist()
                    total = np.concatenate([[0], np.cumsum(marks)])
                    n_hit = total[first[1:]] - total[first[:-1]]
                    for i in np.flatnonzero([n > 0 or len(x) > 0 for n, x in zip(n_hit, bits)]):
                        mine = marks[first[i]:first[i + 1]]
                        if bits[i]:  # found in an earlier slice of the benchmark
                            mine = mine | np.unpackbits(np.frombuffer(bits[i], np.uint8), count=len(mine)).view(bool)
                        n_hit[i], bits[i] = mine.sum(), np.packbits(mine).tobytes()
                    new = [pa.array(np.diff(first)), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), pa.array(bits, pa.binary())]
                    yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], *new], [*kept, "n_words", "n_hit", "hit_items", "hit_words"])

        found = found.mapInArrow(mark, schema)
    return found.drop("hit_words").withColumns({"hit_items": F.array_sort(F.array_distinct("hit_items")), "contaminated": F.col("n_hit") > 0})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and a digest of the items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated")
