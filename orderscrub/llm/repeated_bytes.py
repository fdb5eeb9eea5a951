"""Remove every byte of a 100-byte string that stands earlier in the corpus, with a run-length index.

Strings are compared in buckets.  Each 100-byte window belongs to its winnowed
anchor (the 32-byte gram with the least hash in it), so equal windows meet in one
bucket, and text whose anchors stand only once is left out.  Consecutive windows
with one anchor travel as one *stretch* of text.  Around a crowded anchor, such as
one at the edge of a passage in very many documents, each window is a stretch of its
own that goes by its own hash, without text, so that no task gets the whole crowd.

A bucket's index is a Burrows-Wheeler transform of its stretches: windows are
sorted by their 100 bytes, equal ones by place, and the byte before each window
is noted.  In repetitive text these bytes form long runs within equal windows.
Only the runs are kept, with samples at their ends: the window before the head
of a run, and whether that one stands earlier.  Matches are then streamed in text
order: a window is a repeat whenever the next one lies inside a run, since the
window before it in that run has an equal predecessor, and a look at the sample
decides the rest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub.llm import blocks
from orderscrub.llm.arrays import expand, gram_hashes, sliding_min, span_hashes, winnowed, within
from orderscrub.llm.tables import read_table

#: A stretch: anchor, digest of its bytes, document and its place in the block, first byte there, number of windows.
_STRETCH = np.dtype([("hash", "<u8"), ("digest", "<u8"), ("doc", "<i8"), ("row", "<i4"), ("start", "<i8"), ("windows", "<i8")])
_REPEAT = np.dtype([("row", "<i4"), ("start", "<i8"), ("windows", "<i8")])
_GRAM = 32
_CODES = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)

#: An anchor that stands more often than this is crowded.
_CROWD = 4096

#: Bytes that are sorted at a time.
_INDEX_BYTES = 1 << 19


class RunLengthIndex:
    """Runs of the transform of some stretches, and the samples at the runs' ends."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, windows: np.ndarray, length: int):
        """``starts`` and ``windows``: where each stretch begins in ``text`` and how many windows it has."""
        self.places = expand(starts, windows)
        rank = self._ranks(text, length)[self.places]
        order = np.argsort(rank, kind="stable")  # equal windows stay in order of place
        before = np.append(np.int16(-1), text.astype(np.int16))[self.places]
        first = np.cumsum(windows) - windows
        before[first] = -1 - np.arange(len(first), dtype=np.int64) % 2  # unknown: never the same as its neighbour's
        rank, before = rank[order], before[order]
        earliest = np.append(True, rank[1:] != rank[:-1])
        heads = order[earliest | (before < 0) | np.append(True, before[1:] != before[:-1])]
        repeated = np.empty(len(order), bool)
        repeated[order] = ~earliest
        ends = np.append(first[1:], len(order)) - 1  # no window follows the last one of a stretch
        self.samples = np.unique(np.concatenate([heads[heads > 0] - 1, ends]))
        self.sampled = repeated[self.samples]

    @staticmethod
    def _ranks(text: np.ndarray, length: int) -> np.ndarray:
        """Rank of the ``length`` bytes from each place, by doubling the sorted length."""

        def dense(key):
            order = np.argsort(key)
            key = key[order]
            out = np.empty(len(key), np.uint64)
            out[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))
            return out

        padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
        key = np.zeros(len(text), np.uint64)
        for i in range(min(8, length)):
            key = (key << np.uint64(8)) | padded[i:i + len(text)]
        rank, done = dense(key), min(8, length)
        while done < length:
            step = min(done, length - done)
            after = np.append(rank[step:], np.zeros(min(step, len(rank)), np.uint64))
            rank, done = dense((rank << np.uint64(32)) | after), done + step
        return rank

    def repeats(self) -> np.ndarray:
        """For every window, in text order, whether it stands earlier."""
        out = np.ones(len(self.places), bool)
        out[self.samples] = self.sampled
        return out


def remove_repeated_bytes(docs: DataFrame, length: int = 100, with_text: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, on demand, the kept bytes as ``kept``.

    A byte goes if a ``length``-byte string over it starts earlier too: in a
    smaller doc_id, or further left in the same document.  A null text counts
    as empty; shorter texts than ``length`` are kept.  Of rows with equal
    ids the one with the lesser text counts as the earlier; rows without an id come last.  Other columns aren't read.
    """
    dealt, n = blocks.dealt(docs, 4 << 20)

    def windows(data, offsets):
        """Place of every window, its anchor and its text."""
        at = np.flatnonzero(within(offsets, length, len(data)))
        if not len(at):
            return at, np.empty(0, np.uint64), at
        anchor = sliding_min(gram_hashes(_CODES[data], _GRAM), length - _GRAM + 1)[at]
        return at, anchor, np.searchsorted(offsets, at, "right") - 1

    def anchors(data, offsets):
        if len(data) < length:
            return np.empty(0, np.uint64), np.empty(0, int)
        grams, width = gram_hashes(_CODES[data], _GRAM), length - _GRAM + 1
        at = winnowed(grams, sliding_min(grams, width), within(offsets, length, len(data)), width)
        return grams[at], np.searchsorted(offsets, at, "right") - 1

    def stretches(block, wanted):
        """Stretches with shared anchors, and the parts of the block with the place of each stretch."""
        found, parts, row = [], [], 0
        for ids, data, offsets in blocks.texts(block, 1 << 19):
            at, anchor, text = windows(data, offsets)
            some = blocks.contained(anchor, wanted["hash"])
            at, anchor, text = at[some], anchor[some], text[some]
            alone = blocks.contained(anchor, wanted["hash"][wanted["crowded"]])
            anchor[alone] = span_hashes(data, at[alone], at[alone] + length)
            begin = np.flatnonzero(alone | np.append(True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1))[:len(at)])
            own = np.empty(len(begin), _STRETCH)
            own["windows"] = np.diff(begin, append=len(at))
            place = at[begin]
            own["hash"], own["doc"], own["start"] = anchor[begin], ids.data[text[begin]], place - offsets[text[begin]]
            own["row"] = row + text[begin]
            row += len(ids)
            own["digest"] = span_hashes(data, place, place + own["windows"] + length - 1)
            found.append(own)
            parts.append((ids, data, offsets, place))
        found = np.concatenate(found) if found else np.empty(0, _STRETCH)
        order = np.lexsort((found["digest"], found["hash"]))  # stable, so the earliest of equal stretches comes first
        ordered = found[order]
        first = order[np.append(True, (ordered["hash"][1:] != ordered["hash"][:-1]) | (ordered["digest"][1:] != ordered["digest"][:-1]))[:len(order)]]
        return found, first, parts

    def text_sizes(found):
        """Bytes that travel with each stretch; a window that goes by its own hash needs none."""
        return np.where(found["hash"] == found["digest"], 0, found["windows"] + length - 1)

    def send(block, shared):
        found, first, parts = stretches(block, blocks.values(shared, blocks.SHARED))
        if not len(found):
            return blocks.table([], sent)
        counts = np.cumsum([0, *(len(p[3]) for p in parts)])
        raws = [p[1].tobytes() for p in parts]
        texts, places = [b""] * len(first), np.concatenate([p[3] for p in parts])
        long = np.flatnonzero(text_sizes(found[first]))
        part, places, sizes = np.searchsorted(counts, first[long], "right") - 1, places[first[long]], text_sizes(found[first[long]])
        for i, k, a, size in zip(long.tolist(), part.tolist(), places.tolist(), sizes.tolist()):
            texts[i] = raws[k][a:a + size]
        return blocks.table(blocks.parts(found[first], block["block"][0].as_py(), n, texts), sent)

    def compare(received):
        found, where = blocks.gathered(received, _STRETCH)
        text = np.frombuffer(b"".join(received["texts"].to_pylist()), np.uint8)
        sizes = text_sizes(found)
        begin = np.cumsum(sizes) - sizes
        order = np.lexsort((found["start"], found["row"], where, found["doc"], found["digest"], found["hash"]))
        found, where, begin, sizes = found[order], where[order], begin[order], sizes[order]
        copy = ~np.append(True, (found["hash"][1:] != found["hash"][:-1]) | (found["digest"][1:] != found["digest"][:-1]))[:len(found)]
        out, to = [found[copy][["row", "start", "windows"]].astype(_REPEAT)], [where[copy]]
        rest = np.flatnonzero(~copy & (sizes > 0))
        rest = rest[np.lexsort((found["start"][rest], found["row"][rest], where[rest], found["doc"][rest], found["hash"][rest]))]
        found, where, begin, sizes = found[rest], where[rest], begin[rest], sizes[rest]
        limits, total = np.flatnonzero(np.append(True, found["hash"][1:] != found["hash"][:-1]))[:len(found)], np.cumsum(sizes)
        a = 0
        while a < len(found):  # whole anchors, about _INDEX_BYTES at a time
            b = int(np.searchsorted(total, total[a] + _INDEX_BYTES))
            later = limits[np.searchsorted(limits, max(b, a + 1)):]
            b = int(later[0]) if len(later) else len(found)
            own, size = found[a:b], sizes[a:b]
            starts = np.cumsum(size) - size
            repeated = RunLengthIndex(text[expand(begin[a:b], size)], starts, own["windows"], length).repeats()
            stretch = np.repeat(np.arange(b - a), own["windows"])
            first = np.cumsum(own["windows"]) - own["windows"]
            edge = np.append(True, stretch[1:] != stretch[:-1])
            on = np.flatnonzero(repeated & (edge | ~np.append(False, repeated[:-1])))
            off = np.flatnonzero(repeated & (np.append(edge[1:], True) | ~np.append(repeated[1:], False)))
            repeats = np.empty(len(on), _REPEAT)
            repeats["row"], repeats["windows"] = own["row"][stretch[on]], off - on + 1
            repeats["start"] = own["start"][stretch[on]] + on - first[stretch[on]]
            out.append(repeats)
            to.append(where[a:b][stretch[on]])
            a = b
        return blocks.answers(np.concatenate(out), np.concatenate(to))

    def remove(block, asked):
        kind = asked["kind"].to_numpy()
        found, first, parts = stretches(block, blocks.values(asked.filter(pa.array(kind == 0)), blocks.SHARED))
        copies = np.ones(len(found), bool)
        copies[first] = False
        repeats = np.concatenate([blocks.values(asked.filter(pa.array(kind == 1)), _REPEAT), found[copies][["row", "start", "windows"]].astype(_REPEAT)])
        repeats = repeats[np.argsort(repeats["row"], kind="stable")]
        rows, row = [], 0
        for ids, data, offsets, _ in parts:
            mine = repeats[np.searchsorted(repeats["row"], row):np.searchsorted(repeats["row"], row + len(ids))]
            begin = offsets[mine["row"] - row] + mine["start"]
            row += len(ids)
            change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + mine["windows"] + length - 1, minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            on = gone & ~np.append(False, gone[:-1])
            on[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            removed, spans = np.concatenate([[0], np.cumsum(gone)]), np.concatenate([[0], np.cumsum(on)])
            left = data[~gone].tobytes()
            for doc, a, b in zip(ids.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                kept = left[a - removed[a]:b - removed[b]]
                rows.append((doc, b - a, int(removed[b] - removed[a]), int(spans[b] - spans[a]), hashlib.sha256(kept).hexdigest(), *([kept] if with_text else [])))
        return blocks.table(rows, schema)

    sent = "bucket int, block int, payload binary, texts binary"
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    by_block = lambda df: df.groupBy("block")
    shared = blocks.shared_anchors(dealt, n, anchors, 1 << 19, _CROWD)
    repeats = by_block(dealt).cogroup(by_block(shared)).applyInArrow(send, sent).groupBy("bucket").applyInArrow(compare, blocks._ANSWERS)
    both = shared.withColumn("kind", F.lit(0)).unionByName(repeats.withColumn("kind", F.lit(1)))
    return by_block(dealt).cogroup(by_block(both)).applyInArrow(remove, schema)


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier 100-byte strings, and a digest of what is left."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"))
