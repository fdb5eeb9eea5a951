"""Remove passages of 20 or more words that stand earlier in the corpus, by seed and extend.

Seeds are winnowed anchors: of the 8-word grams in every 20-word window, the one
with the least hash.  Equal windows have equal anchors, so a repeat can't be
missed, and text whose anchors stand only once isn't compared at all.  Anchors
that stand twice or more join their documents.  Around each of them the match is
extended both ways to every window that has it as its anchor.  A window whose
words stand earlier (smaller doc_id, or the same document further left) is a
repeat; overlapping repeats make up the maximal repeated passages.

Three passes read the documents (see ``blocks``): find shared anchors, compare
the windows around them, remove the repeats.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from orderscrub.llm import blocks
from orderscrub.llm.arrays import covered, gram_hashes, sliding_min, span_hashes, winnowed, within, words
from orderscrub.llm.tables import read_table

_WINDOW = np.dtype([("hash", "<u8"), ("doc", "<i8")])


def remove_repeats(docs: DataFrame, window: int = 20, gram: int = 8, with_text: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and, on demand, text (kept words, joined by one space).

    A null or empty text has no words and keeps the digest of no bytes.  A
    text of fewer than ``window`` words is kept.  Of rows with equal ids the one with the
    lesser text counts as the earlier; rows without an id come last.  Other columns aren't read.
    """
    dealt, n = blocks.dealt(docs)

    def windows(data, offsets):
        """Hash of every window, its anchor, and the text it is in; also the number of each text's first word."""
        starts, ends, first = words(data, offsets)
        hashes = span_hashes(data, starts, ends)
        total = len(hashes)
        if total < window:
            return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int), first
        at = np.flatnonzero(within(first, window, total))
        anchor = sliding_min(gram_hashes(hashes, gram), window - gram + 1)[at]
        return gram_hashes(hashes, window)[at], anchor, np.searchsorted(first, at, "right") - 1, at, first

    def anchors(data, offsets):
        starts, ends, first = words(data, offsets)
        if len(starts) < window:
            return np.empty(0, np.uint64), np.empty(0, int)
        grams = gram_hashes(span_hashes(data, starts, ends), gram)
        width = window - gram + 1
        at = winnowed(grams, sliding_min(grams, width), within(first, window, len(starts)), width)
        return grams[at], np.searchsorted(first, at, "right") - 1

    def extend(block, shared):
        wanted, found = blocks.values(shared, blocks.SHARED)["hash"], []
        for ids, data, offsets in blocks.texts(block):
            hashes, anchor, text, _, _ = windows(data, offsets)
            at = np.flatnonzero(blocks.contained(anchor, wanted))
            entries = np.empty(len(at), _WINDOW)
            entries["hash"], entries["doc"] = hashes[at], ids.data[text[at]]
            found.append(entries)
        found = np.concatenate(found) if found else np.empty(0, _WINDOW)
        _, first = np.unique(found["hash"], return_index=True)  # texts come by doc_id, so the first is the earliest
        name = block["block"][0].as_py() if block.num_rows else 0
        return blocks.table(blocks.parts(found[first], name, n), blocks._PARTS)

    def compare(received):
        entries, where = blocks.gathered(received, _WINDOW)
        order = np.lexsort((where, entries["doc"], entries["hash"]))
        hashes = entries["hash"][order]
        later = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
        return blocks.answers(hashes[later], where[order][later])

    def remove(block, repeats):
        wanted, rows, seen = blocks.values(repeats), [], []
        parts = [(ids, data, offsets, *windows(data, offsets)) for ids, data, offsets in blocks.texts(block)]
        hashes = np.concatenate([p[3] for p in parts]) if parts else np.empty(0, np.uint64)
        again = np.ones(len(hashes), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        again |= blocks.contained(hashes, wanted)
        done = 0
        for ids, data, offsets, own, _, _, at, first in parts:
            marks = np.zeros(int(first[-1]), bool)
            marks[at] = again[done:done + len(own)]
            done += len(own)
            gone = covered(marks, window, len(marks))
            total, raw = np.concatenate([[0], np.cumsum(gone)]), data.tobytes()
            for i, doc in enumerate(ids.tolist()):
                kept, removed = raw[offsets[i]:offsets[i + 1]].split(), int(total[first[i + 1]] - total[first[i]])
                size = len(kept)
                if removed:
                    kept = compress(kept, ~gone[first[i]:first[i + 1]])
                text = b" ".join(kept)
                rows.append((doc, size, removed, hashlib.sha256(text).hexdigest(), *([text.decode()] if with_text else [])))
        return blocks.table(rows, schema)

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    by_block = lambda df: df.groupBy("block")
    shared = blocks.shared_anchors(dealt, n, anchors)
    compared = by_block(dealt).cogroup(by_block(shared)).applyInArrow(extend, blocks._PARTS).groupBy("bucket").applyInArrow(compare, blocks._ANSWERS)
    return by_block(dealt).cogroup(by_block(compared)).applyInArrow(remove, schema)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier 20-word passages, and a digest of what is left."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
