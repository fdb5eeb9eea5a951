"""Compare texts of a whole corpus through blocks of documents and buckets of hashes.

Documents are dealt into *blocks* of bounded size.  What a task learns about
its texts travels as packed arrays: everything about one hash meets in one
*bucket*, and the answers go back to the blocks that asked.  Each block reports
a hash once, so a passage that stands in a third of all documents puts no more
into its bucket than any other passage: one entry for each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscrub.llm.arrays import flat_bytes, mix, slices
from orderscrub.llm.tables import text_bytes

_PARTS = "bucket int, block int, payload binary"
_ANSWERS = "block int, payload binary"

#: Stands for a null doc_id where documents are ordered.
NO_ID = 2**63 - 1

#: An anchor as sent to its bucket: its hash, the block it stands in, how often it stands there.
_ANCHOR = np.dtype([("hash", "<u8"), ("block", "<i4"), ("n", "<u4")])

#: A shared anchor as told to a block: its hash, whether it is crowded.
SHARED = np.dtype([("hash", "<u8"), ("crowded", "?")])


def dealt(docs: DataFrame, block_bytes: int = 8 << 20) -> tuple[DataFrame, int]:
    """doc_id, text and block of every document, and the number of blocks of about ``block_bytes`` of text.

    Documents without an id are dealt by their text.
    """
    n = max(1, math.ceil(text_bytes(docs) / block_bytes))
    return docs.select("doc_id", "text", F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(n)).cast("int").alias("block")), n


def parts(entries: np.ndarray, block: int, buckets: int, texts: list[bytes] | None = None) -> list[tuple]:
    """Rows of (bucket, block, payload) for entries by their field ``hash``; with ``texts``, also those of a bucket's entries.

    Anchors are least hashes and so mostly small numbers; they are mixed before buckets are chosen.
    """
    bucket = (mix(entries["hash"]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, entries = bucket[order], entries[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1))
    ranges = list(zip(cuts, [*cuts[1:], len(entries)]))
    rows = [(int(bucket[a]), block, entries[a:b].tobytes()) for a, b in ranges]
    return rows if texts is None else [(*row, b"".join([texts[i] for i in order[a:b]])) for row, (a, b) in zip(rows, ranges)]


def table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows as an Arrow table of plain columns."""
    names = [f.split() for f in schema.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(names, columns)})


def answers(entries: np.ndarray, blocks: np.ndarray) -> pa.Table:
    """Entries grouped by the block that they go back to."""
    order = np.argsort(blocks, kind="stable")
    blocks, entries = blocks[order], entries[order]
    cuts = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1))
    return table([(int(blocks[a]), entries[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(entries)])], _ANSWERS)


def gathered(received: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All entries that reached a bucket, and the block of each."""
    payloads = received["payload"].to_pylist()
    blocks = np.repeat(received["block"].to_numpy(), [len(p) // kind.itemsize for p in payloads])
    return np.frombuffer(b"".join(payloads), kind), blocks


def values(asked: pa.Table, kind: np.dtype | type = np.uint64) -> np.ndarray:
    """The answers that came back to a block."""
    return np.frombuffer(b"".join(asked["payload"].to_pylist()), kind)


def texts(block: pa.Table, size: int = 2 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts of a block by doc_id, a few megabytes at a time: ids, bytes, offsets.

    Null ids come last.  They are masked: NO_ID in calculations, None in lists.
    Rows with equal ids come by text, so their order is the same in every pass.
    """
    block = block.combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    if not block.num_rows:
        return
    data, offsets = flat_bytes(block["text"])
    ids = np.ma.array(block["doc_id"].fill_null(NO_ID).to_numpy(), mask=block["doc_id"].is_null().to_numpy())
    for a, b in slices(offsets, size):
        own = offsets[a:b + 1]
        yield ids[a:b], data[own[0]:own[-1]], own - own[0]


def shared_anchors(docs: DataFrame, buckets: int, anchors: Callable, size: int = 2 << 20, crowd: int = 4096) -> DataFrame:
    """For each block the anchors in it that stand twice or more in the corpus, and which stand over ``crowd`` times.

    ``anchors`` gives for about ``size`` bytes of texts the hash of every anchor
    and the text that it is in.
    """

    def find(batches):
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            blocks = batch.column("block").to_numpy()
            for a, b in slices(offsets, size):
                own = offsets[a:b + 1]
                hashes, text = anchors(data[own[0]:own[-1]], own - own[0])
                where = blocks[a + text]
                order = np.lexsort((where, hashes))
                hashes, where = hashes[order], where[order]
                first = np.ones(len(hashes), bool)
                first[1:] = (hashes[1:] != hashes[:-1]) | (where[1:] != where[:-1])
                at = np.flatnonzero(first)
                entries = np.empty(len(at), _ANCHOR)
                entries["hash"], entries["block"], entries["n"] = hashes[at], where[at], np.diff(at, append=len(hashes))
                yield from table(parts(entries, 0, buckets), _PARTS).to_batches()

    def count(received):
        entries, _ = gathered(received, _ANCHOR)
        entries = entries[np.lexsort((entries["block"], entries["hash"]))]
        begin = np.flatnonzero(np.append(True, entries["hash"][1:] != entries["hash"][:-1])) if len(entries) else np.empty(0, int)
        sizes = np.diff(begin, append=len(entries))
        total = np.repeat(np.add.reduceat(entries["n"], begin, dtype=np.int64) if len(begin) else begin, sizes)
        new = (total > 1) & np.append(True, (entries["hash"][1:] != entries["hash"][:-1]) | (entries["block"][1:] != entries["block"][:-1]))[:len(entries)]
        told = np.empty(int(new.sum()), SHARED)
        told["hash"], told["crowded"] = entries["hash"][new], total[new] > crowd
        return answers(told, entries["block"][new])

    return docs.select("text", "block").mapInArrow(find, _PARTS).groupBy("bucket").applyInArrow(count, _ANSWERS)


def contained(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which hashes are among the wanted ones."""
    slots = np.zeros(1 << max(16, int(8 * len(wanted)).bit_length()), bool)
    mask = np.uint64(len(slots) - 1)
    slots[wanted & mask] = True
    out = slots[hashes & mask]
    at = np.flatnonzero(out)
    out[at] = np.isin(hashes[at], wanted)
    return out
