"""Pack tokenized documents into training sequences of a fixed length.

Every document becomes its token ids and one end token.  Only a document
longer than a sequence is cut; its whole pieces are sequences of their own.
The remaining pieces are packed by vector best fit: a sequence has a token, a
document and an attention-cost capacity (cost of a piece: its length squared),
and a piece goes where it fits under all three and leaves the least weighted
residual.  Pieces are placed longest first.

Pieces are dealt at random into groups of bounded size and each group is
packed by one task.  A group of thousands of pieces fills its sequences as well
as one group of all would, but for the last few.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub.llm.arrays import SPACES, flat_bytes, slices
from orderscrub.llm.tables import read_table
from orderscrub.llm.vocabulary import WordTokens, tokenizer_definition, word_tokens

_PIECES = "piece int, start long, length long, ids_crc32 long"


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut before white space: starts, ends and the number of each text's first part.

    White space and the word after it stay together.  There is no cut behind
    white space outside ASCII, nor behind any character that might be such.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        space = SPACES[data]
        at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        before, second, third = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
        other = (before >= 0x80) & (((second == 0xC2) & ((before == 0x85) | (before == 0xA0))) | ((third >= 0xE1) & (third <= 0xE3)))
        cut[at[~other]] = True
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def cut_pieces(data: np.ndarray, offsets: np.ndarray, tokens: WordTokens, end_id: int, size: int):
    """Pieces of every text: text number, piece number, start, length and checksum of the ids."""
    starts, ends, first = spaced_words(data, offsets)
    entries = tokens.look_up(data, starts, ends)
    ids = tokens.tokens(entries).astype("<u4")
    total = np.concatenate([[0], np.cumsum(tokens.counts(entries))])
    begins, stops = total[first[:-1]], total[first[1:]]
    lengths = stops - begins + 1
    pieces = -(-lengths // size)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    short = (lengths - (pieces - 1) * size)[owner]  # the first piece takes what the whole ones leave
    start = np.where(number == 0, 0, short + (number - 1) * size)
    length = np.where(number == 0, short, size)
    last = number == pieces[owner] - 1
    low = begins[owner] + start
    raw, ending = memoryview(ids.tobytes()), np.array([end_id], "<u4").tobytes()
    checks = [zlib.crc32(ending, zlib.crc32(raw[4 * a:4 * b - 4])) if z else zlib.crc32(raw[4 * a:4 * b])
              for a, b, z in zip(low.tolist(), (low + length).tolist(), last.tolist())]
    return owner, number, start, length, np.array(checks, np.int64)


def document_pieces(docs: DataFrame, definition: str, end_id: int, size: int) -> DataFrame:
    """All columns of ``docs`` but its text, and piece, start, length and ids_crc32; one row for each piece."""
    kept = [c for c in docs.columns if c != "text"]

    def tokenize(batches):
        tokens = word_tokens(definition)
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            for a, b in slices(offsets, 4 << 20):
                own = offsets[a:b + 1]
                owner, number, *rest = cut_pieces(data[own[0]:own[-1]], own - own[0], tokens, end_id, size)
                rows = batch.slice(a, b - a).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], pa.array(number.astype(np.int32)), *map(pa.array, rest)],
                                                 [*kept, "piece", "start", "length", "ids_crc32"])

    columns = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInArrow(tokenize, f"{columns}, {_PIECES}")


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float]):
    """Sequence number and offset for each piece; ``capacity``: tokens, documents, attention cost."""
    sequence, offset = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    part = np.flatnonzero(lengths < capacity[0])  # a piece of full length is a sequence of its own
    if not len(part):
        return sequence, offset
    full, least = np.array(capacity, np.float64), lengths[part].min()
    scale = np.array(weights) / full**2
    left, names, live = np.empty((3, len(part))), np.empty(len(part), np.int64), 0
    for i in part[np.argsort(-lengths[part], kind="stable")].tolist():
        need = np.array([lengths[i], 1, lengths[i]**2], np.float64)
        after = left[:, :live] - need[:, None]
        norm = np.where((after >= 0).all(axis=0), scale @ after**2, np.inf)
        at = int(norm.argmin()) if live else 0
        if not live or norm[at] == np.inf:
            at, names[live], left[:, live] = live, i, full
            live += 1
        sequence[i], offset[i] = names[at], full[0] - left[0, at]
        left[:, at] -= need
        if left[0, at] < least or left[1, at] < 1:  # nothing fits any more
            live -= 1
            left[:, at], names[at] = left[:, live], names[live]
    return sequence, offset


def pack(pieces: DataFrame, groups: int, size: int, most_documents: int, most_cost: int,
         weights: tuple[float, float, float] = (1.0, 0.05, 0.05)) -> DataFrame:
    """Add sequence_id (unique, not gapless) and offset to pieces of a ``length`` of 1 to ``size`` tokens.

    A piece whose attention cost alone exceeds ``most_cost`` gets a sequence of its own.
    """
    capacity = (size, most_documents, most_cost)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(key, table):
        sequence, offset = best_fit(table["length"].to_numpy(), capacity, weights)
        return table.drop(["packing_group"]).append_column("sequence_id", pa.array(sequence * groups + key[0].as_py())).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(place, f"{columns}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, definition: str, end_id: int, size: int = 1024, most_documents: int = 1024,
                   most_cost: int | None = None, group_documents: int = 10_000) -> DataFrame:
    """Tokenize, cut and pack documents; one row for each piece.

    Returns the columns of ``docs`` but its text, and piece (from 0), start and
    length in the document's ids, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), sequence_id and offset.  ``definition`` is the text of a tokenizer's
    .json file; ``end_id`` follows every document.  A null or empty text is one
    end token.  Repeated rows are packed as often as they come.  ``most_cost``
    defaults to the cost of a piece of full length, so that only tokens limit
    a sequence unless a smaller value is given.  Columns named like the new
    ones are dropped.
    """
    docs = docs.drop("piece", "start", "length", "ids_crc32", "sequence_id", "offset", "packing_group")
    groups = max(1, math.ceil(docs.select("doc_id").count() / group_documents))
    return pack(document_pieces(docs, definition, end_id, size), groups, size, most_documents, most_cost or size * size)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in training sequences of at most 1,024 tokens under the byte-level BPE vocabulary."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"), end_id=2)
