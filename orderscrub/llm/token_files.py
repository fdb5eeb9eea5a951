"""Store the token ids of a corpus as canonical Huffman codes, and read them back.

The ids of all documents are counted once; from the counts come code lengths of
limited size, and the lengths alone determine the canonical code.  A folder of
token files has two Parquet tables:

* ``code``: id and code length of every id that occurs;
* ``blocks``: documents in order of doc_id, some thousand tokens to a block.  A
  block has the bits of its codes and the number of bits in each run of 128
  tokens, so it can be read without the others and from many places at once.

Decoding looks up the next bits in a table, for all runs of many blocks together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.llm.arrays import expand, flat_bytes, slices
from orderscrub.llm.packing import spaced_words
from orderscrub.llm.tables import read_table
from orderscrub.llm.vocabulary import tokenizer_definition, word_tokens

#: Longest code in bits.  Codes of up to 2**20 different ids fit, and the decoding table takes 8 MB.
LONGEST = 20

#: Tokens from one checkpoint to the next.
RUN = 128

#: Tokens that are coded or decoded in one go; a multiple of RUN.
_SLICE = 1 << 19

#: Tokens in a block; a longer document is a block of its own.
_BLOCK_TOKENS = 1 << 13


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits for each symbol such that the whole is shortest and no code is longer than ``longest`` (package-merge).

    Counts must be positive.  A single symbol gets one bit.
    """
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols don't fit in codes of {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights, packages, singles = np.asarray(counts, np.int64)[order], np.empty(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        merged = np.argsort(both, kind="stable")
        singles.append(merged < n)
        both = both[merged]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(singles):
        own = int(single[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code that belongs to ids (ascending) and their code lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.longest = int(lengths.max(initial=1))
        room = np.int64(1) << (self.longest - lengths[order])  # table entries that begin with the code
        begins = np.cumsum(room) - room
        self.codes, self.lengths = np.zeros((2, int(ids.max(initial=0)) + 1), np.uint64)  # by id
        self.codes[ids[order]], self.lengths[ids] = begins >> (self.longest - lengths[order]), lengths
        self.entries = np.zeros(1 << self.longest, np.uint64)  # id and code length for every possible next bits
        filled = np.repeat((ids[order].astype(np.uint64) << np.uint64(6)) | lengths[order].astype(np.uint64), room)
        self.entries[:len(filled)] = filled

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of all codes, and the number of bits in each run of tokens (16-bit numbers).

        Slices begin at whole 32-bit words; the bits left over count to the run before.
        """
        bits, runs = [], []
        for begin in range(0, len(ids), _SLICE):
            own = ids[begin:begin + _SLICE]
            codes, lengths = self.codes[own], self.lengths[own]
            ends = np.cumsum(lengths)
            starts = ends - lengths
            word = (starts >> np.uint64(5)).astype(np.int64)
            wide = codes << (np.uint64(64) - lengths - (starts & np.uint64(31)))  # over this word and the next
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words = np.zeros(len(first) + 1, np.uint64)
            whole = np.bitwise_or.reduceat(wide, first)
            words[:-1] = whole >> np.uint64(32)
            words[1:] |= whole & np.uint64(0xFFFFFFFF)
            size = -(-int(ends[-1]) // 32)
            bits.append(words[:size].astype(">u4").tobytes())
            runs.append(np.diff(np.append(starts[::RUN], np.uint64(32 * size))).astype("<u2").tobytes())
        return b"".join(bits), b"".join(runs)

    def decode(self, bits: bytes, runs: bytes, counts: np.ndarray) -> np.ndarray:
        """The ids of one or more blocks, given their bits and runs one after the other and the tokens of each."""
        sizes = np.frombuffer(runs, "<u2").astype(np.int64)
        words = np.append(np.frombuffer(bits, ">u4"), [0, 0]).astype(np.uint64)
        begins, per_slice = np.cumsum(sizes) - sizes, _SLICE // RUN
        found = np.empty((len(begins), RUN), np.uint32)
        for low in range(0, len(begins), per_slice):
            place = begins[low:low + per_slice].copy()
            for step in range(RUN):
                word = np.minimum(place >> 5, len(words) - 2)  # a short run is read on, and cut below
                both = (words[word] << np.uint64(32)) | words[word + 1]
                entry = self.entries[(both << (place & 31).astype(np.uint64)) >> np.uint64(64 - self.longest)]
                found[low:low + per_slice, step] = entry >> np.uint64(6)
                place += (entry & np.uint64(63)).astype(np.int64)
        whole = -(-counts // RUN) * RUN
        return found.ravel() if (whole == counts).all() else found.ravel()[expand(np.cumsum(whole) - whole, counts)]


def _cuts(data: np.ndarray, begin: int, end: int, size: int) -> list[int]:
    """Where a long text may be cut into parts of about ``size`` bytes without changing its tokens."""
    cuts = [begin]
    while end - cuts[-1] > size:
        at, step, found = cuts[-1] + size, 1 << 12, np.empty(0, np.int64)
        while not len(found) and at + step // 2 < end:
            window = data[at - 4:min(at + step, end)]
            found, _, _ = spaced_words(window, np.array([0, len(window)]))
            found, step = found[found >= 4], 2 * step
        if not len(found):
            break
        cuts.append(at - 4 + int(found[0]))
    return [*cuts, end]


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of the parts of an array."""
    places = (offsets * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(places), pa.py_buffer(values)]).cast(pa.binary())


def tokenized(docs: DataFrame, definition: str, end_id: int, kind: str = "<u4", size: int = 4 << 20) -> DataFrame:
    """doc_id and the ids of every text with ``end_id`` behind them, as numbers of NumPy's ``kind`` in a binary column."""

    def tokenize(batches):
        tokens = word_tokens(definition)
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            for a, b in slices(offsets, size):
                if offsets[b] - offsets[a] > size:
                    cuts = _cuts(data, int(offsets[a]), int(offsets[b]), size)
                    found = [_ids(data[i:j], np.array([0, j - i]), tokens)[0].astype(kind) for i, j in zip(cuts, cuts[1:])]
                    ids, sizes = np.concatenate(found), np.array([sum(map(len, found))])
                else:
                    ids, sizes = _ids(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], tokens)
                out = np.full(len(ids) + b - a, end_id, kind)
                out[np.arange(len(ids)) + np.repeat(np.arange(b - a), sizes)] = ids
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), _binary(out, np.concatenate([[0], np.cumsum(sizes + 1)]))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(tokenize, "doc_id long, ids binary")


def _ids(data: np.ndarray, offsets: np.ndarray, tokens) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, and how many each has."""
    starts, ends, first = spaced_words(data, offsets)
    entries = tokens.look_up(data, starts, ends)
    total = np.concatenate([[0], np.cumsum(tokens.counts(entries))])
    return tokens.tokens(entries), np.diff(total[first])


def id_counts(ids: DataFrame, kind: str) -> DataFrame:
    """How often each id stands in a binary column ``ids``: id, n."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            values, _ = flat_bytes(batch.column("ids"))
            found = np.bincount(values.view(kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])

    return ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, vocabulary: int = 1 << LONGEST) -> None:
    """Tokenize all documents and write their ids to a new folder, in ascending order of doc_id.

    ``definition`` is the text of a tokenizer's .json file, ``end_id`` follows
    every document, and all ids are below ``vocabulary``.  A null or empty text
    is the end id alone.  Documents without an id come last; rows with equal ids
    all stay, in any order.  Other columns aren't read.
    """
    spark, kind = docs.sparkSession, "<u2" if vocabulary <= 1 << 16 else "<u4"
    staged = f"{config.run_folder(spark, 'tokens')}/ids"
    tokenized(docs, definition, end_id, kind).withColumn("row", F.monotonically_increasing_id()).write.parquet(staged)
    ids = spark.read.parquet(staged)
    counts = id_counts(ids, kind).toPandas().sort_values("id")  # a row for each id of the vocabulary at most
    symbols, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    spark.createDataFrame(pa.table({"id": symbols, "bits": lengths})).coalesce(1).write.parquet(f"{path}/code")

    def encode(batches):
        code, before, width = Code(symbols, lengths), 0, np.dtype(kind).itemsize
        for batch in batches:
            values, offsets = flat_bytes(batch.column("ids"))
            values, offsets = values.view(kind), offsets // width
            for a, b in slices(offsets, _BLOCK_TOKENS):
                bits, runs = code.encode(values[offsets[a]:offsets[b]])
                one, sizes, size = pa.array([0, b - a], pa.int32()), pa.array(np.diff(offsets[a:b + 1])), int(offsets[b] - offsets[a])
                doc_ids = pa.ListArray.from_arrays(one, batch.column("doc_id").slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part").slice(0, 1), pa.array([before]), pa.array([size]), doc_ids, pa.ListArray.from_arrays(one, sizes), pa.array([bits]), pa.array([runs])],
                    ["part", "start", "n_tokens", "doc_ids", "sizes", "bits", "runs"])
                before += size

    order = [F.asc_nulls_last("doc_id"), F.asc("row")]
    ranged = ids.repartitionByRange(*order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("part"), "doc_id", "ids")
    blocks = ranged.mapInArrow(encode, "part int, start long, n_tokens long, doc_ids array<bigint>, sizes array<bigint>, bits binary, runs binary")
    blocks.write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` is binary: little-endian unsigned 32-bit numbers, the end id included.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    code = spark.read.parquet(f"{path}/code").toPandas()
    symbols, lengths = code["id"].to_numpy(), code["bits"].to_numpy()
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("part")  # a row for each task that wrote
    before = dict(zip(parts["part"].tolist(), (parts["n"].cumsum() - parts["n"]).tolist()))

    def decode(batches):
        decoder = Code(symbols, lengths)
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            begins = batch.column("start").to_numpy() + np.array([before[p] for p in batch.column("part").to_pylist()], np.int64)
            for a, b in slices(np.concatenate([[0], np.cumsum(counts)]), _SLICE):
                own = batch.slice(a, b - a)
                bits, runs = (flat_bytes(own.column(c))[0].tobytes() for c in ("bits", "runs"))
                ids = decoder.decode(bits, runs, counts[a:b]).astype("<u4", copy=False)
                sizes, documents = own.column("sizes").flatten().to_numpy(), own.column("sizes").value_lengths().to_numpy()
                ends = np.cumsum(sizes)
                shift = np.repeat(begins[a:b] - (np.cumsum(counts[a:b]) - counts[a:b]), documents)
                yield pa.RecordBatch.from_arrays([own.column("doc_ids").flatten(), pa.array(ends - sizes + shift), pa.array(sizes), _binary(ids, np.append(0, ends))],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("part", "start", "n_tokens", "doc_ids", "sizes", "bits", "runs").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, size and checksum, as read back from token files under the byte-level BPE vocabulary."""
    path = config.run_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_definition("byte_bpe_50k.json"), end_id=0, vocabulary=50_257)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
