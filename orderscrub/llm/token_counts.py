"""Count a tokenizer's tokens for whole texts with a finite-state transducer.

The tokenizer is compiled into a deterministic transducer that reads bytes.
Its state is the word read so far; white space leads back to the empty word
and emits the number of tokens of the word just ended.  The transitions that
emit are compiled when a word is first met and kept by the worker.

A chunk of a text is summed up by its *state map*: what it does to any state
it is entered in.  A chunk without white space only lengthens the open word;
any other chunk closes the open word with its head, emits a fixed count for
the words inside it and leaves its tail open.  Maps compose, and composition
is associative, so the chunks of a long text are read independently, in
bounded memory, and combined by a scan over their maps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub.llm.arrays import flat_bytes, slices, words
from orderscrub.llm.tables import read_table
from orderscrub.llm.vocabulary import WordTokens, tokenizer_definition, word_tokens


class StateMap(NamedTuple):
    """What a chunk does: close the open word with ``head``, emit ``inner``, leave ``tail`` open.

    Where no white space breaks the chunk, ``head`` is all of it and lengthens the open word.
    """

    inner: int
    broken: bool
    head: bytes
    tail: bytes


def compose(left: StateMap, right: StateMap, emit) -> StateMap:
    """The map of two chunks in a row; ``emit`` gives the tokens of a closed word."""
    if not left.broken:
        return right._replace(head=left.head + right.head)
    if not right.broken:
        return left._replace(tail=left.tail + right.head)
    return StateMap(left.inner + right.inner + emit(left.tail + right.head), True, left.head, right.tail)


def scan(maps: list[StateMap], emit) -> StateMap:
    """All maps composed, neighbours first, as a parallel prefix scan does."""
    while len(maps) > 1:
        maps = [compose(*maps[i:i + 2], emit) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    return maps[0]


def state_map(data: np.ndarray, tokens: WordTokens) -> StateMap:
    """The map of one chunk of bytes."""
    starts, ends, _ = words(data, np.array([0, len(data)]))
    raw = data.tobytes()
    if len(starts) == 1 and ends[0] - starts[0] == len(data):
        return StateMap(0, False, raw, b"")
    opened = len(starts) > 0 and starts[0] == 0
    left_open = len(starts) > 0 and ends[-1] == len(data)
    inside = slice(int(opened), len(starts) - int(left_open))
    inner = tokens.counts(tokens.look_up(data, starts[inside], ends[inside])).sum()
    return StateMap(int(inner), len(data) > 0, raw[:ends[0]] if opened else b"", raw[starts[-1]:] if left_open else b"")


def text_tokens(data: np.ndarray, offsets: np.ndarray, tokens: WordTokens, chunk: int) -> np.ndarray:
    """Tokens of each text of a batch."""

    def emit(word: bytes) -> int:
        return len(tokens.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids) if word else 0

    out = np.zeros(len(offsets) - 1, np.int64)
    for a, b in slices(offsets, chunk):
        begin, end = offsets[a], offsets[b]
        if end - begin > chunk:  # one long text
            whole = scan([state_map(data[i:min(i + chunk, end)], tokens) for i in range(begin, end, chunk)], emit)
            out[a] = whole.inner + emit(whole.head) + emit(whole.tail)
            continue
        starts, ends, first = words(data[begin:end], offsets[a:b + 1] - begin)
        counts = tokens.counts(tokens.look_up(data[begin:end], starts, ends))
        total = np.concatenate([[0], np.cumsum(counts)])
        out[a:b] = total[first[1:]] - total[first[:-1]]
    return out


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048, chunk: int = 4 << 20) -> DataFrame:
    """Size of every text: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    ``definition`` is the text of a tokenizer's .json file.  Begin, end and
    other added special tokens aren't counted; special strings inside a text
    count as the library has it.  A null text counts as empty (0 and 0).  Rows
    are kept as they are, so a repeated id gives repeated rows.  Other columns
    aren't read.
    """

    def count(batches):
        tokens = word_tokens(definition)
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            sizes = [pa.array(np.diff(offsets)), pa.array(text_tokens(data, offsets, tokens, chunk))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *sizes], ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the lower-casing word BPE vocabulary, to plan budgets and find over-long texts."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_definition("word_bpe_49k.json"))
