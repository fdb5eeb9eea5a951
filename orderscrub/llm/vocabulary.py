"""A tokenizer applied word by word: every distinct word is tokenized once per worker and then looked up.

A corpus repeats its words far more often than it brings new ones, so the
library's work grows with the vocabulary instead of the text.  This is exact
for tokenizers that never join tokens across the start of white space, which
holds for the byte-level and word-end BPE files this package is used with.
"""

from __future__ import annotations

import os

import numpy as np

from orderscrub.llm.arrays import expand, span_hashes

#: Table slots for direct look-up; words that share a slot are found by binary search.
_SLOTS = 1 << 21

#: Words kept by a worker before it starts anew.  This bounds memory and doesn't change results.
_MOST_WORDS = 3_000_000


class WordTokens:
    """Token ids of words, remembered between batches."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(1, np.uint64)  # in order of arrival; entry 0 stands for no word
        self.begins = np.zeros(2, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.order = np.zeros(1, np.int64)
        self.slots = np.zeros(_SLOTS, np.int32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The entry of each word data[start:end]; new words are tokenized."""
        if len(self.hashes) > _MOST_WORDS:
            self._forget()
        hashes = span_hashes(data, starts, ends)
        hashes[hashes == 0] = 1
        entries = self.slots[hashes & np.uint64(_SLOTS - 1)].astype(np.int64)
        rest = np.flatnonzero(self.hashes[entries] != hashes)
        if len(rest):
            values, example, where = np.unique(hashes[rest], return_index=True, return_inverse=True)
            at = np.searchsorted(self.hashes, values, sorter=self.order)
            found = self.order[np.minimum(at, len(self.order) - 1)]
            new = np.flatnonzero(self.hashes[found] != values)
            if len(new):
                found[new] = len(self.hashes) + np.arange(len(new))
                picked = rest[example[new]]
                self._add(values[new], data, starts[picked], ends[picked])
            entries[rest] = found[where]
        return entries

    def _add(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        self.slots[hashes & np.uint64(_SLOTS - 1)] = len(self.hashes) + np.arange(len(hashes))
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])
        self.hashes, self.ids = np.concatenate([self.hashes, hashes]), np.concatenate([self.ids, flat])
        self.order = np.argsort(self.hashes, kind="stable")

    def counts(self, entries: np.ndarray) -> np.ndarray:
        """Tokens of each entry."""
        return self.begins[entries + 1] - self.begins[entries]

    def tokens(self, entries: np.ndarray) -> np.ndarray:
        """The ids of all entries, one after the other."""
        return self.ids[expand(self.begins[entries], self.counts(entries))]


_LOADED: dict[int, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The worker's own instance for a tokenizer definition (the text of its .json file)."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED[key] = WordTokens(definition)
    return _LOADED[key]


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's .json file; the folder defaults to the environment variable TOKENIZER_DIR.

    The driver reads it and sends it along, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
