"""Vectorised text handling inside tasks: Arrow string columns as flat byte arrays, words and word hashes.

All functions work on a whole batch of texts at once.  A batch is one array of
UTF-8 bytes plus the offset at which each text begins, so a step costs a few
NumPy passes over the bytes, whatever the number of texts.

Hashes are 64-bit polynomials over a random byte table, modulo 2**64.  Equal
input gives equal hashes in every task and every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240607)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)

#: White space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Everything below 0x80 but digits and letters.
NON_ALPHANUMERIC = np.zeros(256, bool)
NON_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its values; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, all other bytes as they are."""
    return _LOWER[data]


def slices(offsets: np.ndarray, size: int):
    """Ranges of texts that hold about ``size`` bytes together; a longer text is a range of its own."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES):
    """Start and end byte of every word, and for each text the number of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, np.int8)
    np.logical_not(separators[data], out=inside[1:-1].view(bool))
    change = np.diff(inside)
    starts, ends = change[:-1] == 1, change[1:] == -1
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    cut = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]  # two texts meet without white space
    starts[cut], ends[cut - 1] = True, True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_POWERS: dict[int, np.ndarray] = {}


def powers(n: int, base: np.uint64) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64; the longest table so far is kept for the next call."""
    out = _POWERS.get(int(base))
    if out is None or len(out) < n:
        out = np.full(max(n, 1 << 16), base, np.uint64)
        out[0] = 1
        _POWERS[int(base)] = out = np.multiply.accumulate(out)
    return out[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """A hash of the bytes in each span [start, end)."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data), _BASE), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(len(data) + 1, _BASE_INVERSE)[starts])


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values (fewer than ``n``: none)."""
    out, done, part, length, base, left = None, 0, hashes, 1, _BASE, n
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    while left:
        if left & 1:
            if out is None:
                out, done = part, length
            else:
                size = len(hashes) - done - length + 1
                out = out[:size] * base + part[done:done + size]
                done += length
        left >>= 1
        if left:
            size = len(part) - length
            part = part[:size] * base + part[length:length + size]
            base, length = np.uint64(int(base)**2 % 2**64), 2 * length
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def winnowed(grams: np.ndarray, least: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """Places of the grams that are the least in some valid window; ``least`` is their sliding minimum."""
    padded = np.full(len(least) + 2 * (width - 1), ~np.uint64(0))
    padded[width - 1:width - 1 + len(least)][valid] = ~least[valid]
    return np.flatnonzero(~sliding_min(padded, width) == grams)


def within(first: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which runs of ``n`` words lie in one text, by the number of their first word."""
    ok = np.ones(max(total - n + 1, 0), bool)
    for back in range(1, n):
        at = first[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def covered(marks: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a marked run of ``n``; marks[i] is for the run that begins at word i."""
    change = np.zeros(total + 1, np.int64)
    at = np.flatnonzero(marks)
    change[at] += 1
    np.subtract.at(change, at + n, 1)
    return np.cumsum(change[:-1]) > 0


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, start + length), one range after the other."""
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def _word_end(data: np.ndarray, at: int, end: int, separators: np.ndarray) -> int:
    """The first separator at or behind ``at``, or ``end``."""
    step = 256
    while at < end:
        found = np.flatnonzero(separators[data[at:min(at + step, end)]])
        if len(found):
            return at + int(found[0])
        at, step = at + step, 2 * step
    return end


def word_runs(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, size: int = 2 << 20, overlap: int = 0):
    """The words of all texts, about ``size`` bytes at a time, so that memory doesn't follow the longest text.

    Yields the range of texts, their bytes, the start and end of every word, the
    number of each text's first word, and how many words came before.  A text of
    more than ``size`` bytes comes in several runs, cut between words; each but
    its first begins with the last ``overlap`` words of the one before.
    """
    for a, b in slices(offsets, size):
        begin, end = int(offsets[a]), int(offsets[b])
        if end - begin <= size:
            yield a, b, data[begin:end], *words(data[begin:end], offsets[a:b + 1] - begin, separators), 0
            continue
        stop, known = begin, 0
        while stop < end:
            stop = _word_end(data, stop + size, end, separators)
            starts, ends, first = words(data[begin:stop], np.array([0, stop - begin]), separators)
            yield a, b, data[begin:stop], starts, ends, first, known
            known = min(overlap, len(starts))
            begin = begin + int(starts[-known]) if known else stop
