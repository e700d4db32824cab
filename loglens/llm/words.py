"""Words of whole texts as 64-bit hashes, a slice of many texts at a time.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lowered.
NULL texts have no words. Everything is NumPy over the Arrow text buffer, so
the cost is a few nanoseconds a byte.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
#: Bytes hashed at once: every worker keeps two tables of this many numbers.
HASHED_BYTES = 1 << 18
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits all depend on the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    codes[ord("A"): ord("Z") + 1] = codes[ord("a"): ord("z") + 1]
    codes[_SPACE] = 0
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = _byte_codes()
_POWERS: list[np.ndarray] = []


def release_memory() -> None:
    """Give back what this worker has freed; it otherwise keeps its peak, also while it is idle."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # not every C library has it
        ctypes.CDLL(None).malloc_trim(0)


def text_slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about ``size`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    ends = np.cumsum(_lengths(batch.column(text)))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def _lengths(column: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the start of each (with the total at the end)."""
    size = _lengths(column)
    data = "".join(x or "" for x in column.to_pylist()).encode()
    return np.frombuffer(data, dtype=np.uint8), np.concatenate(([0], np.cumsum(size)))


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the first word of each text (with the total at the end)."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(len(starts), np.int64),)
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edge = starts[:-1][starts[:-1] < len(data)]
    first[edge] = word[edge]
    last = word.copy()
    last[:-1] &= ~word[1:]
    closing = starts[1:][starts[1:] > 0] - 1
    last[closing] = word[closing]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return begin, end, np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; ``begin`` are the words' first bytes."""
    if not _POWERS:
        _POWERS.extend((_powers(_ODD, HASHED_BYTES), _powers(_INVERSE, HASHED_BYTES)))
    out = np.zeros(len(begin), dtype=np.uint64)
    for at in range(0, len(data), HASHED_BYTES):
        # A word that crosses the border is the sum of its parts, each at its own power.
        part = _CODES[data[at: at + HASHED_BYTES]] * _POWERS[0][: len(data) - at]
        lo, hi = np.searchsorted(begin, (at, at + len(part)))
        if lo and (hi == lo or begin[lo] > at):
            head = np.add.reduce(part[: begin[lo] - at if hi > lo else len(part)], keepdims=True)
            inside = int(at - begin[lo - 1])
            out[lo - 1: lo] += head * np.uint64(pow(_ODD, inside, 1 << 64))
        if hi > lo:
            offset = begin[lo:hi] - at
            out[lo:hi] = np.add.reduceat(part, offset) * _POWERS[1][offset]
    return mix64(out)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words start."""
    data, starts = joined(column)
    begin, _, first = word_spans(data, starts)
    return word_hashes(data, begin), first
