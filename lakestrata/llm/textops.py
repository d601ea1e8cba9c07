"""Vectorised text helpers for code that runs on Arrow batches inside Spark tasks.

A batch's texts lie back to back in one UTF-8 buffer, so words of thousands of documents are found
and hashed with a few numpy passes instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one scramble)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


#: A number for each byte; in the second table capital letters count as small ones.
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


def powers(n: int) -> np.ndarray:
    """1, P, P², … for the odd multiplier P, modulo 2⁶⁴."""
    out = np.full(max(n, 1), _MULTIPLIER, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text (a longer text comes alone)."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(int(np.searchsorted(ends, before + most, side="right")), at + 1)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, back to back, and each text's bounds in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words (runs without ASCII white space) start, and the first word of each text."""
    ink = ~_SPACE[data]
    first = ink.copy()
    first[1:] &= ~ink[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = ink[heads]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, bounds)


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and the bounds of each text's words in that array."""
    data, bounds = text_bytes(column)
    starts, edges = word_starts(data, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), edges
    codes = (_LOWER_CODES if lower else _CODES)[data]
    codes[_SPACE[data]] = 0
    gaps = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.concatenate([np.zeros(starts[0], np.int64), np.repeat(starts, gaps)])
    codes *= powers(int(gaps.max(initial=1)) + int(starts[0]) + 1)[place]
    return mix(np.add.reduceat(codes, starts)), edges
