"""Whole-column text hashing in numpy: words and word runs of an Arrow column, without a loop per word.

Memory stays bounded: text is hashed in pieces cut at white space, and batches
are taken apart into slices of a few megabytes of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_PIECE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

# White space as jobs count words: space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES[LOWER]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of a common 64-bit hash)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end and each row's offsets in them; a null row is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str | int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of ``column``, and at least one row."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) < n:
        size = max(n, _PIECE_BYTES + 4096)
        _cache["up"], _cache["down"] = _powers(size, _MULTIPLIER), _powers(size, _INVERSE)
    return _cache["up"], _cache["down"]


def word_hashes(data: np.ndarray, offsets: np.ndarray, *, fold_case: bool = True,
                is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each row's offsets into them.

    A word is a longest run of bytes for which ``is_gap`` is false.  With
    ``fold_case`` the letters A-Z hash as a-z.
    """
    codes = _LOWER_CODES if fold_case else _BYTE_CODES
    hashes, places = [], []
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    low = 0
    while low < len(data):
        high = low + _PIECE_BYTES
        while high < len(data) and not is_gap[data[high]]:
            step = np.flatnonzero(is_gap[data[high:high + 4096]])
            high += int(step[0]) if len(step) else 4096
        high = min(high, len(data))
        piece = data[low:high]
        word = ~is_gap[piece]
        first = word.copy()
        first[1:] &= ~word[:-1] | row_start[low + 1:high]
        last = word.copy()
        last[:-1] &= ~word[1:] | row_start[low + 1:high]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _power_tables(len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * up[:len(piece)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        places.append(first + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def runs(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``length`` words within a row, and each row's offsets into them.

    A row with fewer words gives one run of all its words; a row without words none.
    """
    counts = np.diff(offsets)
    n_runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n_runs)])
    rows = np.repeat(np.arange(len(counts)), n_runs)
    at = np.arange(out_offsets[-1]) - out_offsets[rows] + offsets[rows]
    size = np.minimum(counts, length)[rows]
    out = size.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    short = size.min(initial=length) < length
    for k in range(length):
        grown = out * np.uint64(_MULTIPLIER) + padded[at + k]
        out = np.where(k < size, grown, out) if short else grown
    return mix(out), out_offsets


def span_hasher(words: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the words from each start up to each end, at the same cost for any length."""
    up, down = _power_tables(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes in rising order, and the rows' offsets into them."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    ends = np.cumsum([0, *map(len, parts)])
    return (np.concatenate(parts) if parts else hashes[:0]), ends


def signed(h: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed type that Spark stores."""
    return h.view(np.int64)
