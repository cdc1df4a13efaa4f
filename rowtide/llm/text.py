"""Vectorised word and shingle hashing of Arrow text columns, for use inside tasks."""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Returns freed memory to the system, where the C library can.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: None)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Keeps the first 0 to 8 bytes of a little-endian word.
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_LONG_WORD = 4096


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler; works on any uint64 array."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def utf8_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``slice_bytes``.

    Nulls are empty texts.  A single text is never cut, so a longer one makes
    a slice of its own.  After the last one, the worker gives back the memory
    that it needed, as Spark keeps workers for later stages.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last
    pa.default_memory_pool().release_unused()
    _trim(0)


def load8(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, as little-endian integers; needs 8 bytes of padding."""
    return np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))[at]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the index of each text's first word.

    Words are runs of bytes other than space and the controls 9 to 13; they
    end where a text ends.  The second array has one more entry than there
    are texts.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    padded = np.concatenate([_LOWER[data], np.zeros(8, np.uint8)])
    word = np.concatenate([[False], ~_SPACE[data], [False]])
    first = word[1:-1] & ~word[:-2]
    last = word[1:-1] & ~word[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] |= word[edges + 1]
    last[edges - 1] |= word[edges]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    h = mix((load8(padded, starts) & _MASKS[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    more, at = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD)), 8
    while len(more):
        part = load8(padded, starts[more] + at) & _MASKS[np.minimum(lengths[more] - at, 8)]
        h[more] = mix(h[more] * np.uint64(0x9E3779B97F4A7C15) + part)
        at += 8
        more = more[lengths[more] > at]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        whole = padded[starts[i] : starts[i] + lengths[i]].tobytes()
        h[i] = int.from_bytes(hashlib.blake2b(whole, digest_size=8).digest(), "little")
    return h, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and each text's first one.

    A text with fewer words, but at least one, has its whole sequence as a
    single shingle.
    """
    counts = np.diff(first_word)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(first_word), np.int64)
    rolled = np.zeros(len(words), np.uint64)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(min(size, len(words))):
        rolled[: len(words) - k] += words[k:] * weights[k]
    keep = np.ones(len(words), bool)
    for k in range(1, size):
        tail = first_word[1:] - k
        keep[tail[counts >= k]] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        run = words[first_word[i] : first_word[i + 1]]
        rolled[first_word[i]] = (run * weights[: len(run)]).sum(dtype=np.uint64) + np.uint64(len(run))
        keep[first_word[i]] = True
    ends = np.concatenate([[0], np.cumsum(keep)])
    return mix(rolled[keep]), ends[first_word]
