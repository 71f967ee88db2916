"""Vectorised work on texts inside Arrow tasks: words, rolling hashes, slices.

Texts of a batch are one byte array with row offsets, as Arrow stores them, so
splitting and hashing run as NumPy passes over whole batches. Hashes are
polynomials over 64-bit integers: the hash of any span follows from two prefix
sums, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class _Tables(list):
    """Tables that each process works out for itself; they don't travel with the functions that use them."""

    def __reduce__(self):
        return _Tables, ()


_powers = _Tables()


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """256 flags, true for the bytes outside the given inclusive spans."""
    table = np.ones(256, bool)
    for low, high in spans:
        table[low : high + 1] = False
    return table


#: Bytes of words separated by ASCII white space.
SPACED = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII digits and letters and any other character beyond ASCII.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values *= np.uint64(factor)
        values ^= values >> np.uint64(33)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1024)
        tables = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _powers[:] = tables
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values times powers; ``span_hash`` reads spans from them."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)``; equal content gives equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(values)
    spans = sums[width:] - sums[:-width]
    spans *= powers(len(spans))[1]
    spans += np.uint64(width)
    return mix(spans)


class Texts(NamedTuple):
    """Bytes of consecutive texts and where each begins; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    def byte_sums(self, lower: bool = False) -> np.ndarray:
        return prefix_sums((_LOWER_VALUES if lower else _BYTE_VALUES)[self.data])


class Words(NamedTuple):
    """Word spans in a ``Texts``; words ``first[i]:first[i + 1]`` are those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array) -> Texts:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string()).cast(pa.large_binary())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: Texts, inside: np.ndarray = SPACED) -> Words:
    """Find the maximal runs of bytes flagged in ``inside`` within each text."""
    data, offsets = texts
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    word = inside[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | border[1:-1]
    stops[:-1] &= ~word[1:] | border[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def word_hashes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word, of its bytes or of those with A-Z lower-cased."""
    return span_hash(texts.byte_sums(lower), words.starts, words.ends)


def word_windows(hashes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``width`` words that lies in one text."""
    owner = words.owner
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(owner[: len(owner) - width + 1] == owner[width - 1 :])
    return at, rolling(hashes, width)[at]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flags of the positions below ``size`` inside any span ``[start, end)``."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
