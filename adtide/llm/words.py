"""Words of many texts at once, as arrays.

Texts reach Python as Arrow columns.  A slice of them is one run of UTF-8 bytes,
in which numpy finds the words (runs of anything but ASCII white space, with A-Z
lower-cased) and hashes each to 64 bits, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is a slice of its own.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Alternative separators: every ASCII character but letters.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2 ** 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_powers = {}


@dataclass
class Words:
    """Words of a slice of texts: bytes, word bounds, text of each word, hashes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray  # words per text
    sums: np.ndarray  # running hash sums, from which parts of words are hashed

    def part_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to each end."""
        return span_hashes(self.sums, starts, ends)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalising step of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if size == SLICE_BYTES + 1:
            _powers[int(base)] = table
    return table[:n]


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Running sums of 64-bit codes, from which any span can be hashed."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(_STEP, len(codes)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span; equal spans have equal hashes wherever they lie."""
    hashes = (sums[ends] - sums[starts]) * _power_table(_STEP_BACK, len(sums))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def as_text(column: pa.Array) -> pa.Array:
    """A string column without nulls (null becomes empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset at which each begins and ends."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of up to ``limit`` bytes of text (one row at least)."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def find_words(texts: pa.Array, separators: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of a slice of texts from :func:`as_text`."""
    data, bounds = text_bytes(texts)
    n = len(data)
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(bounds, starts, "right") - 1
    lowered = _LOWER[data]
    sums = running_sums(_BYTE_CODES[lowered])
    words = Words(lowered, starts, ends, text, starts, np.bincount(text, minlength=len(texts)), sums)
    words.hashes = words.part_hashes(starts, ends)
    return words


def ragged(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column: ``counts`` consecutive values for each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
