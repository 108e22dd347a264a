"""Words of many texts at once: bounds and 64-bit hashes as numpy arrays.

A batch of texts is one byte array with row bounds, as Arrow stores it.  A
word is a longest run of word bytes inside one row.  Hashes are taken from
prefix sums, so no step loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 4 << 20
#: Words are hashed in blocks of about this many bytes.
HASH_BYTES = 1 << 20
MIX_1, MIX_2, MIX_3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
BASE = 0x2545F4914F6CDD1B
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words in text order: their row, byte bounds (end exclusive) and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_2
    values = (values ^ (values >> np.uint64(27))) * MIX_3
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * MIX_1)


def word_bytes(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to words."""
    mask = np.ones(256, dtype=bool)
    mask[list(separators)] = False
    return mask


#: Words between white space, and words of ASCII letters, digits and non-ASCII characters.
SPACED = word_bytes(b"\t\n\x0b\x0c\r ")
ALPHANUMERIC = word_bytes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row bounds)`` of consecutive texts; null counts as empty.

    A text longer than ``size`` forms a group of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def run_bounds(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses a row bound."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.concatenate([[False], inside[:-1]])
    before[bounds[:-1][bounds[:-1] < len(inside)]] = False
    after = np.concatenate([inside[1:], [False]])
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, which must be in order and not overlap."""
    out = np.zeros(len(start), dtype=np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + HASH_BYTES, "right")))
        low, high = int(start[first]), int(end[last - 1])
        up, down = powers(BASE, high - low + 1), powers(BASE_INVERSE, high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data[low:high]] * up[:-1], out=sums[1:])
        s, e = start[first:last] - low, end[first:last] - low
        out[first:last] = mixed((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64) * MIX_1)
        first = last
    return out


def find_words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray = SPACED) -> Words:
    start, end = run_bounds(kind[data], bounds)
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(row, start, end, span_hashes(data, start, end))


def text_hash(word: str) -> np.uint64:
    """The hash that :func:`find_words` gives to ``word``."""
    data = np.frombuffer(word.encode(), np.uint8)
    return span_hashes(data, np.array([0]), np.array([len(data)]))[0]


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many true bytes each row has."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
