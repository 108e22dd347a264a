"""Simple-8b coding: several small integers in each 64-bit word.

A word's top four bits select how many values it holds and how wide they are.
A value of more than 60 bits is an escape: its word holds a position in a list
of plain 64-bit values.  So every word can be decoded by itself, and all words
of one selector are decoded in one step.
"""

from __future__ import annotations

import numpy as np

#: Values per word and bits per value, by selector; selector 0 is the escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def choices(values: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs the most values from there on."""
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    large = np.flatnonzero(values >> np.uint64(53))
    bits[large] = np.where(values[large] >> np.uint64(60), 64, 60)
    selector = np.where(bits <= 60, len(COUNTS) - 1, 0).astype(np.int8)
    widest, held = bits, 1  # the widest of the ``held`` values from each position on
    for k in range(len(COUNTS) - 2, 0, -1):
        while held < COUNTS[k]:
            step = min(held, COUNTS[k] - held)
            widest, held = np.maximum(widest[:-step], widest[step:]), held + step
        fits = widest <= WIDTHS[k]
        if not fits.any():  # nor do more values in fewer bits
            break
        selector[:len(widest)][fits] = k
    return selector


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and escaped values of an array of unsigned 64-bit integers."""
    selector = choices(values)
    steps = COUNTS[selector].tolist()
    starts, at = [], 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k in np.unique(chosen):
        own = np.flatnonzero(chosen == k)
        if k == 0:
            words[own] |= np.arange(len(own), dtype=np.uint64)
        else:
            for place in range(COUNTS[k] if WIDTHS[k] else 0):
                words[own] |= values[starts[own] + place] << np.uint64(place * WIDTHS[k])
    return words, values[starts[chosen == 0]]


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values that :func:`encode` was given."""
    selector = (words >> np.uint64(60)).astype(np.int8)
    counts = COUNTS[selector]
    ends = np.cumsum(counts)
    values = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for k in np.unique(selector):
        own = selector == k
        begin, held = (ends - counts)[own], words[own] & np.uint64((1 << 60) - 1)
        if k == 0:
            values[begin] = escapes[held.astype(np.int64)]
        else:
            mask = np.uint64((1 << int(WIDTHS[k])) - 1)
            for place in range(COUNTS[k] if WIDTHS[k] else 0):
                values[begin + place] = (held >> np.uint64(place * WIDTHS[k])) & mask
    return values
