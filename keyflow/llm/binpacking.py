"""Fill as few bins as possible, given how many items there are of each length.

Branch and bound over whole bins: the largest remaining item is placed with a
filling of the space beside it that no other filling dominates, as often as the
counts allow.  Fillings come in order of waste.  A branch ends when its waste
leaves no room for fewer bins than the best known packing, which starts as a
best-fit packing.  The work depends on the capacity, not on how many items
there are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Pattern = tuple[tuple[int, ...], int]

#: Bins tried before the search settles for the best packing found.
EFFORT = 1_500
#: Fillings tried beside one item.
BRANCHES = 3


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing: each item, largest first, goes where it leaves the least space."""
    by_space: dict[int, list[Pattern]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            space = next((s for s in range(length, capacity + 1) if by_space.get(s)), None)
            if space is None:
                each = capacity // length
                bins, rest = divmod(left, each)
                if bins:
                    by_space[capacity - each * length].append(((length,) * each, bins))
                if rest:
                    by_space[capacity - rest * length].append(((length,) * rest, 1))
                break
            items, times = by_space[space].pop()
            used = min(times, left)
            by_space[space - length].append(((*items, length), used))
            if times > used:
                by_space[space].append((items, times - used))
            left -= used
    return [p for patterns in by_space.values() for p in patterns]


def fillings(space: int, counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``space``, least waste first.

    Large spaces take the largest items that fit until three more can fill the
    rest.  A filling is dominated when one of its items could be exchanged for a
    larger one, or another added, without exceeding the space.
    """
    counts = counts.copy()
    taken: list[int] = []
    available = np.flatnonzero(counts[:space + 1])
    while len(available) and space > 3 * available[-1]:
        item = int(available[-1])
        taken.append(item)
        counts[item] -= 1
        space -= item
        available = np.flatnonzero(counts[:space + 1])
    if not len(available):
        yield tuple(taken)
        return
    one = (counts[:space + 1] > 0).astype(np.float32)
    two = np.convolve(one, one)[:space + 1]
    three = np.convolve(two > 0, one)[:space + 1]
    for total in np.flatnonzero(one + two + three)[::-1]:
        waste = space - int(total)
        if waste >= available[0]:
            return
        for found in exact(int(total), counts):
            if not (waste and any((counts[x + 1:x + waste + 1] > 0).any() for x in found)):
                yield (*taken, *found)


def exact(total: int, counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """One, two and three items of ``total`` length together, the largest possible ones of each number."""
    if counts[total] > 0:
        yield (total,)
    if pair := two_items(total, total, counts):
        yield pair
    for item in np.flatnonzero(counts[:total - 1])[::-1]:
        if 3 * item < total:
            return
        counts[item] -= 1
        pair = two_items(total - int(item), int(item), counts)
        counts[item] += 1
        if pair:
            yield (int(item), *pair)
            return


def two_items(total: int, largest: int, counts: np.ndarray) -> tuple[int, int] | None:
    first = np.arange(min(largest, total - 1), (total - 1) // 2, -1)
    fits = (counts[first] > 0) & (counts[total - first] > (2 * first == total))
    return (x := int(first[np.argmax(fits)]), total - x) if fits.any() else None


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins needed.

    For every length t up to half the capacity: items beyond ``capacity - t``
    share a bin with nothing of length t or more, other items beyond half of it
    need a bin each, and what these leave free is filled with the items between.
    """
    lengths = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    half, t = capacity // 2, np.arange(1, capacity // 2 + 1)
    alone, paired = number[-1] - number[capacity - t], number[capacity - t] - number[half]
    free = paired * capacity - (total[capacity - t] - total[half])
    middle = total[half] - total[t - 1]
    return max(-(-int(total[-1]) // capacity), int((alone + paired + np.maximum(0, -(-(middle - free) // capacity))).max()))


def pack(counts: np.ndarray, capacity: int, effort: int = EFFORT) -> list[Pattern]:
    """``(item lengths, number of such bins)`` that hold all items; ``counts[n]`` items have length n."""
    best = best_fit(counts, capacity)
    lengths = np.arange(capacity + 1)
    total = int((counts * lengths).sum())
    size = lambda patterns: sum(times for _, times in patterns)
    fewest, bins = least_bins(counts, capacity), size(best)

    def steps(left: np.ndarray) -> Iterator[tuple[int, ...]]:
        largest = int(np.flatnonzero(left)[-1])
        beside = left.copy()
        beside[largest] -= 1
        found = fillings(capacity - largest, beside)
        return ((largest, *x) for x, _ in zip(found, range(BRANCHES), strict=False))

    path: list[tuple[np.ndarray, int, Iterator[tuple[int, ...]], Pattern | None]] = []
    if bins > fewest:
        path.append((counts.copy(), 0, steps(counts), None))
    while path and bins > fewest and effort:
        effort -= 1
        left, waste, options, _ = path[-1]
        items = next(options, None)
        if items is None:
            path.pop()
            continue
        uses = Counter(items)
        times = min(int(left[x]) // n for x, n in uses.items())
        left, waste = left.copy(), waste + times * (capacity - sum(items))
        for x, n in uses.items():
            left[x] -= times * n
        if waste > (bins - 1) * capacity - total:
            continue
        if left.any():
            path.append((left, waste, steps(left), (items, times)))
        else:
            best = [p[3] for p in path if p[3]] + [(items, times)]
            bins = size(best)
    return best
