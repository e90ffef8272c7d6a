"""Similar sets within one block by a signature tree.

Each set becomes a bitmap over the items that at least two sets of the block hold; other items cannot
be shared.  A node of the tree holds the OR of its children's bitmaps and the range of their sizes.
Pairs of nodes are followed from the root down, and a pair is left as soon as the items both nodes
hold are too few for any two of their sets to be alike.  At the leaves the number of shared items is
exact, so nothing has to be checked again.
"""

from __future__ import annotations

import numpy as np

FANOUT = 4
# Bitmap words compared at once.
WORDS_AT_ONCE = 1 << 20


def _bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """One row of 64-bit words for each set; bits stand for items that several sets hold."""
    items, place, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    bit = (np.cumsum(shared) - 1)[place]
    kept = shared[place]
    owner, bit = np.repeat(np.arange(len(sets)), sizes)[kept], bit[kept]
    words = 1 + int(shared.sum()) // 64
    out = np.zeros(len(sets) * words, dtype=np.uint64)
    np.bitwise_or.at(out, owner * words + bit // 64, np.uint64(1) << (bit % 64).astype(np.uint64))
    return out.reshape(len(sets), words)


def _shared_bits(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    step = max(1, WORDS_AT_ONCE // a.shape[1])
    parts = [np.bitwise_count(a[left[i : i + step]] & b[right[i : i + step]]).sum(axis=1, dtype=np.int64) for i in range(0, len(left), step)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of sets that share ``percent`` of their union or more.

    Sets are arrays of distinct numbers; an empty one is like nothing.
    """
    sizes = np.array([len(one) for one in sets], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    if len(order) < 2:
        return order[:0], order[:0]
    low = high = sizes[order]
    levels = [(_bitmaps([sets[i] for i in order], low), low, high)]
    while len(levels[-1][1]) > 1:
        bits, low, high = levels[-1]
        first = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_or.reduceat(bits, first), np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)))

    a = b = np.zeros(1, dtype=np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        bits, low, high = levels[depth]
        near = 100 * np.minimum(high[a], high[b]) >= percent * np.maximum(low[a], low[b])
        a, b = a[near], b[near]
        most = np.minimum(_shared_bits(bits, bits, a, b), np.minimum(high[a], high[b]))
        alike = (100 + percent) * most >= percent * (low[a] + low[b])
        a, b = a[alike], b[alike]
        if depth:
            child = np.arange(FANOUT)
            a, b = (
                np.repeat(a * FANOUT, FANOUT**2) + np.tile(np.repeat(child, FANOUT), len(a)),
                np.repeat(b * FANOUT, FANOUT**2) + np.tile(child, FANOUT * len(b)),
            )
            # Each pair once; a set is not paired with itself.
            real = (b < len(levels[depth - 1][1])) & ((a < b) if depth == 1 else (a <= b))
            a, b = a[real], b[real]
    return order[a], order[b]


def group_places(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each of ``n`` places reaches over the pairs ``a``, ``b``."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        step = label.copy()
        np.minimum.at(step, a, least)
        np.minimum.at(step, b, least)
        np.minimum.at(step, label[a], least)
        np.minimum.at(step, label[b], least)
        step = step[step]
        if (step == label).all():
            return label
        label = step
