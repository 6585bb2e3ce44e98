"""Suffix arrays by prefix doubling, and permuted common prefixes.

Suffixes are sorted by their first eight letters.  Those that are still equal are sorted
by the ranks of what follows, so each pass doubles the letters that count.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte string in order.  Its last letter is 0, which
    occurs once."""
    n, width = len(text), 8
    padded = np.concatenate((text, np.zeros(width, np.uint8)))
    keys = np.ndarray((n,), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    order, rank = np.empty(n, np.int64), np.empty(n, np.int64)
    slots = starts = np.arange(n)  # places of the order that are open, and their suffixes
    while len(slots):
        by = np.argsort(keys)
        starts, keys = starts[by], keys[by]
        new = np.append(True, keys[1:] != keys[:-1])
        order[slots] = starts
        # Equal suffixes have the rank of the first of them.
        rank[starts] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        equal = ~(new & np.append(new[1:], True))
        slots, starts = slots[equal], starts[equal]
        keys = rank[starts] * n + rank[starts + width]
        width *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, breaks: np.ndarray, limit: int) -> np.ndarray:
    """For each place of a byte string, how many letters its suffix has in common with
    the suffix before it in order: exact below ``limit``, and ``limit`` less the
    distance from the break before at least where there are more.

    Where the letters in front of both suffixes are equal too, the length is one less
    than that of the place before; only the other places and ``breaks`` are compared."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    compared = np.ones(n, bool)
    inner = before[1:] > 0
    compared[1:][inner] = text[:-1][inner] != text[before[1:][inner] - 1]
    compared[breaks] = True
    at = np.flatnonzero(compared)
    lengths = np.zeros(len(at), np.int64)
    # Past the end both strings differ: the end mark occurs once.
    padded = np.concatenate((text, np.zeros(limit + 16, np.uint8)))
    words = np.ndarray((n + limit + 8,), "<u8", padded.tobytes(), strides=(1,))
    live = np.flatnonzero(before[at] >= 0)
    for step in range(0, limit, 8):
        differ = words[at[live] + step] ^ words[before[at[live]] + step]
        lowest = differ & (~differ + np.uint64(1))
        lengths[live] = step + np.where(
            differ > 0, np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)) // 8, 8)
        live = live[differ == 0]
    start = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    found = np.zeros(n, np.int64)
    found[at] = lengths
    return found[start] - (np.arange(n) - start)
