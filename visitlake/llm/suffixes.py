"""Sorting of suffixes in two stages, with the common prefixes of neighbours.

Only suffixes that are smaller than their successors are sorted directly. A scan
over the sorted order then places all others: the suffix before the smallest one
not yet visited is the next one in the bucket of its first byte.
"""

from __future__ import annotations

import numpy as np


def rising(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than their successors. The end of the text
    counts as smaller than any byte."""
    step = np.diff(text.astype(np.int16), append=-1)
    at = np.where(step != 0, np.arange(len(text)), len(text))
    # Equal bytes go the way of the next byte that differs.
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _by_content(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """``suffixes`` sorted by their first ``depth`` bytes."""
    padded = np.concatenate([text, np.zeros(max(depth, 8), np.uint8)])
    strings = lambda kind: np.ndarray(len(text), kind, padded, strides=(1,))
    # Eight bytes as a number tell most of them apart.
    start = strings(">u8")[suffixes].astype(np.uint64)
    turn = np.argsort(start, kind="stable")
    suffixes, start = suffixes[turn], start[turn]
    equal = np.concatenate([[False], start[1:] == start[:-1], [False]])
    rest = np.flatnonzero(equal[1:] | equal[:-1])
    suffixes[rest] = suffixes[rest][np.argsort(strings(f"S{depth}")[suffixes[rest]], kind="stable")]
    return suffixes


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` bytes."""
    n = len(text)
    small = rising(text)
    direct = _by_content(text, np.flatnonzero(small), depth)

    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    free = ends - sizes
    own = np.bincount(text[direct], minlength=256)
    order = np.empty(n, np.int64)
    # Smaller than its successor means at the end of the bucket.
    order[np.repeat(ends - np.cumsum(own), own) + np.arange(len(direct))] = direct

    def place_before(suffixes: np.ndarray) -> None:
        """Put the predecessors of ``suffixes`` that are still missing at the
        free places of their buckets."""
        found = suffixes[suffixes > 0] - 1
        found = found[~small[found]]
        first = text[found]
        turn = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        begin = np.cumsum(counts) - counts
        order[np.repeat(free - begin, counts) + np.arange(len(found))] = found[turn]
        free[:] += counts

    place_before(np.array([n]))
    for byte in np.flatnonzero(sizes):
        done = ends[byte] - sizes[byte]
        while done < free[byte]:
            done, begin = free[byte], done
            place_before(order[begin:done])
        place_before(order[done : ends[byte]])
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int, block: int = 1 << 16) -> np.ndarray:
    """How many bytes, ``depth`` at most, each suffix of ``order`` shares with the
    one before it; 0 for the first."""
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    shared = np.zeros(len(order), np.int64)
    for i in range(1, len(order), block):
        one, other = order[i : i + block], order[i - 1 : i - 1 + len(order[i : i + block])]
        differ = rows[one] != rows[other]
        shared[i : i + block] = np.where(differ.any(1), differ.argmax(1), depth)
    # Zeros after the end don't count.
    room = len(text) - order
    return np.minimum(shared, np.minimum(room, np.append(0, room[:-1])))
