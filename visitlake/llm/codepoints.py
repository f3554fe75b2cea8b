"""Many texts as one array of code points, so numpy works on whole batches."""

from __future__ import annotations

import numpy as np


def joined(texts: list[str], gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by ``gap`` zeros, and the start
    of each text, with the total length as a last entry."""
    sizes = np.fromiter((len(t) + gap for t in texts), np.int64, len(texts))
    points = np.frombuffer(("\0" * gap).join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.concatenate([[0], np.cumsum(sizes)])


def grams(points: np.ndarray, size: int, begun: np.ndarray | None = None, have: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``size`` code points from each position. ``begun``
    holds the hashes of the first ``have`` of them, if they are known."""
    n = max(0, len(points) - size + 1)
    out = np.zeros(n, np.uint64) if begun is None else begun[:n].copy()
    for i in range(have, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += points[i : i + n]
    return out
