"""Encode a word too long to hold at once, window by window.

Pieces that come from joining the best pair first stand in a text exactly if
every two neighbours do so by themselves.  Two encodings of overlapping
windows can therefore change over at any piece that both have, and the result
is that of the whole word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

OVERLAP_PIECES = 64


def encode_in_windows(encode: Callable[[int, int], tuple[np.ndarray, np.ndarray]], size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ids of the pieces of a word of ``size`` units.

    ``encode(a, b)`` gives those of the part from ``a`` to ``b``.  Each window
    begins some pieces before the last one's end, and further back if the two
    have no piece in common.
    """
    done: list[tuple[np.ndarray, np.ndarray]] = []
    end = min(window, size)
    start, ids = encode(0, end)
    while end < size:
        end, overlap = min(end + window, size), OVERLAP_PIECES
        while True:
            if overlap >= len(start) and done:
                start, ids = (np.concatenate(x) for x in zip(done.pop(), (start, ids)))
                continue
            first = max(0, len(start) - overlap)
            next_start, next_ids = encode(int(start[first]), end)
            _, mine, others = np.intersect1d(start[first:], next_start, assume_unique=True, return_indices=True)
            same = np.flatnonzero(ids[first:][mine] == next_ids[others])
            if len(same) or not first:
                break
            overlap *= 4
        if len(same):
            change = first + mine[same[0]]
            done.append((start[:change], ids[:change]))
            start, ids = next_start[others[same[0]]:], next_ids[others[same[0]]:]
        else:  # the new window begins where the word does
            start, ids = next_start, next_ids
    return tuple(np.concatenate(x) for x in zip(*done, (start, ids)))
