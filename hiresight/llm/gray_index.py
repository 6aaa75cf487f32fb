"""Links between close 64-bit patterns, found in a hierarchical index.

The patterns of a group lie in Gray order, so neighbours differ in few bits.
Every eight of them form a node that keeps the bits they all share; every
eight nodes form a node above.  Two nodes whose shared bits already differ in
too many places are skipped with all that lies below them.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
PIECE = 1 << 14


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]``; ``root`` stays flat."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (flat := root[root]).tobytes() != root.tobytes():
            root[:] = flat


def _uniform(root: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The set that all leaves of each node are in, or -1."""
    low, high = np.minimum.reduceat(root, starts), np.maximum.reduceat(root, starts)
    return np.where(low == high, low, -1)


def spanning_links(group: np.ndarray, pattern: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within ``max_distance`` bits connect.

    ``group`` is sorted; ``pattern`` is unsigned, in Gray order within a group.
    Only pairs of the same group count.  Returns index pairs, fewer than there
    are patterns, however many pairs are close.
    """
    n = len(group)
    root = np.arange(n)
    if n < 2:
        return root[:0], root[:0]
    # Levels from the leaves up to one node for each group: first leaf, shared bits, their values, first child.
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    size = np.diff(np.r_[first, n])
    place = np.arange(n) - np.repeat(first, size)
    levels = [(np.arange(n), np.full(n, ~np.uint64(0)), pattern, np.arange(n + 1))]
    span = 1
    while span < size.max():
        span *= FAN_OUT
        starts = np.flatnonzero(place % span == 0)
        ones, zeros = np.bitwise_and.reduceat(pattern, starts), np.bitwise_or.reduceat(pattern, starts)
        levels.append((starts, ~(ones ^ zeros), ones, np.r_[np.searchsorted(levels[-1][0], starts), len(levels[-1][0])]))
    near = np.flatnonzero((group[1:] == group[:-1]) & (np.bitwise_count(pattern[1:] ^ pattern[:-1]) <= max_distance))
    _merge(root, near, near + 1)

    top = np.flatnonzero(size > 1)
    stack = [(len(levels) - 1, top, top)]
    sets, fresh = [_uniform(root, level[0]) for level in levels], True
    while stack:
        at, a, b = stack.pop()
        if len(a) > PIECE:
            stack += [(at, a[i:i + PIECE], b[i:i + PIECE]) for i in range(0, len(a), PIECE)]
            continue
        if not fresh:
            sets, fresh = [_uniform(root, level[0]) for level in levels], True
        keep = (sets[at][a] < 0) | (sets[at][a] != sets[at][b])  # else all below is connected already
        a, b = a[keep], b[keep]
        if at == 0:
            linked = np.bitwise_count(pattern[a] ^ pattern[b]) <= max_distance
            if linked.any():
                _merge(root, a[linked], b[linked])
                fresh = False
            continue
        below, child = levels[at - 1], levels[at][3]
        wide, high = child[b + 1] - child[b], child[a + 1] - child[a]
        count = wide * high
        which = np.repeat(np.arange(len(a)), count)
        cell = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        x, y = child[a][which] + cell // wide[which], child[b][which] + cell % wide[which]
        shared = below[1][x] & below[1][y]
        keep = (np.bitwise_count((below[2][x] ^ below[2][y]) & shared) <= max_distance) & ((x < y) | ((x == y) & (at > 1)))
        if keep.any():
            stack.append((at - 1, x[keep], y[keep]))
    ends = np.flatnonzero(root != np.arange(n))
    return ends, root[ends]
