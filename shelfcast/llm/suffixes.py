"""Deep-shallow suffix sorting of text windows, vectorised over all groups at once."""

from __future__ import annotations

import numpy as np

SHALLOW = 24  # bytes sorted by multikey quicksort before blind tries take over


def _split(order, group, key):
    """Sort by (group, key) and renumber the groups so that equal pairs stay together."""
    by = np.lexsort((key, group))
    order, group, key = order[by], group[by], key[by]
    new = np.ones(len(by), bool)
    new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
    return order, np.flatnonzero(new)[np.cumsum(new) - 1], by


def sort_suffixes(text: bytes, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns (order, leaf): ``order`` lists indexes into ``starts`` in text order and
    ``leaf`` gives, along that order, a number shared by exactly those suffixes that
    agree in all ``depth`` bytes. Every suffix must have ``depth`` bytes left.

    The first bytes are sorted by multikey quicksort with eight-byte characters.
    Groups that still agree then become blind tries: the first suffix of a group is
    its spine, the others are compared with it once and hang at the depth where
    they branch off, left or right of it; each branch is a smaller group of the
    next pass. A pass handles the tries of all groups, and common bytes are never
    read twice, so ``depth`` bounds the number of passes.
    """
    n = len(starts)
    view = np.ndarray((len(text) + 1,), "<u8", text + b"\0" * 16, strides=(1,))
    order, group = np.arange(n), np.zeros(n, np.int64)
    alive = np.arange(n)  # places in the order whose group has several members
    for at in range(0, min(SHALLOW, depth // 8 * 8), 8):
        word = view[starts[order[alive]] + at].byteswap()
        order[alive], spot, _ = _split(order[alive], group[alive], word)
        group[alive] = alive[spot]
        alive = _crowded(group, alive)
    known = np.full(n, min(SHALLOW, depth // 8 * 8))  # bytes on which a group agrees
    while len(alive):
        mine, spine = starts[order[alive]], starts[order[group[alive]]]
        shared, branch, side = _compare(view, mine, spine, known[alive], depth)
        key = np.where(side < 0, shared * 256 + branch, np.where(side > 0, (3 * depth - shared) * 256 + branch, depth * 256 + 256))
        order[alive], spot, by = _split(order[alive], group[alive], key)
        group[alive], known[alive] = alive[spot], shared[by] + 1
        alive = _crowded(group, alive[side[by] != 0])
    return order, group


def _crowded(group: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Those places of ``alive`` that share their group with another one."""
    own = group[alive]
    same = np.zeros(len(own) + 1, bool)
    same[1:-1] = own[1:] == own[:-1]
    return alive[same[1:] | same[:-1]]


def _compare(view, mine, spine, known, depth):
    """Common length with the spine, the byte that follows it, and the side (-1, 0, 1)."""
    shared, side = known.copy(), np.zeros(len(mine), np.int64)
    branch = np.zeros(len(mine), np.int64)
    open_ = np.flatnonzero(mine != spine)
    shared[mine == spine] = depth
    while len(open_):
        at = shared[open_]
        a, b = view[mine[open_] + at], view[spine[open_] + at]
        differ = a ^ b
        low = differ & (~differ + np.uint64(1))  # lowest differing bit lies in the first differing byte
        step = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        at = np.minimum(at + step, depth)
        shared[open_] = at
        ends = (differ != 0) & (at < depth)
        bits = (8 * step[ends]).astype(np.uint64)
        own, other = (a[ends] >> bits) & np.uint64(255), (b[ends] >> bits) & np.uint64(255)
        branch[open_[ends]] = own
        side[open_[ends]] = np.where(own < other, -1, 1)
        open_ = open_[~ends & (at < depth)]
    return shared, branch, side
