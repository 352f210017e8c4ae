"""Deep-shallow ordering of suffixes, on numpy arrays inside a task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SHALLOW = 24


def split_groups(order: np.ndarray, head: np.ndarray, keys: np.ndarray, part: np.ndarray) -> None:
    """Sort the places ``part`` of ``order`` by key within their groups, and mark new group heads."""
    group = np.cumsum(head)[part]
    by = np.lexsort((keys, group))
    order[part], keys, group = order[part][by], keys[by], group[by]
    head[part[1:]] |= (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])


def open_places(head: np.ndarray) -> np.ndarray:
    """Places of groups that hold more than one suffix."""
    alone = head & np.append(head[1:], True)
    return np.flatnonzero(~alone)


def order_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns the order and which places begin a new string.  ``data`` reaches ``depth`` bytes
    beyond each start.  The first ``SHALLOW`` bytes are sorted by multikey quicksort, eight bytes
    a key and only within groups that are still tied.  Blind tries order the rest: each node
    skips to the first byte in which its suffixes differ, and branches there; the nodes of all
    tries on one level are handled together.
    """
    order, head = np.arange(len(starts)), np.zeros(len(starts), bool)
    head[:1] = True
    shallow = min(SHALLOW, (depth - 1) // 8 * 8)
    words = np.ndarray((max(len(data) - 7, 0),), ">u8", np.ascontiguousarray(data), strides=(1,))
    for at in range(0, shallow, 8):
        part = open_places(head)
        split_groups(order, head, words[starts[order[part]] + at].astype(np.uint64), part)
    rest = sliding_window_view(data, depth - shallow)
    part = open_places(head)
    while len(part):
        first = np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))[part]
        own = rest[starts[order[part]] + shallow]
        differs = own != rest[starts[order[first]] + shallow]
        common = np.where(differs.any(1), differs.argmax(1), depth - shallow)
        heads = np.flatnonzero(head[part])
        skip = np.repeat(np.minimum.reduceat(common, heads), np.diff(np.append(heads, len(part))))
        open_ = skip < depth - shallow
        part, own, skip = part[open_], own[open_], skip[open_]
        if not len(part):
            break
        split_groups(order, head, own[np.arange(len(part)), skip], part)
        alone = head & np.append(head[1:], True)
        part = part[~alone[part]]
    return order, head
