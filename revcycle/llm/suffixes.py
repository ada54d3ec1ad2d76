"""Suffix arrays of many short texts at once, with NumPy."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The positions of ``data`` sorted by the bytes that follow up to the end of their
    text, which ``end`` gives for each position; equal suffixes by position.

    Larsson and Sadakane's refinement: once suffixes are grouped by their first h bytes,
    the group of the suffix h further on sorts each group by 2h bytes. Suffixes that are
    alone in their group are done and not touched again."""
    n = len(data)
    at = np.arange(n)
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = (key << np.uint64(9)) | np.where(at + k < end, data[np.minimum(at + k, n - 1)].astype(np.uint64) + np.uint64(1), np.uint64(0))
    order, h = np.argsort(key, kind="stable"), 7
    group = np.empty(n, np.int64)  # of each suffix: where its group begins in the order
    new = np.flatnonzero(np.concatenate(([True], np.diff(key[order]) != 0)))
    group[order] = np.repeat(new, np.diff(np.append(new, n)))
    places, longest = np.arange(n), int((end - at).max(initial=0))
    while h < longest:
        sizes = np.diff(np.append(new, len(places)))
        places = places[np.repeat(sizes > 1, sizes)]
        if not len(places):
            break
        suffix = order[places]
        beyond = suffix + h
        after = np.where(beyond < end[suffix], group[np.minimum(beyond, n - 1)], -1)
        by = np.lexsort((after, group[suffix]))
        suffix, after = suffix[by], after[by]
        was = group[suffix]
        order[places] = suffix
        new = np.flatnonzero(np.concatenate(([True], (np.diff(was) != 0) | (np.diff(after) != 0))))
        group[suffix] = np.repeat(places[new], np.diff(np.append(new, len(places))))
        h *= 2
    return order


def common_prefixes(data: np.ndarray, first: np.ndarray, end: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each place in ``order`` how many bytes its suffix shares with the one before,
    up to ``depth``. ``first`` has the start of every text.

    Kasai's method: going through a text from left to right, a suffix shares at most one
    byte less with the one before it in order than the suffix to its left did. All texts
    are gone through side by side."""
    n = len(data)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    shared = np.zeros(n, np.int64)
    at, length = first.copy(), np.zeros(len(first), np.int64)
    while len(at):
        before = np.where(place[at] > 0, order[place[at] - 1], -1)
        length[before < 0] = 0
        going = np.flatnonzero(before >= 0)
        while len(going):
            a, b = at[going] + length[going], before[going] + length[going]
            same = (length[going] < depth) & (a < end[at[going]]) & (b < end[before[going]])
            same[same] = data[a[same]] == data[b[same]]
            going = going[same]
            length[going] += 1
        shared[place[at]] = length
        more = at + 1 < end[at]
        at, length = at[more] + 1, np.maximum(length[more] - 1, 0)
    return shared
