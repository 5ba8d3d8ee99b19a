"""Suffix arrays by two-stage sorting, for strings compared over a bounded depth."""

from __future__ import annotations

import numpy as np

END = 0


def _sorted_starts(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes from each, of which ``words`` holds eight from every place.

    Only starts that are still equal are compared by their next eight bytes.
    """
    starts = starts.copy()
    tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, depth, 8):
        if not len(tied):
            break
        own = starts[tied]
        word = words[own + at].astype(np.uint64)
        order = np.lexsort((word, group))
        word = word[order]
        starts[tied] = own[order]
        group = np.cumsum(np.append(True, (word[1:] != word[:-1]) | (group[1:] != group[:-1]))) - 1
        more = np.bincount(group)[group] > 1
        tied, group = tied[more], group[more]
    return starts


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` (bytes), sorted by ``depth`` bytes at least.

    Only suffixes that are smaller than their successor are compared. All others
    follow from scanning the buckets of first bytes in order: a suffix comes as
    early in its bucket as the suffix after it comes overall. Places take four bytes
    each, so ``data`` must be shorter than 2 GB.
    """
    data = np.append(data, np.uint8(END))
    n = len(data)
    padded = np.concatenate([data, np.full(depth + 8, END, np.uint8)])
    words = np.ndarray((n + depth,), ">u8", padded, strides=(1,))
    # Whether the next byte that differs is greater. Ends are sorted by hand.
    change = np.diff(data.astype(np.int16))
    last = np.minimum.accumulate(np.where(change != 0, np.arange(n - 1, dtype=np.int32), np.int32(n - 1))[::-1])[::-1]
    smaller = np.concatenate([np.append(change, 1)[last] > 0, [True]])
    del change, last
    by_hand = np.flatnonzero(smaller).astype(np.int32)
    by_hand = by_hand[np.argsort(data[by_hand], kind="stable")]
    edges = np.searchsorted(data[by_hand], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        values, at = np.unique(first[order], return_index=True)
        for value, part in zip(values.tolist(), np.split(before[order], at[1:])):
            induced[value].append(part)

    for byte in range(256):
        done = 0
        while done < len(induced[byte]):
            found = induced[byte][done]
            done += 1
            result.append(found)
            induce(found)
        own = by_hand[edges[byte]:edges[byte + 1]]
        if len(own):
            own = _sorted_starts(words, own, depth)
            result.append(own)
            induce(own)
    induced.clear()
    order = np.concatenate(result)
    return order[order < n - 1]


def repeated_starts(data: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """Which bytes start a string of ``length`` bytes that starts elsewhere in ``data`` too.

    ``room`` holds how many bytes each position has left in its own text.
    """
    order = suffix_array(data, length)
    order = order[room[order] >= length]
    padded = np.concatenate([data, np.full(length, END, np.uint8)])
    view = np.ndarray((len(data),), f"V{length}", padded, strides=(1,))
    same = np.zeros(len(order), bool)
    # Neighbours whose common prefix reaches the length, compared in slices to save memory.
    for start in range(0, len(order) - 1, 20_000):
        a, b = order[start:start + 20_000], order[start + 1:start + 20_001]
        a = a[:len(b)]
        same[start + 1:start + 1 + len(b)] = view[a] == view[b]
    starts = np.zeros(len(data), bool)
    starts[order[same | np.append(same[1:], False)]] = True
    return starts
