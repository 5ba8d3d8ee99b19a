"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

#: Words of a shingle.
SIZE = 5

_RANDOM = np.random.default_rng(20_011)
_OF_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64)
_OF_BYTE[65:91] = _OF_BYTE[97:123]  # A to Z count as a to z
_OF_PLACE = _RANDOM.integers(1, 2**63, SIZE, np.uint64) | np.uint64(1)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(32))


def hash_words(raw: list[bytes], between: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts and where they start, and how many words come before each text ends.

    ``between`` tells for each byte whether it stands between words. Starts count
    from the first text, with one byte between texts.
    """
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    white = between[data]
    edges = np.diff(white.astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(raw), np.int64)
    lengths = ends - starts
    powers = np.full(lengths.max(), _STEP)
    powers[0] = 1
    powers = np.cumprod(powers)
    letters = np.flatnonzero(~white)
    begin = np.cumsum(lengths) - lengths
    within = np.arange(len(letters)) - np.repeat(begin, lengths)
    words = mix(np.add.reduceat(_OF_BYTE[data[letters]] * powers[within], begin) + lengths.astype(np.uint64))
    return words, starts, np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raw]))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text, in no order.

    Words stand between white space, A to Z in lower case. A text of fewer words
    than a shingle has one for all of them; NULL and blank texts have none.
    """
    words, _, ends = hash_words([(text or "").encode() for text in texts])
    bounds = np.concatenate([[0], ends])
    runs = np.zeros(max(len(words) - SIZE + 1, 0), np.uint64)
    for place in range(SIZE if len(runs) else 0):
        runs += words[place:len(runs) + place] * _OF_PLACE[place]
    runs = mix(runs)
    sets = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= SIZE:
            sets.append(np.unique(runs[first:last - SIZE + 1]))
        elif last > first:
            own = words[first:last] * _OF_PLACE[:last - first]
            sets.append(mix(own.sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
