"""What the corpus operators must return, computed plainly over small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WHITE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def measures(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated runs of three."""
    text = text or ""
    words = WHITE_WORD.findall(text)
    lines = [line for line in text.split("\n") if WHITE_WORD.search(line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def contamination(text: str | None, items: list[tuple], span: int = 13) -> tuple[int, int, list[str]]:
    """Words, words inside passages of items, and the items found, sorted."""
    words = LETTER_WORD.findall(lower(text))
    hit, found = set(), set()
    for item, item_text in items:
        own = LETTER_WORD.findall(lower(item_text))
        n = min(span, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def shingles(text: str | None, n: int = 5) -> set[tuple]:
    words = WHITE_WORD.findall(lower(text))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """Least id that each text reaches over links of similarity 0.75 or more."""
    sets = {key: shingles(text) for key, text in texts.items()}
    holders = defaultdict(set)
    for key, own in sets.items():
        for shingle in own:
            holders[shingle].add(key)
    root = {key: key for key in texts}

    def find(key: int) -> int:
        while root[key] != key:
            key = root[key]
        return key

    for key, own in sets.items():
        for other, common in Counter(o for shingle in own for o in holders[shingle] if o < key).items():
            if 100 * common >= 75 * (len(own) + len(sets[other]) - common):
                a, b = find(key), find(other)
                root[max(a, b)] = min(a, b)
    return {key: find(key) for key in texts}


def without_repeats(texts: dict[int, str | None], length: int) -> dict[int, list[bool]]:
    """For each byte of each text, whether a string of ``length`` bytes over it starts elsewhere too."""
    raw = {key: (text or "").encode() for key, text in texts.items()}
    starts = Counter(data[i:i + length] for data in raw.values() for i in range(len(data) - length + 1))
    gone = {}
    for key, data in raw.items():
        flags = [False] * len(data)
        until = 0
        for i in range(len(data)):
            if i + length <= len(data) and starts[data[i:i + length]] > 1:
                until = i + length
            flags[i] = i < until
        gone[key] = flags
    return gone
