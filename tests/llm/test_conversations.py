"""Conversation repair against a search over all lists of edits, on small made-up chats."""

from __future__ import annotations

import heapq
import random
import re
from itertools import count

import numpy as np
import pytest

from ledgerline.llm import conversation_repair as repair


def plain_edits(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, initials and result of the cheapest edits, by trying lists of edits in order of cost, then of their text."""
    faults, seen = [], set()
    for row in rows:
        text = row[1].strip(" \t\n\x0b\x0c\r")
        faults.append("must" if not text or row in seen else "cut" if text[-1] not in ".!?" else "")
        seen.add(row)
    queue, number, done = [(0, "", 0, "", "")], count(), set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out[1:]
        tail = (at, roles[-1:], len(roles) > 1)
        if tail in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(tail)
        add = lambda c, letter, i, role, text: heapq.heappush(queue, (cost + c, audit + letter, i, roles + role[:1], out + (f"\n{role}:{text}" if role else "")))
        if at < len(rows):
            (role, text), extra = rows[at], 5 * (faults[at] == "cut")
            add(2, "D", at + 1, "", "")
            if faults[at] != "must":
                if role in ("system", "user", "assistant"):
                    add(extra, "K", at + 1, role, text)
                for new in ("user", "assistant"):
                    add(1 + extra, "R", at + 1, new, text)
        for new in ("user", "assistant"):
            add(5, "I", at, new, "")


def chats() -> dict[int, list[tuple[int | None, str | None, str | None]]]:
    """Chats made up for the test, with odd rows."""
    rng = random.Random(3)
    texts = ["Hello there.", "Why?", "Because", "", " \n", "Fine!", "So it is. ", "No", None]
    made = {k: [(None if rng.random() < 0.1 else t + (rng.random() < 0.1), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                 rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for t in range(rng.randrange(1, 12))] for k in range(150)}
    made[200] = [(t, "user" if t % 2 == 0 else "assistant", f"Line {t}.") for t in range(3001)]
    return made


@pytest.fixture(scope="module")
def chat_rows(spark):
    rows = [(key, *row, "x") for key, own in chats().items() for row in own]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)


def test_repairs_are_the_cheapest(chat_rows):
    edits: dict[int, list] = {}
    for row in chat_rows.sparkSession.createDataFrame(repair.repair(chat_rows).collect()).collect():
        edits.setdefault(row.conv_id, []).append(row)
    initials = {name: letter for letter, name in repair.EDITS.items()}
    assert set(edits) == set(chats())
    for key, own in edits.items():
        own.sort(key=lambda row: row.place)
        assert [row.place for row in own] == list(range(len(own)))
        taken = [(row.role, row.text) for row in own if row.edit != "insert"]
        assert sorted(taken, key=str) == sorted([(role, text or "") for _, role, text in chats()[key]], key=str)
        result = "\n".join(f"{row.new_role}:{row.text}" for row in own if row.new_role)
        if len(own) < 100:
            assert (sum(row.cost for row in own), "".join(initials[row.edit] for row in own), result) == plain_edits([(role or "", text) for role, text in taken])
        else:  # the last question has no answer
            assert [row.edit for row in own] == ["keep"] * 3000 + ["delete"]


def test_summaries_follow_the_edits(chat_rows):
    import hashlib

    edits = repair.repair(chat_rows)
    want: dict[int, list] = {}
    for row in edits.collect():
        want.setdefault(row.conv_id, []).append(row)
    for row in repair.summarise(edits).collect():
        own = sorted(want[row.conv_id], key=lambda r: r.place)
        text = "\n".join(f"{r.new_role}:{r.text}" for r in own if r.new_role)
        turns = [r.turn for r in own if r.turn is not None]
        roles = [(r.role or " ")[:1] for r in own if r.edit != "insert"]
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert [row.blank, row.duplicate, row.truncated] == [sum(r.fault == fault for r in own) for fault in ("blank", "duplicate", "truncated")]
        assert row.cost == sum(r.cost for r in own) and len(row.audit) == len(own)


def test_empty_conversations(chat_rows):
    assert repair.summarise(repair.repair(chat_rows.limit(0))).count() == 0
    assert list(repair.cheapest_edits(np.empty(0, np.uint8))) == []
