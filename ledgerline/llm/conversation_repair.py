"""Repair of chat logs: the cheapest edits that make turns alternate again.

A sound conversation is empty, or an optional system message followed by one or
more pairs of a user's message and the assistant's answer. Each message of a log
is kept, given another role or deleted, and empty messages may be added. Blank and
repeated messages must go; a message that breaks off is expensive to keep.

The cheapest edits come from a dynamic programme over the messages of a
conversation, last to first. Storing what it costs to finish from every state
after every message would take memory in proportion to the texts' number, so only
every ``sqrt(n)``-th vector of costs is stored, and the block between two of them
is computed again when the edits are written out, first to last.

Conversations stream through their task: first a few bytes on each message, from
which the edits follow, then the messages themselves. No task ever holds the texts
of a conversation. What it does hold is 17 bytes a message.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
FAULTS = (None, "blank", "duplicate", "truncated")
_BLANK, _DUPLICATE, _TRUNCATED = 1, 2, 3
KEEP, REROLE, DELETE, INSERT = "KRDI"
EDITS = {KEEP: "keep", REROLE: "rerole", DELETE: "delete", INSERT: "insert"}
#: Costs of the edits, and of keeping a message that breaks off.
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
KEEP_TRUNCATED = 5

# States by what stands before: nothing, the system message, a user's message, a finished pair.
_START, _SYSTEM, _USER, _PAIR = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _PAIR, (_PAIR, "u"): _USER}
#: The role that an added or changed message takes in each state, and the state after it.
_WANTED = {_START: ("user", _USER), _SYSTEM: ("user", _USER), _USER: ("assistant", _PAIR), _PAIR: ("user", _USER)}
_ROLES = " sua"

Costs = tuple[int, int, int, int]


def _ways(state: int, code: int, after: Costs) -> Iterator[tuple[int, str, int]]:
    """Cost until the end, edit and next state of each way to deal with a message; code: its role and fault."""
    role, fault = _ROLES[code // 4], code % 4
    yield COST[DELETE] + after[state], DELETE, state
    if fault not in (_BLANK, _DUPLICATE):
        extra = KEEP_TRUNCATED if fault == _TRUNCATED else 0
        if (to := _NEXT.get((state, role))) is not None:
            yield COST[KEEP] + extra + after[to], KEEP, to
        to = _WANTED[state][1]
        yield COST[REROLE] + extra + after[to], REROLE, to


def _with_added(costs: list[int]) -> Costs:
    """Costs if messages may also be added first. More than two never help."""
    for _ in range(2):
        costs = [min(own, COST[INSERT] + costs[_WANTED[state][1]]) for state, own in enumerate(costs)]
    return tuple(costs)


def _before(code: int, after: Costs, known: dict) -> Costs:
    """Costs from each state on before a message, given those after it. Differences repeat, so they are looked up."""
    least = min(after)
    key = code, *(x - least for x in after)
    if key not in known:
        known[key] = _with_added([min(way[0] for way in _ways(state, code, key[1:])) for state in range(4)])
    return tuple(x + least for x in known[key])


#: Costs after the last message: it must end with nothing or with a finished pair.
_END = _with_added([0, 10**9, 10**9, 0])


def cheapest_edits(codes: np.ndarray, known: dict | None = None) -> Iterator[tuple[str, int, int]]:
    """Edit, its cost and the state before it, first to last; of equally cheap lists the least in ASCII order.

    ``codes`` has four times the role (its place in `` sua``) plus the fault of each message.
    """
    known = {} if known is None else known
    block = isqrt(len(codes)) + 1
    stored, costs = {len(codes): _END}, _END
    for i in range(len(codes) - 1, -1, -1):
        costs = _before(int(codes[i]), costs, known)
        if i % block == 0:
            stored[i] = costs
    state = _START
    for begin in range(0, len(codes) + 1, block):
        end = min(begin + block, len(codes))
        vectors = [stored[end]]
        for i in range(end - 1, begin - 1, -1):
            vectors.append(_before(int(codes[i]), vectors[-1], known))
        vectors.reverse()
        for i in range(begin, end + (end == len(codes))):
            now = vectors[i - begin]
            while True:
                ways = [(COST[INSERT] + now[_WANTED[state][1]], INSERT, _WANTED[state][1])]
                if i < len(codes):
                    ways += _ways(state, int(codes[i]), vectors[i - begin + 1])
                elif state in (_START, _PAIR):
                    break
                _, edit, to = min((way for way in ways if way[0] == now[state]), key=lambda way: way[1])
                left = now if edit == INSERT else vectors[i - begin + 1]
                yield edit, now[state] - left[to], state
                state = to
                if edit != INSERT:
                    break
        if end == len(codes):
            return


def _codes(roles: bytearray, faults: bytearray, digests: bytearray) -> np.ndarray:
    """Each message's role and first fault; a message is a duplicate if an equal one came before."""
    codes, fault = np.frombuffer(bytes(roles), np.uint8), np.frombuffer(bytes(faults), np.uint8).copy()
    again = np.ones(len(codes), bool)
    again[np.unique(np.frombuffer(bytes(digests), "V16"), return_index=True)[1]] = False
    fault[again & (fault != _BLANK)] = _DUPLICATE
    return codes * 4 + fault


_TEXTS = [(name, pa.string()) for name in ("role", "new_role", "text", "fault", "edit")]


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of the conversations of a task, for messages sorted by conversation, in brief before in full."""
    known: dict = {}
    roles, faults, digests = bytearray(), bytearray(), bytearray()
    edits, codes, place, at = iter(()), np.empty(0, np.uint8), 0, 0
    for batch in batches:
        out: list[tuple] = []
        columns = [column.to_pylist() for column in batch.columns]
        for key, full, turn, role, text, role_code, fault, digest in zip(*columns):
            if not full:
                if edits is not None:  # the first message of another conversation
                    roles, faults, digests, edits = bytearray(), bytearray(), bytearray(), None
                roles.append(role_code)
                faults.append(fault)
                digests += digest
                continue
            if edits is None:
                codes = _codes(roles, faults, digests)
                edits, place, at = cheapest_edits(codes, known), 0, 0
            for edit, cost, state in edits:
                new_role = role if edit in (KEEP, DELETE) else _WANTED[state][0]
                own = edit != INSERT
                out.append((key, place, turn if own else None, role if own else None, new_role if edit != DELETE else None,
                            text if own else "", FAULTS[codes[at] % 4] if own else None, EDITS[edit], cost))
                place += 1
                if own:
                    at += 1
                    break
            if at == len(codes):  # what must be added after the last message
                for _, cost, state in edits:
                    out.append((key, place, None, None, _WANTED[state][0], "", None, EDITS[INSERT], cost))
                    place += 1
        if out:
            yield _batch(out, [("key", batch.schema.field(0).type), ("place", pa.int64()), ("turn", batch.schema.field(2).type), *_TEXTS, ("cost", pa.int64())])


def repair(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that repair each conversation, one row each.

    Messages are taken by ``turn``, NULL first, and at equal turns by role. Columns:
    ``key``, ``place`` (from 0), ``turn``, ``role`` and ``text`` as they were (NULL and empty for
    added messages), ``new_role`` (NULL for deleted ones), ``fault`` (blank, duplicate,
    truncated or NULL), ``edit`` (keep, rerole, delete, insert) and ``cost``. The repaired
    conversation is what has a ``new_role``, by ``place``.

    NULL texts count as empty, hence as blank; a NULL or unknown role fits nowhere. Rows with a
    NULL key are one conversation. Other columns are dropped; an empty table gives no rows.
    """
    rows = messages.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                           F.coalesce(F.col(text), F.lit("")).alias("text"))
    trimmed = F.rtrim("text", F.lit(WHITE))
    initial = F.coalesce(F.instr(F.lit(_ROLES), F.substring("role", 1, 1)), F.lit(1))
    fault = (F.when(trimmed == "", _BLANK).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), _TRUNCATED).otherwise(0))
    digest = F.unhex(F.md5(F.concat_ws("\0", F.coalesce("role", F.lit("\0")), "text")))
    rows = rows.withColumn("digest", digest)
    # Twice each: in brief for the search, then in full for the edits.
    brief = F.struct(F.lit(False).alias("full"), F.lit(None).cast("string").alias("text"),
                     F.greatest(initial - 1, F.lit(0)).cast("byte").alias("role_code"), fault.cast("byte").alias("fault"))
    full = F.struct(F.lit(True).alias("full"), F.col("text"), F.lit(None).cast("byte").alias("role_code"), F.lit(None).cast("byte").alias("fault"))
    twice = rows.repartition("key").select("key", "turn", "role", "digest", F.explode(F.array(brief, full)).alias("part"))
    streamed = twice.sortWithinPartitions("key", "part.full", "turn", "role", "digest").select(
        "key", "part.full", "turn", "role", "part.text", "part.role_code", "part.fault", "digest")
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    return streamed.mapInArrow(_repair, f"key {kinds['key']}, place long, turn {kinds['turn']}, role string, new_role string, text string, "
                                        "fault string, edit string, cost long").withColumnRenamed("key", key)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation of a task, from its edits in order."""
    fields: list[tuple[str, pa.DataType]] = []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            fields[:] = [("key", batch.schema.field(0).type), *((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
            yield from zip(*(column.to_pylist() for column in batch.columns))

    letters = {name: letter for letter, name in EDITS.items()}
    done: list[tuple] = []
    for key, edits in groupby(rows(), key=lambda row: row[0]):
        counts, cost, illegal, before, joint = dict.fromkeys(FAULTS[1:], 0), 0, 0, None, b""
        audit, digest = bytearray(), hashlib.sha256()
        least = most = last = None
        turns = 0
        for _, turn, role, new_role, text, fault, edit, own_cost in edits:
            audit += letters[edit].encode()
            cost += own_cost
            if edit != EDITS[INSERT]:
                initial = (role or " ")[0]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if fault:
                    counts[fault] += 1
                if turn is not None:
                    turns += turn != last
                    least, most, last = turn if least is None else least, turn, turn
            if new_role is not None:
                digest.update(joint + f"{new_role}:{text}".encode())
                joint = b"\n"
        gaps = 0 if least is None else most - least + 1 - turns
        done.append((key, gaps, *counts.values(), illegal, cost, audit.decode(), digest.hexdigest()))
        if len(done) == 1000:
            yield _batch(done, fields)
            done = []
    if done:
        yield _batch(done, fields)


def summarise(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that :func:`repair` returns, for integer turns.

    ``gaps`` (turns missing between the first and the last), messages by fault, ``illegal``
    (neighbours before the repair that may not follow each other), the total ``cost``, ``audit``
    (initials of all edits in order) and ``repaired_sha256`` of the repaired conversation,
    written as lines ``role:text``.

    It reads the rows as ``repair`` leaves them, each conversation in one piece and in order, so
    that a digest takes no further shuffle. Don't write or sort them in between.
    """
    key = repaired.columns[0]
    rows = repaired.select(F.col(key).alias("key"), "turn", "role", "new_role", "text", "fault", "edit", "cost")
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return rows.mapInArrow(_report, f"key {repaired.schema[0].dataType.simpleString()}, {counts}, audit string, repaired_sha256 string") \
        .withColumnRenamed("key", key)
