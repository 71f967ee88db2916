"""Repair the turns of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of user and assistant turns. Turns can be kept, given another role or deleted,
and empty turns can be inserted. Each conversation is searched depth first by
branch and bound: an explicit stack of prefixes, a lower bound on the cost of
the turns still to come, the best repair found so far, and a table that drops
prefixes which reach the same point at no lower cost than an earlier one.
Branches are tried cheapest first and then in the order of their letters, so
the first repair of the least cost is also the first in alphabetical order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkcast.llm.blocks import release_memory

#: Cost of each edit; keeping is free. An unfinished text that isn't deleted adds ``UNFINISHED``.
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5

WHITE_SPACE = " \t\n\v\f\r"

#: Where a repaired conversation can stand: the roles that may follow, and where each leads.
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
_COMPLETE = ("", "a")

REPAIRED = """conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long,
    cost long, audit string, repaired array<struct<role: string, text: string>>"""


def _edits(code: str, state: str) -> Iterator[tuple[str, str, int]]:
    """Ways to deal with one turn: letter, state after it and cost."""
    yield "D", state, DELETE
    if code == "-":
        return
    role, extra = code.lower(), UNFINISHED * code.isupper()
    for other, after in _NEXT[state].items():
        if other == role:
            yield "K", after, extra
        elif other != "s":
            yield "R", after, REROLE + extra


def _inserts(state: str) -> list[tuple[str, str, int]]:
    return [("I", after, INSERT) for role, after in _NEXT[state].items() if role != "s"]


def _bounds(codes: str) -> list[dict[str, int]]:
    """For each turn and state, the least cost at which the turns from there on can be completed."""

    def with_inserts(costs: dict[str, float]) -> dict[str, int]:
        for _ in _NEXT:
            costs = {s: min([c, *(cost + costs[t] for _, t, cost in _inserts(s))]) for s, c in costs.items()}
        return costs

    bounds = [with_inserts({state: 0 if state in _COMPLETE else math.inf for state in _NEXT})]
    for code in reversed(codes):
        after = bounds[-1]
        bounds.append(with_inserts({s: min(cost + after[t] for _, t, cost in _edits(code, s)) for s in _NEXT}))
    return bounds[::-1]


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, of several the first in alphabetical order.

    ``codes`` has one character for each turn: the first letter of its role, in upper
    case if the text is unfinished, 'x' for roles that can't stay, '-' if it must go.
    """
    bounds = _bounds(codes)
    best, answer = math.inf, ""
    reached: dict[tuple[int, str], int] = {}
    path: list[str] = []
    stack = [(0, "", 0, 0, "")]
    while stack:
        at, state, cost, depth, letter = stack.pop()
        if cost + bounds[at][state] >= best or reached.get((at, state), math.inf) <= cost:
            continue
        reached[at, state] = cost
        path[max(depth - 1, 0) :] = letter
        if at == len(codes) and state in _COMPLETE:
            best, answer = cost, "".join(path)
            continue
        steps = [(x, at, *rest) for x, *rest in _inserts(state)]
        if at < len(codes):
            steps += [(x, at + 1, *rest) for x, *rest in _edits(codes[at], state)]
        ranked = sorted((cost + extra + bounds[to][after], x, to, after, cost + extra) for x, to, after, extra in steps)
        stack.extend((to, after, total, depth + 1, x) for _, x, to, after, total in reversed(ranked))
    return best, answer


class _Conversation:
    """Turns of one conversation as they arrive in order."""

    def __init__(self):
        self.turns, self.codes, self.numbers = [], [], []
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.distinct = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and (not self.numbers or turn != self.numbers[-1]):
            self.distinct += 1
            self.numbers[1:] = [turn]
        if self.turns and self.turns[-1][0][:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        code = role[:1] if role[:1] in ("s", "u", "a") else "x"
        self.codes.append({None: code, "truncated": code.upper()}.get(fault, "-"))
        self.turns.append((role, text))

    def repaired(self, audit: str) -> Iterator[dict]:
        turns, state = iter(self.turns), ""
        for letter in audit:
            role, text = next(turns) if letter != "I" else (None, "")
            if letter == "D":
                continue
            if letter != "K":
                role = "assistant" if state == "u" else "user"
            state = role[:1]
            yield {"role": role, "text": text}

    def result(self, conv_id, edits: Callable[[str], tuple[int, str]]) -> dict:
        cost, audit = edits("".join(self.codes))
        gaps = self.numbers[-1] - self.numbers[0] + 1 - self.distinct if self.numbers else 0
        return {"conv_id": conv_id, "gaps": gaps, **self.counts, "illegal": self.illegal, "cost": cost, "audit": audit, "repaired": list(self.repaired(audit))}


def repair_conversations(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in
    the order of ``turn``, nulls first, equal ones by role and text. A turn is
    ``blank`` without any character but white space, ``duplicate`` if role and text
    came before, ``truncated`` if the text doesn't end in ``.``, ``!`` or ``?``; the first
    that applies counts. ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles can't follow each other. ``audit`` has a letter for each
    edit: Keep, Rerole, Delete, Insert.

    A null role or text counts as one space and a null ``conv_id`` as a
    conversation. Other columns are left out. Conversations that only ``listed``
    names get zeros and no turns; without either, the result is empty. A
    conversation's repaired turns are one row, so it has to fit into memory once.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("nth", F.row_number().over(earlier))
    if listed is not None:
        bare = listed.select("conv_id").distinct().select("conv_id", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]))
        rows = rows.union(bare)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = lru_cache(10_000)(cheapest_edits)  # most conversations share a few patterns
        schema, current, conversation, done = None, None, None, []
        for batch in batches:
            schema = schema or pa.schema(
                [
                    batch.schema.field("conv_id"),
                    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string()),
                    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                ]
            )
            for conv_id, turn, role, text, nth in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or conv_id != current:
                    if conversation is not None:
                        done.append(conversation.result(current, edits))
                    current, conversation = conv_id, _Conversation()
                if nth is not None:
                    conversation.add(turn, role, text, nth > 1)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if conversation is not None:
            yield pa.RecordBatch.from_pylist([conversation.result(current, edits)], schema)
        release_memory()

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "nth")
    return ordered.mapInArrow(run, REPAIRED.format(kind=kind))
