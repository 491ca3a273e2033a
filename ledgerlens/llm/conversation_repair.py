"""Cheapest repair of broken conversations, by the method of the Four Russians.

A conversation should be empty, or an optional system turn followed by pairs of a user and an
assistant turn. Every turn is a symbol (its role, and whether it is cut off or must go), and the
cheapest repair from some turn on depends only on what came before it: nothing, a system turn, a user
turn or an assistant turn. These four costs, less the smallest of them, take only a few different
values, so a table lists for each of them and for every block of ``BLOCK`` symbols which costs hold
before the block. A conversation is read from its end, one lookup a block. Each block is then opened
once more to choose its edits, from the first turn on, so equally cheap repairs are always told apart
in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DELETE_COST, CHANGE_COST, INSERT_COST, CUT_OFF_COST = 3, 2, 2, 1
BLOCK = 4
SPACE = " \t\n\v\f\r"

#: What came before: nothing, a system, a user or an assistant turn. An inserted or changed turn
#: has the role that may follow.
_FOLLOWS = (2, 2, 3, 2)
_ROLE_OF = {1: "system", 2: "user", 3: "assistant"}
#: The state after a turn that keeps its role, by role and state before; others are not allowed.
_KEEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "": {}}
_SYMBOLS = [(role, cut_off) for role in _KEEPS for cut_off in (False, True)] + [None]
_MUST_GO = len(_SYMBOLS) - 1
_LEGAL = {"su", "ua", "au"}


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in range(3):
        costs = [min(own, INSERT_COST + costs[_FOLLOWS[state]]) for state, own in enumerate(costs)]
    return tuple(costs)


_END = _with_inserts([0, float("inf"), float("inf"), 0])


def _choices(symbol: int, state: int, after: tuple) -> list[tuple]:
    """``cost to the end, edit, next state`` of what may happen to a turn."""
    found = [(DELETE_COST + after[state], "D", state)]
    if symbol != _MUST_GO:
        role, cut_off = _SYMBOLS[symbol]
        follows = _FOLLOWS[state]
        found.append((CHANGE_COST + CUT_OFF_COST * cut_off + after[follows], "R", follows))
        if state in _KEEPS[role]:
            follows = _KEEPS[role][state]
            found.append((CUT_OFF_COST * cut_off + after[follows], "K", follows))
    return found


def _edits(symbol: int, after: tuple) -> list[tuple[str, int]]:
    """The edits up to and including a turn, and the state behind it, for each state before it:
    the cheapest, and of those the first by alphabet."""
    before = _with_inserts([min(_choices(symbol, state, after))[0] for state in range(4)])
    found = []
    for start in range(4):
        state, letters = start, ""
        while not letters or letters[-1] == "I":
            insert = (INSERT_COST + before[_FOLLOWS[state]], "I", _FOLLOWS[state])
            _, letter, state = min([*_choices(symbol, state, after), insert])
            letters += letter
        found.append((letters, state))
    return found


@cache
def _tables() -> tuple:
    """All normalised costs that occur; for each and every symbol the costs before it, what they
    rise by and the edits; and the same costs and rises for every block."""
    known, order = {_END: 0}, [_END]
    steps, rises, edits = [], [], []
    for after in order:
        steps.append([]), rises.append([]), edits.append([])
        for symbol in range(len(_SYMBOLS)):
            before = _with_inserts([min(_choices(symbol, state, after))[0] for state in range(4)])
            least = min(before)
            normal = tuple(cost - least for cost in before)
            if normal not in known:
                known[normal] = len(order)
                order.append(normal)
            steps[-1].append(known[normal]), rises[-1].append(int(least))
            edits[-1].append(_edits(symbol, after))
    one, rise = np.array(steps), np.array(rises)
    costs = np.arange(len(order))[:, None]
    total = np.zeros((len(order), 1), np.int64)
    for _ in range(BLOCK):  # one more symbol in front of each block
        costs, total = (
            np.concatenate([one[costs, symbol] for symbol in range(len(_SYMBOLS))], 1),
            np.concatenate([total + rise[costs, symbol] for symbol in range(len(_SYMBOLS))], 1))
    return order, steps, rises, edits, costs.tolist(), total.tolist()


def cheapest_edits(symbols: list[int]) -> tuple[int, list[str], str]:
    """The cost of the cheapest repair, the edits up to and including each turn, and the inserts
    behind the last one."""
    order, steps, rises, edits, block_steps, block_rises = _tables()
    cost, costs, behind = 0, 0, []
    starts = range(0, len(symbols), BLOCK)
    for at in reversed(starts):
        behind.append(costs)
        block = symbols[at:at + BLOCK]
        if len(block) == BLOCK:
            name = 0
            for symbol in block:
                name = name * len(_SYMBOLS) + symbol
            cost, costs = cost + block_rises[costs][name], block_steps[costs][name]
        else:
            for symbol in reversed(block):
                cost, costs = cost + rises[costs][symbol], steps[costs][symbol]
    cost, state, letters = cost + int(order[costs][0]), 0, []
    for at in starts:
        inner = [behind.pop()]
        block = symbols[at:at + BLOCK]
        for symbol in reversed(block[1:]):
            inner.append(steps[inner[-1]][symbol])
        for symbol in block:
            edit, state = edits[inner.pop()][symbol][state]
            letters.append(edit)
    return cost, letters, {1: "II", 2: "I"}.get(state, "")


def _repair(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    seen, symbols, faults = set(), [], [0, 0, 0]
    for role, text in zip(roles, texts):
        end = text.rstrip(SPACE)[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        initial = role[:1] if role[:1] in _KEEPS else ""
        symbols.append(_MUST_GO if fault in (0, 1) else _SYMBOLS.index((initial, fault == 2)))
    cost, edits, last = cheapest_edits(symbols)
    state, repaired = 0, []
    for letters, role, text in zip([*edits, last], [*roles, ""], [*texts, ""]):
        for letter in letters:
            if letter == "K":
                state = _KEEPS[role[:1]][state]
            elif letter != "D":
                state = _FOLLOWS[state]
            if letter != "D":
                repaired.append((role if letter == "K" else _ROLE_OF[state], "" if letter == "I" else text))
    numbers = {turn for turn in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[:1] + b[:1] not in _LEGAL for a, b in zip(roles, roles[1:]))
    return gaps, *faults, illegal, cost, "".join(edits) + last, repaired


_RESULT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired array<struct<role string, text string>>")
_RESULT_TYPES = dict(zip(
    ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"),
    [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for turns in batch.column("turns"):
            turn, role, text = (turns.values.field(i).to_pylist() for i in range(3))
            results.append(_repair(turn, [x or "" for x in role], [x or "" for x in text]))
        columns = list(zip(*results)) or [()] * len(_RESULT_TYPES)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(
                pa.array([[dict(role=r, text=t) for r, t in turns] for turns in column] if name == "repaired" else column, kind)
                for column, (name, kind) in zip(columns, _RESULT_TYPES.items()))], ["conv_id", *_RESULT_TYPES])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, text)``, with its faults and its
    cheapest repair.

    Turns are taken by number (null first), then role, then text. ``blank`` counts turns without a
    word, ``duplicate`` those whose role and text came before, ``truncated`` those that end without
    ``.``, ``!`` or ``?``; each turn counts for the first of these alone. ``illegal`` counts neighbours
    whose roles may not follow each other, ``gaps`` the missing numbers between the first and the last.

    ``audit`` names the edits: D deletes a turn (blank and duplicate ones must go), R makes it a user's
    or an assistant's, I inserts an empty one, K keeps it. ``repaired`` lists the turns that result. Of
    equally cheap repairs the one whose edits come first by alphabet is taken. A null role or text is
    empty; rows without a conv_id form one conversation. Other columns are ignored.

    A conversation is one row here, as in the result: its texts have to fit into one task.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(_RESULT)])
    listed = F.collect_list(F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(listed).alias("turns"))
            .mapInArrow(_repaired, schema))
