"""Repairs against a shortest-path search over all edits. The conversations are made up."""

import heapq
import random

from pyspark.sql import functions as F

from ledgerlens.llm import conversation_repair


def brute_repair(rows):
    """Cost and edits by Dijkstra over ``(turns read, last role)``; rows are ``(role, fault)``."""
    done, heap = set(), [(0, "", 0, "")]
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        follows = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", at, follows))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(heap, (cost + 2, edits + "R", at + 1, follows))
                if role == follows or (role == "s" and last == ""):
                    heapq.heappush(heap, (cost, edits + "K", at + 1, role))


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        words = (text or "").strip(" \t\n\v\f\r")
        found.append((role[0], "blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else ""))
        seen.add((role, text))
    return found


def test_repairs_equal_brute_force(spark):
    r = random.Random(3)
    conversations = {i: sorted((j, r.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                                r.choice(["Yes.", "No", "", " \n", f"{j}?", f"{j}!", f"{j} and"])) for j in range(r.randint(1, 18)))
                     for i in range(400)}
    conversations[1000] = [(j, "user", f"{j}.") for j in range(3000)]
    rows = [(i, *turn, "clash") for i, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(5)
    got = {row.conv_id: row for row in conversation_repair.repair_conversations(turns).collect()}
    assert set(got) == set(conversations)
    for i, turns in conversations.items():
        found = faults(turns)
        assert (got[i].cost, got[i].audit) == brute_repair(found)
        kinds = [fault for _, fault in found]
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        pairs = [a[0] + b[0] for a, b in zip(found, found[1:])]
        assert got[i].illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        roles = [turn.role for turn in got[i].repaired]
        assert roles == ["system"] * (roles[:1] == ["system"]) + ["user", "assistant"] * (len(roles) // 2)
        kept = [t.text for t, e in zip(got[i].repaired, got[i].audit.replace("D", "")) if e != "I"]
        assert kept == [t[2] for t, e in zip(turns, got[i].audit.replace("I", "")) if e != "D"]


def test_odd_conversations(spark):
    rows = [(1, None, "user", "Last?"), (1, 4, "assistant", "Yes."), (1, 9, None, "Ok."),
            (2, None, None, None), (None, 1, "user", "Who?"), (None, 1, "user", "Who?"),
            (3, 7, "system", "Be kind."), (3, 7, "system", "Be kind.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {row.conv_id: row for row in conversation_repair.repair_conversations(turns).collect()}
    summary = {i: (row.gaps, row.blank, row.duplicate, row.audit, [tuple(t) for t in row.repaired]) for i, row in got.items()}
    assert summary == {
        1: (4, 0, 0, "KKD", [("user", "Last?"), ("assistant", "Yes.")]),
        2: (0, 1, 0, "D", []),
        3: (0, 0, 1, "DD", []),
        None: (0, 0, 1, "KDI", [("user", "Who?"), ("assistant", "")])}
    assert conversation_repair.repair_conversations(turns.where(F.lit(False))).count() == 0
