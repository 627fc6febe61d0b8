"""Conversation repair against a search through all edits, on conversations made up for the test."""

import hashlib
import heapq
import random
from collections import defaultdict

from ledgerline.llm.conversations import AFTER, FULL_ROLES, audit, digests, repaired

SCHEMA = "conv_id long, turn long, role string, text string, hash int, audit string"


def cheapest(turns):
    """Cost, letters and lines of the best edits, by trying all of them in order of cost."""
    heap, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, at, state, lines = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(turns) and state in (0, 3):
            return cost, edits, "\n".join(lines)
        for to, role in FULL_ROLES.items():
            if AFTER[state].get(role[0]) == to:
                heapq.heappush(heap, (cost + 3, edits + "I", at, to, (*lines, role + ":")))
                if at < len(turns) and turns[at][2] in ("sound", "cut off"):
                    more = 3 + 3 * (turns[at][2] == "cut off")
                    heapq.heappush(heap, (cost + more, edits + "R", at + 1, to, (*lines, f"{role}:{turns[at][1]}")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state, lines))
            if fault in ("sound", "cut off") and (role or "?")[0] in AFTER[state]:
                heapq.heappush(heap, (cost + 3 * (fault == "cut off"), edits + "K", at + 1, AFTER[state][role[0]], (*lines, f"{role}:{text}")))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
    turns, seen = [], set()
    for _, _, role, text in rows:
        end = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "repeated" if (role, text) in seen else "sound" if end in ".!?" else "cut off"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [r[1] for r in rows if r[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [(role or "?")[:1] for role, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits, text = cheapest(turns)
    counts = [sum(fault == kind for *_, fault in turns) for kind in ("blank", "repeated", "cut off")]
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest() if text else None)


def test_repair_finds_the_cheapest_edits(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "well", "", None, " \t", "Yes. "]
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 5, 9])):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            rows.append((conv, rng.choice([turn, turn, turn + 1, None]), role, rng.choice(texts)))
    rows += [(7, 1, "user", "Yes.")] * 30
    rows += [(200, i, ("user", "assistant")[i % 2], f"{i}{'.' * (i % 7 > 0)}") for i in range(25_000)]  # longer than a batch
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    audits = audit(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.join(digests(repaired(turns, audits)), "conv_id", "left").collect()}
    by_conv = defaultdict(list)
    for r in rows:
        by_conv[r[0]].append(r)
    assert found == {conv: expected(held) for conv, held in by_conv.items()}


def test_repaired_turns_in_order(spark):
    turns = spark.createDataFrame([("c", 2, "user", "And?"), ("c", 1, "user", "Hi."), (None, 5, "assistant", "Yes.")], "conv_id string, turn int, role string, text string")
    audits = audit(turns)
    assert {(r["conv_id"], r["cost"], r["audit"]) for r in audits.collect()} == {("c", 3, "KR"), (None, 3, "IK")}
    lines = sorted(tuple(r) for r in repaired(turns, audits).where("conv_id IS NOT NULL").collect())
    assert lines == [("c", 1, "user", "Hi."), ("c", 2, "assistant", "And?")]
    assert audit(turns.where("false")).count() == 0 and repaired(turns.where("false"), audits.where("false")).count() == 0
