"""Repair of conversations: cheapest edits that make user and assistant take turns.

A sound conversation may begin with a system turn and then has pairs of a user and an
assistant turn; the first letter of a role decides. Turns can have faults: they are blank,
repeat an earlier turn (same role and text), or are cut off (no ``.``, ``!`` or ``?`` at
the end). Edits and their costs are: keep a turn (K, 0), give it the role of user or
assistant (R, 3), delete it (D, 4), insert an empty one (I, 3). Blank and repeated turns
must go; a turn that is cut off and stays costs 3 more. Among the cheapest edits, those
whose letters come first in ASCII order are taken.

The roles and faults of a conversation make up its signature, a letter for each turn.
Conversations that end alike share the nodes of an automaton for their common endings:
signatures are sorted from the end, and only the nodes before the ending shared with the
last one are new. A node holds, for each state of the grammar, what the rest of the
conversation costs and the edit that this begins with, so both are found once for all
conversations.

A long conversation is read by several tasks, each giving a piece of its signature. Only
its repaired text passes through one task, in order and a batch at a time.

Turns go by ``turn`` (nulls first), then by role and text, where a hash decides between
long texts that begin alike. Null texts are blank, and a null role is none. A null
``conv_id`` is a conversation of its own. Repeated rows are repeated turns. An empty table
gives no conversations, and other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

ROLES = "sua"
SOUND, BLANK, REPEATED, CUT_OFF = range(4)
#: States of the grammar: at the start, after a system, a user and an assistant turn. For each, the state after a turn of a role.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
INSERTED = (2, 2, 3, 2)
FULL_ROLES = {2: "user", 3: "assistant"}
LEGAL = np.array([[a + b in ("su", "ua", "au") for b in "sua?"] for a in "sua?"])
WHITE = " \t\n\x0b\x0c\r"

#: Per state: the cost of the rest, its first edit and the state after that edit.
Node = tuple[tuple[int, str, int], ...]
END: Node = ((0, "", 0), (6, "I", 2), (3, "I", 3), (0, "", 3))


@cache
def before(role: str, fault: int, costs: tuple[int, ...]) -> Node:
    """The node of a turn in front of a rest with these costs."""
    node = []
    for state, to in enumerate(AFTER):
        ways = [(4 + costs[state], "D", state)]
        if fault in (SOUND, CUT_OFF):
            extra = 3 if fault == CUT_OFF else 0
            ways.append((3 + extra + costs[INSERTED[state]], "R", INSERTED[state]))
            if role in to:
                ways.append((extra + costs[to[role]], "K", to[role]))
        node.append(min(ways))
    for _ in AFTER:
        node = [min(way, (3 + node[INSERTED[state]][0], "I", INSERTED[state])) for state, way in enumerate(node)]
    return tuple(node)


def letter(role: int, fault: int) -> str:
    return chr(ord("A") + 4 * role + fault)


def meaning(sign: str) -> tuple[str, int]:
    """Role (``?`` for none of the three) and fault that a letter of a signature stands for."""
    role, fault = divmod(ord(sign) - ord("A"), 4)
    return (ROLES + "?")[role], fault


class Automaton:
    """Nodes along the endings of the last signature; each next one keeps those that it shares."""

    def __init__(self) -> None:
        self.ending = ""
        self.nodes: list[tuple[int, Node]] = [(0, END)]  # costs of a node are relative to its first number

    def audit(self, signature: str) -> tuple[int, str]:
        """The cost and the letters of the best edits."""
        ending = signature[::-1]
        shared = len(commonprefix([ending, self.ending]))
        del self.nodes[shared + 1 :]
        for sign in ending[shared:]:
            base, node = self.nodes[-1]
            least = min(cost for cost, _, _ in node)
            self.nodes.append((base + least, before(*meaning(sign), tuple(cost - least for cost, _, _ in node))))
        self.ending = ending
        at, state, edits = len(ending), 0, []
        while self.nodes[at][1][state][1]:
            _, edit, state = self.nodes[at][1][state]
            edits.append(edit)
            at -= edit != "I"
        return self.nodes[-1][0] + self.nodes[-1][1][0][0], "".join(edits)


def _text_order() -> tuple[Column, Column]:
    return F.left("text", F.lit(32)).alias("begin"), F.xxhash64("text").alias("hash")


def signatures(turns: DataFrame) -> DataFrame:
    """conv_id, ``gaps`` in its turn numbers and ``signature`` of every conversation."""
    text, role = F.rtrim("text", F.lit(WHITE)), F.left("role", F.lit(1))
    kind = F.when(F.coalesce(text, F.lit("")) == "", BLANK).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND)
    number = F.when(role == "s", 0).when(role == "u", 1).when(role == "a", 2).otherwise(3)
    light = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", *_text_order(), kind.alias("kind"), number.alias("number"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "hash").orderBy("turn")) > 1
    fault = F.when(again & (F.col("kind") != BLANK), REPEATED).otherwise(F.col("kind"))
    sign = F.substring(F.lit("".join(letter(r, f) for r in range(4) for f in range(4))), 1 + 4 * F.col("number") + fault, F.lit(1))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place, last = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            ids, turn, signs = (c.to_pylist() for c in batch.columns)
            starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
            rows = []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                known = {t for t in turn[start:end] if t is not None}
                repeated = last is not None and last[0] == ids[start] and last[1] in known
                rows.append((task, place, "".join(signs[start:end]), min(known, default=None), max(known, default=None), len(known) - repeated))
                last, place = (ids[start], turn[end - 1]), place + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.record_batch([batch.column(0).take(pa.array(starts)), *columns], ["conv_id", "task", "place", "signs", "low", "high", "known"])

    signed = light.select("conv_id", "turn", "role", "begin", "hash", sign.alias("sign"))
    ordered = signed.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "begin", "hash")
    kept = turns.select("conv_id").schema["conv_id"].dataType.simpleString()
    pieces = ordered.select("conv_id", "turn", "sign").mapInArrow(join_up, f"conv_id {kept}, task int, place int, signs string, low long, high long, known long")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("task", "place", "signs"))), lambda p: p["signs"])
    return pieces.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("known"), F.lit(0)).alias("gaps"), F.array_join(in_order, "").alias("signature")
    )


def audit(turns: DataFrame) -> DataFrame:
    """conv_id, gaps, numbers of blank, duplicate, truncated turns and illegal neighbours, cost and letters (``audit``) of the best edits."""
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton()
        for batch in batches:
            rows = []
            for signature in batch.column(0).to_pylist():
                signs = np.frombuffer(signature.encode(), dtype=np.uint8) - ord("A")
                faults, roles = np.bincount(signs % 4, minlength=4), signs // 4
                rows.append((*faults[1:].tolist(), int((~LEGAL[roles[:-1], roles[1:]]).sum()), *automaton.audit(signature)))
            if rows:
                *numbers, edits = zip(*rows)
                yield pa.record_batch([batch.column(0), *(pa.array(n, pa.int64()) for n in numbers), pa.array(edits, pa.string())], ["signature", *names, "audit"])

    signed = stored(signatures(turns), "conversation-signatures")
    backwards = F.reverse("signature")
    different = signed.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
    found = different.mapInArrow(run, "signature string, " + ", ".join(f"{n} long" for n in names) + ", audit string")
    return stored(signed.join(found, "signature").drop("signature"), "conversation-audits")


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns after the edits; those of a conversation are next to each other, in order."""

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, place = "", 0, 0, 0
        for batch in batches:
            rows: list[tuple[int, int, str, str]] = []  # row that names the conversation, place, role, text

            def insert(row: int) -> None:
                nonlocal at, state, place
                while edits[at : at + 1] == "I":
                    at, state, place = at + 1, INSERTED[state], place + 1
                    rows.append((row, place, FULL_ROLES[state], ""))

            for row, (new, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")))):
                if new is not None:
                    edits, at, state, place = new, 0, 0, 0
                else:
                    if edits[at] != "D":
                        state = AFTER[state][role[0]] if edits[at] == "K" else INSERTED[state]
                        place += 1
                        rows.append((row, place, role if edits[at] == "K" else FULL_ROLES[state], text))
                    at += 1
                insert(row)
            if rows:
                named, places, roles, texts = zip(*rows)
                yield pa.record_batch(
                    [batch.column("conv_id").take(pa.array(named)), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                    ["conv_id", "place", "role", "text"],
                )

    given = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long").alias("turn"), "role", *_text_order(), "text")
    nothing = [F.lit(None).cast(t) for t in ("long", "string", "string", "long", "string")]
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "begin", "hash"]
    together = given.union(audits.select("conv_id", "audit", *nothing)).repartition("conv_id").sortWithinPartitions(*order)
    kind = turns.select("conv_id").schema["conv_id"].dataType.simpleString()
    return together.select("conv_id", "audit", "role", "text").mapInArrow(edit, f"conv_id {kind}, place long, role string, text string")


def digests(repaired_turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the turns that ``repaired`` gives, as lines of ``role:text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        for batch in batches:
            done = []
            for name, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    done += held
                    held = [(name, hashlib.sha256())]
                held[0][1].update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield pa.record_batch([pa.array([n for n, _ in done], batch.schema.types[0]), pa.array([h.hexdigest() for _, h in done], pa.string())], ["conv_id", "sha256"])
        if held:
            yield pa.record_batch([pa.array([held[0][0]], batch.schema.types[0]), pa.array([held[0][1].hexdigest()], pa.string())], ["conv_id", "sha256"])

    return repaired_turns.mapInArrow(run, f"conv_id {repaired_turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
