"""Repair the turn structure of conversations at the lowest cost.

A sound conversation has an optional system turn, and then pairs of a user and an
assistant turn. Broken ones are edited: turns are kept, given another role or
deleted, and empty turns are inserted. What a turn allows depends on its role and
its fault only, so a conversation is a string of such signs. Conversations with the
same last turns share their last signs: strings are merged from the end into an
automaton whose every node stands for one way to go on. For each node and each
state of the grammar, the cost of the rest and its first edit are worked out once,
for all conversations that pass through it.

Turns of a conversation are read one after the other, never collected, so one of
any length needs no more memory than a few bytes for each of its turns.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocam.session import stored

WHITE = " \t\n\x0b\f\r"
# States of the grammar: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (USER, USER, ASSISTANT, USER)
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# A turn's sign is its role's initial, upper case if it breaks off, or this if it must go.
MUST_GO = "-"
REROLE, DELETE, INSERT, BREAKS_OFF = 2, 3, 2, 1

# Cost and first edit from a turn on, for each state.
Choices = tuple[tuple[int, str], ...]
# After the last turn, an open pair is completed.
END: Choices = ((0, ""), (2 * INSERT, "I"), (INSERT, "I"), (0, ""))


def choices(sign: str, after: Choices) -> Choices:
    """The lowest cost from a turn on and the edit to start with, by state.

    Of equally cheap edits, the one whose letter comes first is chosen. All
    edits of a state have different letters, so this gives the first of the
    cheapest edit strings in ASCII order.
    """
    options = []
    for state in range(4):
        found = [(DELETE + after[state][0], "D")]
        if sign != MUST_GO:
            extra = BREAKS_OFF if sign.isupper() else 0
            kept = KEPT[state].get(sign.lower())
            if kept is not None:
                found.append((extra + after[kept][0], "K"))
            found.append((REROLE + extra + after[NEXT_STATE[state]][0], "R"))
        options.append(min(found))
    # After two inserted turns the state is the same again, so one more look is enough.
    inserted = lambda state: min(options[state], (INSERT + options[NEXT_STATE[state]][0], "I"))
    pair = {USER: inserted(USER), ASSISTANT: inserted(ASSISTANT)}
    return tuple(min(options[s], (INSERT + pair[USER][0], "I")) if s in (START, SYSTEM) else pair[s] for s in range(4))


class RepairAutomaton:
    """Nodes for all that can follow a turn, numbered as they are met from the ends of signatures.

    Endings that call for the same edits at the same differences in cost are one
    node, so there are few, however many conversations there are.
    """

    def __init__(self) -> None:
        self.nodes = [END]
        self.numbers = {END: 0}
        self.before: dict[tuple[str, int], tuple[int, int]] = {}

    def step(self, sign: str, node: int) -> tuple[int, int]:
        """The node of a turn with ``sign`` in front of ``node``, and the cost it adds."""
        known = self.before.get((sign, node))
        if known is None:
            found = choices(sign, self.nodes[node])
            least = min(cost for cost, _ in found)
            found = tuple((cost - least, edit) for cost, edit in found)
            number = self.numbers.setdefault(found, len(self.nodes))
            if number == len(self.nodes):
                self.nodes.append(found)
            known = self.before[sign, node] = number, least
        return known


def solve(signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Lowest cost and edits of each signature. Signatures with equal ends are best passed in a row."""
    automaton = RepairAutomaton()
    # The nodes of the last signature from its end on, and the cost up to each.
    last, path, costs = "", array("l", [0]), array("q", [0])
    for signature in signatures:
        reverse = signature[::-1]
        shared = len(commonprefix([last, reverse]))
        del path[shared + 1 :], costs[shared + 1 :]
        for sign in reverse[shared:]:
            node, added = automaton.step(sign, path[-1])
            path.append(node)
            costs.append(costs[-1] + added)
        last = reverse
        edits, state, left = [], START, len(reverse)
        while edit := automaton.nodes[path[left]][state][1]:
            edits.append(edit)
            if edit == "K":
                state = KEPT[state][reverse[left - 1].lower()]
            elif edit != "D":
                state = NEXT_STATE[state]
            left -= edit != "I"
        yield costs[-1] + automaton.nodes[path[-1]][START][0], "".join(edits)


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    """All turns of a conversation in one task, in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def _plain(turns: DataFrame) -> DataFrame:
    """The columns used here, with empty texts for NULL and a digest of each text."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def examine(turns: DataFrame) -> DataFrame:
    """Faults of each conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, signature``.

    Only the first fault of a turn counts: it has no visible character, repeats
    role and text of an earlier turn, or its last visible character is not
    one of ``.!?``. ``gaps`` counts turn numbers missing between the first and the
    last one, ``illegal`` the neighbouring turns whose roles may not follow each
    other.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    narrow = _plain(turns).select("conv_id", "turn", "role", "digest", end.alias("end")).repartition("conv_id")
    # Uses the partitioning by conversation, without another shuffle.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("end") == "", "blank").when(earlier, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("")
    initial = F.substring("role", 1, 1)
    marked = narrow.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "digest").select("conv_id", "turn", initial.alias("initial"), "fault")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = _Report()
        for batch in batches:
            rows = list(report.add(zip(*(c.to_pylist() for c in batch.columns), strict=True)))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if report.signs is not None:
            yield pa.RecordBatch.from_pylist([report.row()], schema)

    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal")
    key = turns.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {key}, {', '.join(f'{n} long' for n in numbers)}, signature string"
    schema = pa.schema([("conv_id", pa.string() if key == "string" else pa.int64()), *((n, pa.int64()) for n in numbers), ("signature", pa.string())])
    return marked.mapInArrow(run, columns)


class _Report:
    """Counts the faults of the conversation that is being read."""

    def __init__(self) -> None:
        self.signs: list[str] | None = None

    def start(self, conv_id) -> None:
        self.conv_id, self.signs, self.initial = conv_id, [], None
        self.first = self.last = None
        self.numbers = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}

    def add(self, rows: Iterable[tuple]) -> Iterator[dict]:
        """Read turns in order; gives a row for each conversation that ends among them."""
        for conv_id, turn, initial, fault in rows:
            if self.signs is None or conv_id != self.conv_id:
                if self.signs is not None:
                    yield self.row()
                self.start(conv_id)
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
            if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = initial
            self.faults[fault] += 1
            role = initial if initial in ("s", "u", "a") else "o"
            self.signs.append(MUST_GO if fault in ("blank", "duplicate") else role.upper() if fault else role)

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        counts = {name: self.faults[name] for name in ("blank", "duplicate", "truncated")}
        return {"conv_id": self.conv_id, "gaps": gaps, **counts, "illegal": self.illegal, "signature": "".join(self.signs)}


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation: the columns of :func:`examine`, ``cost`` and ``audit``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns
    are ordered by number, NULL first; equal numbers by role and a digest of
    the text. A NULL role or text is like an empty one.

    ``audit`` has a letter for each edit: K keeps a turn, R gives it the role that
    is due (cost 2), D deletes it (3) and I inserts an empty turn (2). Blank and
    repeated turns must be deleted; one that breaks off costs 1 more if it stays.
    """
    found = stored(examine(turns), "conversation-faults")

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One walk over all batches, so that nodes are shared between them.
        kept: list[str] = []

        def signatures() -> Iterator[str]:
            for frame in frames:
                kept.extend(frame["signature"])
                yield from frame["signature"]

        solved = []
        for cost, audit in solve(signatures()):
            solved.append((cost, audit))
            if len(solved) == 1000:
                yield pd.DataFrame([(s, *a) for s, a in zip(kept, solved)], columns=["signature", "cost", "audit"])
                del kept[: len(solved)]
                solved.clear()
        yield pd.DataFrame([(s, *a) for s, a in zip(kept, solved)], columns=["signature", "cost", "audit"])

    # Signatures with equal ends are neighbours.
    ends = found.select("signature", F.reverse("signature").alias("ends")).distinct().repartitionByRange("ends").sortWithinPartitions("ends")
    solved = ends.select("signature").mapInPandas(run, "signature string, cost long, audit string")
    return found.join(solved, "signature").select(*found.columns, "cost", "audit")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair: ``conv_id, place, role, text, edit``.

    ``plans`` comes from :func:`plan_repairs` for the same ``turns``. ``place`` counts
    from 0. Turns of a conversation are together and in order.
    """
    nothing = lambda name: F.lit(None).cast("string").alias(name)
    rows = _plain(turns).select("*", F.lit(1).alias("kind"), nothing("audit"))
    number = F.lit(None).cast(turns.schema["turn"].dataType).alias("turn")
    heads = plans.select("conv_id", number, nothing("role"), nothing("text"), nothing("digest"), F.lit(0).alias("kind"), "audit")
    merged = _ordered(rows.unionByName(heads), "kind").select("conv_id", "kind", "role", "text", "audit")
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.string() if key == "string" else pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, START, 0
        for batch in batches:
            out = []
            for conv_id, kind, role, text, plan in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == 0:
                    audit, at, state, place = plan, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "R":
                        role = NEXT_ROLE[state]
                    if edit != "D":
                        state = KEPT[state][role[0]]
                        out.append((conv_id, place, role, text, edit))
                        place += 1
                # Turns to insert before the next one.
                while audit[at : at + 1] == "I":
                    out.append((conv_id, place, NEXT_ROLE[state], "", "I"))
                    state, at, place = NEXT_STATE[state], at + 1, place + 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return merged.mapInArrow(run, f"conv_id {key}, place long, role string, text string, edit string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation as lines ``role:text``, without a line end after the last.

    ``repaired`` must come straight from :func:`repaired_turns`: its turns are
    hashed as they pass by. Conversations without turns are absent.
    """
    key = repaired.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.string() if key == "string" else pa.int64()), ("sha256", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "replace"))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": digest.hexdigest()}], schema)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(run, f"conv_id {key}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: faults, cheapest repair and digest of the result.

    Those without turns have no faults and the digest of an empty text. Repeated
    ids give one row. See :func:`plan_repairs` for the columns.
    """
    plans = stored(plan_repairs(turns), "conversation-plans")
    digests = transcript_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "id")
    ids = conversations.select(F.col("conv_id").alias("known")).distinct()
    joined = ids.join(plans, F.col("known").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("known").eqNullSafe(F.col("id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return joined.select(F.col("known").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)
