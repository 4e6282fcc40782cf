"""Repair of conversations whose turns were lost, repeated, cut short or given the wrong role.

A conversation should have an optional system turn, then user and assistant turns in pairs. Turns are kept, given another role, deleted
or inserted, each at a cost; the cheapest edits win, and of equally cheap ones those whose initials come first in ASCII order.

They are found by iterative-deepening A*: a depth-first search tries edits in ASCII order and never spends more than a bound, which
starts at the least that the remaining turns must cost and rises until a path is accepted. The first accepted path is the answer. States
that failed under the current bound aren't searched again. A long conversation is searched in segments, last one first: each segment is
solved for every state it may begin in, with the known cost of what follows, so the whole is as cheap as in a single search.

A search sees one character per turn. Texts never gather in one task: turns are numbered across tasks, and edits are joined to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.llm.text import kept
from immolake.operators.quantiles import group_ranks
from immolake.session import ship_package

WHITE = " \t\n\x0b\f\r"
#: A turn's mark: system, user, assistant or another role; as it is, truncated, blank or repeated.
MARKS = "suaxSUAX0123+-*/"
FINE, TRUNCATED, BLANK, REPEATED = (MARKS[i : i + 4] for i in (0, 4, 8, 12))
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5

#: What a conversation so far ends with: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that must follow, if any does but a system turn.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = (None, "system", "user", "assistant")
#: Cost and edits that complete a conversation after its last turn.
ENDINGS = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
#: Turns searched at once, and turns gathered at once into one string.
SEGMENT, RUN = 32, 4096


def after_keeping(role: int, state: int) -> int | None:
    """The state after keeping a turn whose role has this number in a group of marks; None if it can't follow."""
    if role == 0:
        return SYSTEM if state == START else None
    return NEXT[state] if role < 3 and NEXT[state] == role + 1 else None


def edits(mark: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits at a turn in ASCII order: initial, cost, turns consumed, state afterwards."""
    fault, role = divmod(MARKS.index(mark), 4)
    yield "D", DELETE, 1, state
    yield "I", INSERT, 0, NEXT[state]
    if fault < 2:
        kept_as = after_keeping(role, state)
        if kept_as is not None:
            yield "K", fault * CUT_SHORT, 1, kept_as
        yield "R", REROLE + fault * CUT_SHORT, 1, NEXT[state]


EDITS = {(m, q): tuple(edits(m, q)) for m in MARKS for q in range(4)}
LEAST = {m: min(cost for q in range(4) for _, cost, used, _ in EDITS[m, q] if used) for m in MARKS}


@lru_cache(1 << 16)
def cheapest(marks: str, state: int, rest: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, edits and last state of the best way through ``marks``; ``rest`` is what each last state costs from there on."""
    n, least = len(marks), [min(rest)]
    for m in reversed(marks):
        least.append(least[-1] + LEAST[m])
    least.reverse()
    bound = least[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        beyond = math.inf

        def walk(i: int, q: int, spent: int) -> tuple[str, int] | None:
            nonlocal beyond
            total = spent + (least[i] if i < n else rest[q])
            if total > bound:
                beyond = min(beyond, total)
                return None
            if i == n:
                return "", q
            if failed.get((i, q), math.inf) <= spent:
                return None
            for initial, cost, used, then in EDITS[marks[i], q]:
                found = walk(i + used, then, spent + cost)
                if found:
                    return initial + found[0], found[1]
            failed[i, q] = spent
            return None

        found = walk(0, state, 0)
        if found:
            return bound, *found
        bound = beyond


def plan(marks: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits' initials."""
    rest = tuple(cost for cost, _ in ENDINGS)
    solved = []
    for at in reversed(range(0, len(marks), SEGMENT)):
        least = min(rest)
        level = tuple(r - least for r in rest)
        ways = [cheapest(marks[at : at + SEGMENT], q, level) if at or q == START else (0, "", q) for q in range(4)]
        solved.append(ways)
        rest = tuple(way[0] + least for way in ways)
    state, out = START, []
    for ways in reversed(solved):
        _, some, state = ways[state]
        out.append(some)
    return rest[START], "".join(out) + ENDINGS[state][1]


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) with ``conversation`` (a struct, never null), ``place`` from 1 and ``mark``, written once.

    Turns are in order of ``turn`` (null first), then role and text. A null role or text counts as one space.
    """
    spark = turns.sparkSession
    own = [F.struct("conv_id").alias("conversation"), "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]]
    rows = turns.select(*own, F.monotonically_increasing_id().alias("row"))
    rows = group_ranks(rows, ["conversation"], [F.col("turn").asc_nulls_first(), "role", "text", "row"], "place").drop("row")
    rows = kept(spark, rows.withColumn("digest", F.md5("text")), "turns")
    same = ["conversation", "role", "digest"]
    first = rows.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(first, same, "left").drop("digest")
    said = F.rtrim("text", F.lit(WHITE))
    faults = F.when(said == "", F.lit(2)).when(F.col("place") > F.col("first"), 3).when(F.right(said, F.lit(1)).isin(*".!?"), 0).otherwise(1)
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0)), F.lit(4))
    role = F.when(F.col("role") == "", 4).otherwise(role)
    return kept(spark, rows.withColumn("mark", F.substring(F.lit(MARKS), 4 * faults + role, F.lit(1))).drop("first"), "marked-turns")


def in_order(place: str, value: str) -> Column:
    """The strings ``value`` of a group joined in order of ``place``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, value))), lambda x: x[value]), "")


def repair_plans(marked: DataFrame) -> DataFrame:
    """Per conversation of ``marked_turns``: marks, gaps (missing turn numbers), how many turns are blank, duplicate, truncated and
    illegal (follow a role that they can't follow), cost and audit (the edits' initials)."""
    ship_package(marked.sparkSession)
    runs = marked.groupBy("conversation", F.floor(F.col("place") / RUN).alias("run")).agg(in_order("place", "mark").alias("marks"))
    runs = runs.groupBy("conversation").agg(in_order("run", "marks").alias("marks"))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = marked.groupBy("conversation").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roles = str.maketrans(MARKS, "suax" * 4)
        for batch in batches:
            rows = []
            for marks in batch["marks"].to_pylist():
                said, (cost, audit) = marks.translate(roles), plan(marks)
                faults = [sum(map(marks.count, group)) for group in (BLANK, REPEATED, TRUNCATED)]
                rows.append((*faults, len(said) - 1 - sum(map(said.count, ("su", "ua", "au"))), cost, audit))
            more = [pa.array(c, pa.int64() if k < 5 else pa.string()) for k, c in enumerate(zip(*rows))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=[*batch.schema.names, *counts, "audit"])

    found = runs.join(gaps, "conversation")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return found.mapInArrow(run, f"{kinds}, {', '.join(f'{c} long' for c in counts)}, audit string")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after their edits: conversation, at (from 0), place (the original turn; null if inserted), role and text."""
    ship_package(marked.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (marks, audit) in enumerate(zip(batch["marks"].to_pylist(), batch["audit"].to_pylist())):
                for rows in turns_after(marks, audit):
                    which = pa.array([k] * len(rows), pa.int64())
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
                    yield pa.RecordBatch.from_arrays([batch["conversation"].take(which), *columns], names=["conversation", "at", "place", "new_role"])

    kind = plans.schema["conversation"].dataType.simpleString()
    found = plans.select("conversation", "marks", "audit").mapInArrow(run, f"conversation {kind}, at long, place long, new_role string")
    found = found.join(marked.select("conversation", "place", "role", "text"), ["conversation", "place"], "left")
    return found.select("conversation", "at", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def turns_after(marks: str, audit: str) -> Iterator[list[tuple[int, int | None, str | None]]]:
    """The turns that edits leave, in lists of bounded length: number, original place, and the new role if it isn't the turn's own."""
    rows, at, place, state = [], 0, 0, START
    for edit in audit:
        place += edit != "I"
        if edit == "D":
            continue
        state = after_keeping(MARKS.index(marks[place - 1]) % 4, state) if edit == "K" else NEXT[state]
        rows.append((at, None if edit == "I" else place, None if edit == "K" else ROLE[state]))
        at += 1
        if len(rows) == RUN:
            yield rows
            rows = []
    if rows:
        yield rows


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs conversations (conv_id, turn, role, text): the plans per conversation and the repaired turns, both with ``conversation``.

    Rows without a conv_id are one conversation. Null turns come first. Repeated rows are duplicates, all but the first. An empty table
    gives two empty ones; other columns aren't read.
    """
    marked = marked_turns(turns)
    plans = kept(turns.sparkSession, repair_plans(marked), "repair-plans")
    return plans, repaired_turns(marked, plans)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: conv_id, the counts of its faults, cost and audit of its repair, and the SHA-256 of the repaired ``role:text`` lines."""
    plans, repaired = repair(turns)
    line = F.concat("role", F.lit(":"), "text").alias("line")
    lines = repaired.select("conversation", "at", line).groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("at", "line"))).alias("lines"))
    text = F.coalesce(F.array_join(F.col("lines.line"), "\n"), F.lit(""))
    digest = F.sha2(text, 256).alias("repaired_sha256")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return plans.join(lines, "conversation", "left").select("conversation.conv_id", *counts, digest)
