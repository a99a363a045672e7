"""Cheapest repair of damaged conversations, by a Viterbi search that runs in parallel.

A repaired conversation has an optional system turn, then user and assistant turns in
alternation, and ends with an assistant turn.  Edits and their costs:

====== ==== ==================================================================
Keep    0   leave the turn as it is
Rerole  1   give the turn to the user or the assistant
Delete  2   drop the turn; blank and repeated turns must be dropped
Insert  5   add an empty user or assistant turn anywhere
====== ==== ==================================================================

A truncated turn that is not deleted costs 5 more.  Among the cheapest repairs, the one
whose edits' initials come first in ASCII order is taken.

All turns are sorted by conversation and turn over the cluster.  What one task holds of a
conversation is a *piece*, so a conversation of any length is spread over tasks.  The cost
of finishing from a turn on is a vector with one number for each state of the role
pattern.  Every piece computes its vectors backwards from a guess of the vector behind it.
Vectors soon depend on the guess only by a constant, which changes no decision; pieces
for which that does not hold are computed again from the right vector.  Only the two
pieces at the ends of a task can be parts of longer conversations, so what tasks report is
small.  With the costs stitched together, every piece traces its edits.

Texts take no part in the search.  Equal turns are counted before anything is sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.words import WORD_PATTERN
from fxledger.operators.joins import SizedSide

# States of the role pattern: nothing yet, after a system, user or assistant turn.
_STATES = range(4)
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# What an inserted or reroled turn has to be in each state.
_NEEDED = "uuau"
_NAMES = {"u": "user", "a": "assistant"}
# Cost of finishing where no turn is left: by inserting the turns that are missing.
_END = (0, 10, 5, 0)
_KEEP, _REROLE, _DELETE, _INSERT, _TRUNCATED = 0, 1, 2, 5, 5
_PAIRS = ("su", "ua", "au")

_EDIT_SCHEMA = (
    "conv_id long, turn long, role string, place long, copies long, fault string, said binary, "
    "step long, edit string, new_role string, cost long, illegal long"
)
_PIECE_SCHEMA = "piece long, conv_id long, last boolean, costs array<long>, exits array<long>, final_role string"
_REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


def repair_edits(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, in order of (conv_id, place, step).

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are
    taken by turn number, nulls first, and equal numbers by role and beginning of the text.
    A null role can't be kept, and a null text is blank.  Each row is one edit: ``edit``
    (K, R, D or I), ``role`` and ``new_role`` before and after, ``said`` that identifies
    role and text, and ``fault`` (blank, duplicate, truncated or null).  Equal turns of one
    turn number are one row with their number in ``copies``; all but the first are deleted.
    Inserted turns have copies 0.  ``illegal`` counts the roles of this row's turns that may
    not follow the one before.  A table without rows has no edits.
    """
    sorted_turns = _sorted(_keyed(turns)).checkpoint()
    placed = sorted_turns.withColumn("place", F.monotonically_increasing_id())
    known = _stitched(placed)
    return placed.mapInArrow(lambda batches: _traced(batches, known), _EDIT_SCHEMA)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, step, edit, role, text): the turns that are left, changed or added.

    Order them by place and step.  Inserted turns have an empty text.
    """
    return _with_text(turns, repair_edits(turns)).where("edit <> 'D'").select(
        "conv_id", "place", "step", "edit", F.col("new_role").alias("role"), "text"
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its repair, and the repair itself.

    Columns: conv_id; ``gaps``, missing numbers between its first and last turn; the counts
    ``blank``, ``duplicate``, ``truncated`` and ``illegal``; ``cost``; ``audit``, the
    edits' initials; and ``repaired_sha256`` of the repaired ``role:text`` lines.  A hash
    reads its conversation from the first turn to the last, so one task has to; it keeps
    one turn in memory at a time.
    """
    edits = _with_text(turns, repair_edits(turns))
    in_order = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return in_order.mapInArrow(_reports, _REPORT_SCHEMA)


def _numbered(turns: DataFrame, *columns: str | Column) -> DataFrame:
    """conv_id, turn, role, and ``said``, a hash of role and text that tells nulls from empty texts."""
    said = F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256)).alias("said")
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", said, *columns)


def _keyed(turns: DataFrame) -> DataFrame:
    """Equal turns as one row with their count, without their text but with its fault."""
    ends_well = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    own_fault = (
        F.when(F.col("text").isNull() | ~F.col("text").rlike(WORD_PATTERN), "blank")
        .when(~ends_well, "truncated")
        .alias("own_fault")
    )
    counted = (
        _numbered(turns, F.substring("text", 1, 32).alias("beginning"), own_fault)
        .groupBy("conv_id", "turn", "role", "said", "beginning", "own_fault")
        .agg(F.count("*").alias("copies"))
        .checkpoint()
    )
    # Only what a conversation says at several turn numbers has to be looked up.  Structs
    # are equal when their nulls are.
    sayer = F.struct("conv_id", "said").alias("sayer")
    again = counted.groupBy(sayer).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = F.col("first").isNotNull() & (F.struct("turn") != F.col("first"))
    fault = F.when(F.col("own_fault") == "blank", "blank").when(repeated, "duplicate").otherwise(F.col("own_fault"))
    return (
        counted.withColumn("sayer", sayer)
        .join(SizedSide.of(again.drop("n")).side(), "sayer", "left")
        .withColumn("fault", fault)
    )


def _sorted(turns: DataFrame) -> DataFrame:
    order = ["conv_id", "turn", "role", "beginning", "said"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", "role", "copies", "fault", "said"
    )


def _with_text(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Add the texts of turns that stay; other edits get an empty one."""
    key = F.struct("conv_id", "turn", "said").alias("key")
    texts = _numbered(turns, "text").select(key, "text").dropDuplicates(["key"])
    found = edits.withColumn("key", key).join(texts, "key", "left")
    text = F.when(F.col("edit").isin("K", "R"), F.col("text"))
    return found.select(*edits.columns, F.coalesce(text, F.lit("")).alias("text"))


# --- costs and edits of one turn -------------------------------------------


def _kind(role: str | None, fault: str | None) -> str:
    """All that matters of a turn: D if it must go, else its role's initial; ``+`` if truncated."""
    if fault in ("blank", "duplicate"):
        return "D"
    initial = (role or "")[:1]
    return (initial if initial in ("s", "u", "a") else "-") + ("+" if fault == "truncated" else "")


def _choices(after: tuple[int, ...], kind: str, state: int) -> list[tuple[int, str, int]]:
    """(cost to the end, edit, next state) of every edit of a turn of this kind."""
    found = [(_DELETE + after[state], "D", state)]
    if kind != "D":
        extra = _TRUNCATED if kind.endswith("+") else 0
        kept = _AFTER[state].get(kind[0])
        if kept is not None:
            found.append((_KEEP + extra + after[kept], "K", kept))
        changed = _AFTER[state][_NEEDED[state]]
        found.append((_REROLE + extra + after[changed], "R", changed))
    return found


@cache
def _before(after: tuple[int, ...], kind: str) -> tuple[int, ...]:
    """Costs of finishing from before a turn on, given those from behind it."""
    costs = [min(_choices(after, kind, state))[0] for state in _STATES]
    for _ in _STATES:
        costs = [min(costs[s], _INSERT + costs[_AFTER[s][_NEEDED[s]]]) for s in _STATES]
    return tuple(costs)


@cache
def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The vector without its constant part, which changes no decision."""
    return tuple(c - min(costs) for c in costs)


@cache
def _edits(after: tuple[int, ...], kind: str, state: int) -> tuple[tuple[tuple[str, str | None, int], ...], int]:
    """The cheapest edits of one turn from a state on, as (edit, new role, cost), and the state behind."""
    costs, done = _before(after, kind), []
    while True:
        found = [c for c in _choices(after, kind, state) if c[0] == costs[state]]
        insert = _AFTER[state][_NEEDED[state]]
        if _INSERT + costs[insert] == costs[state]:
            found.append((costs[state], "I", insert))
        _, edit, behind = min(found, key=lambda c: c[1])
        own = _INSERT if edit == "I" else costs[state] - after[behind]
        done.append((edit, _NAMES[_NEEDED[state]] if edit in "IR" else None, own))
        state = behind
        if edit != "I":
            return tuple(done), state


@cache
def _last_edits(state: int) -> tuple[tuple[str, str | None, int], ...]:
    """The turns to insert behind the last one."""
    done = []
    while _END[state]:
        done.append(("I", _NAMES[_NEEDED[state]], _INSERT))
        state = _AFTER[state][_NEEDED[state]]
    return tuple(done)


# --- pieces ------------------------------------------------------------------


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return ((conv_id, list(piece)) for conv_id, piece in groupby(rows, key=lambda row: row["conv_id"]))


def _vectors(kinds: list[str], behind: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The vector behind each turn, in order, and before the first one at index 0."""
    vectors = [behind]
    for kind in reversed(kinds):
        vectors.append(_level(_before(vectors[-1], kind)))
    vectors.reverse()
    return vectors


def _exits(kinds: list[str], vectors: list[tuple[int, ...]]) -> list[int]:
    """For each state before the first turn, the state behind the last one."""
    states = list(_STATES)
    for kind, after in zip(kinds, vectors[1:]):
        states = [_edits(after, kind, state)[1] for state in states]
    return states


def _summary(batches: Iterator[pa.RecordBatch], guesses: dict) -> Iterator[pa.RecordBatch]:
    """What neighbouring tasks need to know of the first and last conversation of this one."""
    ends: list[tuple[int | None, list[dict]]] = []
    for conversation in _conversations(batches):
        ends = [*ends[:1], conversation]
    found = []
    for conv_id, piece in ends:
        number = piece[0]["place"] >> 33
        kinds = [_kind(row["role"], row["fault"]) for row in piece]
        vectors = _vectors(kinds, guesses.get((number, conv_id), _END))
        found.append(
            {
                "piece": number,
                "conv_id": conv_id,
                "last": piece is ends[-1][1],
                "costs": list(vectors[0]),
                "exits": _exits(kinds, vectors),
                "final_role": (piece[-1]["role"] or "")[:1],
            }
        )
    if found:
        yield pa.RecordBatch.from_pylist(found, _arrow(_PIECE_SCHEMA))


def _stitched(placed: DataFrame) -> dict:
    """For each piece of a divided conversation: the vector behind it, the state and role before it,
    and whether the conversation goes on behind it.

    Tasks report two rows each, for the conversations at their ends.  After the first pass,
    only tasks whose guess was wrong run again.
    """
    guesses: dict = {}
    reports: dict = {}
    wrong = placed
    while True:
        for row in wrong.mapInArrow(lambda batches: _summary(batches, guesses), _PIECE_SCHEMA).collect():
            reports[row["piece"], row["last"]] = row
        pieces = [reports[key] for key in sorted(reports)]
        right, known, state = {}, {}, 0
        for before, this, behind in zip([None, *pieces], pieces, [*pieces[1:], None]):
            follows = before is not None and before["conv_id"] == this["conv_id"]
            goes_on = behind is not None and behind["conv_id"] == this["conv_id"]
            state = state if follows else 0
            if follows or goes_on:
                key = (this["piece"], this["conv_id"])
                right[key] = tuple(behind["costs"]) if goes_on else _END
                known[key] = (right[key], state, before["final_role"] if follows else None, goes_on)
            state = this["exits"][state]
        again = {key[0] for key, vector in right.items() if guesses.get(key, _END) != vector}
        if not again:
            return known
        guesses = right
        wrong = placed.where(F.shiftright("place", 33).isin(again))


def _traced(batches: Iterator[pa.RecordBatch], known: dict) -> Iterator[pa.RecordBatch]:
    schema = _arrow(_EDIT_SCHEMA)
    out: list[dict] = []
    for conv_id, piece in _conversations(batches):
        whole = (_END, 0, None, False)
        behind, state, role_before, goes_on = known.get((piece[0]["place"] >> 33, conv_id), whole)
        kinds = [_kind(row["role"], row["fault"]) for row in piece]
        for row, kind, after in zip(piece, kinds, _vectors(kinds, behind)[1:]):
            edits, state = _edits(after, kind, state)
            initial = (row["role"] or "")[:1]
            illegal = row["copies"] - 1 + (role_before is not None and role_before + initial not in _PAIRS)
            role_before = initial
            for step, (edit, new_role, cost) in enumerate(edits):
                if edit == "I":
                    out.append(_inserted(row, step, new_role))
                else:
                    cost += _DELETE * (row["copies"] - 1)
                    out.append(
                        row | {"step": step, "edit": edit, "new_role": new_role or row["role"], "cost": cost, "illegal": illegal}
                    )
        if not goes_on:
            steps = enumerate(_last_edits(state), start=len(_STATES) + 1)
            out.extend(_inserted(piece[-1], step, new_role) for step, (_, new_role, _) in steps)
        if len(out) >= 1 << 14:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def _inserted(row: dict, step: int, new_role: str) -> dict:
    return {
        "conv_id": row["conv_id"], "turn": None, "role": None, "place": row["place"], "copies": 0, "fault": None,
        "said": None, "step": step, "edit": "I", "new_role": new_role, "cost": _INSERT, "illegal": 0,
    }


# --- reports ---------------------------------------------------------------


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _arrow(_REPORT_SCHEMA)
    out: list[dict] = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, edits in groupby(rows, key=lambda row: row["conv_id"]):
        out.append({"conv_id": conv_id} | _report(edits))
        if len(out) >= 1 << 12:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def _report(edits: Iterator[dict]) -> dict:
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    digest, separator, audit = hashlib.sha256(), "", []
    first = last = None
    n_numbers = 0
    for row in edits:
        counts["illegal"] += row["illegal"]
        counts["cost"] += row["cost"]
        further = row["copies"] - 1
        if row["fault"]:
            counts[row["fault"]] += 1
        if further > 0:
            counts["blank" if row["fault"] == "blank" else "duplicate"] += further
        audit.append(row["edit"] + "D" * further)
        if row["turn"] is not None and row["turn"] != last:
            first = row["turn"] if first is None else first
            last = row["turn"]
            n_numbers += 1
        if row["edit"] != "D":
            digest.update(f"{separator}{row['new_role'] or ''}:{row['text']}".encode())
            separator = "\n"
    gaps = last - first + 1 - n_numbers if n_numbers else 0
    return counts | {"gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _arrow(ddl: str) -> pa.Schema:
    types: dict[str, Callable[[], pa.DataType]] = {
        "long": pa.int64, "string": pa.string, "boolean": pa.bool_, "binary": pa.binary,
        "array<long>": lambda: pa.list_(pa.int64()),
    }
    return pa.schema([(name, types[kind]()) for name, kind in (field.split() for field in ddl.split(", "))])
