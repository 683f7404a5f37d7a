"""Repairs conversations with the fewest and cheapest edits, so that user and assistant take turns.

A repaired conversation is empty, or has an optional system turn and then pairs of a user and an assistant turn. Turns
are kept, get another role, are deleted, or are inserted with an empty text. What the rest of a conversation costs from
each of four states (nothing yet, after a system, user or assistant turn) is computed from the end backwards, but held
only at about every square-root-th turn. Walking forward, the stretch up to the next held vector is computed again, and
of all edits that stay within the lowest cost the one whose letter comes first is taken.

Conversations of many turns are cut into blocks that lie in different tasks. What a block does to the costs behind it is
a table of 4 by 4 numbers; these tables give the costs at the borders, from which each block is repaired on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.shared import stored

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state that the next turn has to lead to.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
RETAG, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: Costs behind the last turn: of the turns still to be inserted. Nowhere else do costs look like this, as any turn
#: still to come costs the same after a system turn as after an assistant's.
END = (0, 2 * INSERT, INSERT, 0)
ORDER = ["turn", "role", "text"]
#: A turn's kind: the state it leads to by its role (0 for an unknown one), plus 4 if truncated; or this if it must go.
MUST_GO = 8
IMPOSSIBLE = 1 << 50
#: Conversations with more turns are repaired in blocks of about so many.
BLOCK_TURNS = 10_000

Costs = tuple[int, ...]


def costs_before(kind: int, after: Costs) -> Costs:
    """The lowest costs from before a turn on, by state, given those from behind it on."""
    costs = [DELETE + c for c in after]
    if kind != MUST_GO:
        role, extra = kind % 4, UNFINISHED * (kind // 4)
        for state, then in enumerate(NEXT):
            costs[state] = min(costs[state], after[then] + extra + (0 if role == then else RETAG))
        if role == SYSTEM:
            costs[NOTHING] = min(costs[NOTHING], after[SYSTEM] + extra)
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return min(costs[NOTHING], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


def cheapest_edits(kinds: list[int], after: Costs = END, state: int = NOTHING) -> list[tuple[str, int | None, int]]:
    """The edits in order: a letter, the number of the turn (None if inserted) and the state that it leads to.

    K keeps, R gives the role that is due, D deletes, I inserts. Of equally cheap edits the first in ASCII order win.
    ``after`` has the costs behind these turns; behind the end of a conversation turns may follow that are still missing.
    """
    n = len(kinds)
    step = isqrt(n) + 1
    held, costs = {n: after}, after
    for i in range(n - 1, -1, -1):
        costs = costs_before(kinds[i], costs)
        if i % step == 0:
            held[i] = costs
    edits: list[tuple[str, int | None, int]] = []

    def insert() -> int:
        edits.append(("I", None, NEXT[state]))
        return NEXT[state]

    for start in range(0, n, step):
        end = min(start + step, n)
        vectors = [held[end]]
        for i in range(end - 1, start - 1, -1):
            vectors.append(costs_before(kinds[i], vectors[-1]))
        for i in range(start, end):
            here, then = vectors.pop(), vectors[-1]
            while here[state] != DELETE + then[state] and here[state] == INSERT + here[NEXT[state]]:
                state = insert()
            role, extra = kinds[i] % 4, UNFINISHED * (kinds[i] // 4)
            if here[state] == DELETE + then[state]:
                edits.append(("D", i, state))
                continue
            if state == NOTHING and role == SYSTEM and here[state] == extra + then[SYSTEM]:
                state = SYSTEM
            else:
                state = NEXT[state]
            edits.append(("K" if role == state else "R", i, state))
    while after == END and END[state]:
        state = insert()
    return edits


def _with_kind(rows: DataFrame) -> DataFrame:
    """Add the first ``fault`` of each turn and its ``kind``."""
    body = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn")) > 1
    fault = F.when(body == "", "blank").when(seen, "duplicate").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    role = F.substring("role", 1, 1)
    state = F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(NOTHING)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(state + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    return rows.withColumn("fault", fault).withColumn("kind", kind)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of one conversation (first column) and block (second), which stand together, also across batches."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return ((key, list(group)) for key, group in groupby(rows, lambda row: row[:2]))


def _per_group(work: Callable[[tuple, list[tuple]], Iterator[tuple]], fields: list[tuple[str, pa.DataType]]) -> Callable:
    """``work`` on each group, its rows handed back in batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for key, group in _groups(batches) for row in work(key, group))
        while part := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*part), fields)], [n for n, _ in fields])

    return run


def _repair(key: tuple, turns: list[tuple]) -> Iterator[tuple]:
    after, state = turns[0][2:4]
    edits = cheapest_edits([t[4] for t in turns], tuple(after), state)
    for place, (letter, i, to) in enumerate(edits):
        turn, fault, role, text = turns[i][5:] if i is not None else (None, None, None, "")
        yield *key, place, letter, turn, fault, role, {"D": None, "K": role}.get(letter, ROLE.get(to)), text


def _cost_table(key: tuple, turns: list[tuple]) -> Iterator[tuple]:
    """What it costs to enter a block in each state and to leave it in each."""
    tables = []
    for leave in range(4):
        costs = tuple(0 if s == leave else IMPOSSIBLE for s in range(4))
        for turn in reversed(turns):
            costs = costs_before(turn[2], costs)
        tables.append(costs)
    yield *key, [min(t[s], IMPOSSIBLE) for s in range(4) for t in tables]


def _exits(key: tuple, turns: list[tuple]) -> Iterator[tuple]:
    """The state in which the cheapest edits leave a block, for each state in which they may enter it."""
    after, kinds = tuple(turns[0][2]), [t[3] for t in turns]
    yield *key, after, [cheapest_edits(kinds, after, state)[-1][2] for state in range(4)]


def _costs_behind(blocks: pa.Table) -> pa.Table:
    """Costs behind each block of one conversation, from their tables."""
    rows, after = [], list(END)
    for conv, block, table in sorted(zip(*(c.to_pylist() for c in blocks.columns)), key=lambda r: -r[1]):
        rows.append((conv, block, after))
        after = [min(table[4 * s + t] + after[t] for t in range(4)) for s in range(4)]
    return _table(rows, blocks, {"after": pa.list_(pa.int64())})


def _entries(blocks: pa.Table) -> pa.Table:
    """The state in which each block of one conversation is entered."""
    rows, state = [], NOTHING
    for conv, block, after, exits in sorted(zip(*(c.to_pylist() for c in blocks.columns)), key=lambda r: r[1]):
        rows.append((conv, block, after, state))
        state = exits[state]
    return _table(rows, blocks, {"after": pa.list_(pa.int64()), "entry": pa.int32()})


def _table(rows: list[tuple], like: pa.Table, more: dict[str, pa.DataType]) -> pa.Table:
    fields = {"conv": like.schema.field(0).type, "block": pa.int32()} | more
    return pa.table({name: pa.array(c, t) for c, (name, t) in zip(zip(*rows), fields.items())})


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """All edits of all conversations, in the order of ``conv_id, block, place``.

    ``edit`` is K (keep), R (other role), D (delete) or I (insert). Rows without a D make up the repaired conversation,
    with ``role`` and ``text``; ``turn``, ``fault`` and ``old_role`` tell about the turn as it was. Faults are blank,
    duplicate (role and text stood earlier; this and a blank turn are always deleted) and truncated (no closing mark).

    Turns stand by number, nulls first, then by role and text. A null role or text counts as empty; rows with a null
    conversation form one. Only the first letter of a role (s, u, a) counts.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))),
    )
    kind = rows.schema["conv"].dataType
    keys, arrow_keys = f"conv {kind.simpleString()}, block int", [("conv", to_arrow_type(kind)), ("block", pa.int32())]
    costs = ("after", pa.list_(pa.int64()))
    edits = "place long, edit string, turn long, fault string, old_role string, role string, text string"
    edit_types = [("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), *((c, pa.string()) for c in ("fault", "old_role", "role", "text"))]
    result = ["conv", "block", "after", "entry", "kind", "turn", "fault", "role", "text"]

    def repair(blocks: DataFrame) -> DataFrame:
        done = blocks.select(result).mapInArrow(_per_group(_repair, [*arrow_keys, *edit_types]), f"{keys}, {edits}")
        return done.withColumnRenamed("conv", conv_col)

    long = stored(rows.groupBy("conv").count().filter(F.col("count") > block_turns).withColumnRenamed("conv", "_conv"), "long-conversations")
    n_long = long.agg(F.sum("count")).first()[0]
    is_long = F.col("conv").eqNullSafe(F.col("_conv"))
    short = rows.join(long, is_long, "left_anti") if n_long else rows
    whole = {"block": F.lit(0), "after": F.array(*map(F.lit, END)), "entry": F.lit(NOTHING)}
    repaired = repair(_with_kind(short.repartition("conv")).withColumns(whole).sortWithinPartitions("conv", *ORDER))
    if not n_long:
        return repaired

    cut = _with_kind(rows.join(long, is_long, "left_semi")).repartitionByRange(n_long // block_turns + 1, "conv", *ORDER)
    cut = cut.sortWithinPartitions("conv", *ORDER).withColumns({"block": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    cut = stored(cut, "conversation-blocks")

    def in_order(blocks: DataFrame) -> DataFrame:
        return blocks.repartition("conv", "block").sortWithinPartitions("conv", "block", "at")

    def joined(borders: DataFrame) -> DataFrame:
        borders = borders.withColumnsRenamed({"conv": "_conv", "block": "_block"})
        return in_order(cut.join(borders, is_long & (F.col("block") == F.col("_block"))))

    tables = in_order(cut).select("conv", "block", "kind").mapInArrow(
        _per_group(_cost_table, [*arrow_keys, costs]), f"{keys}, after array<long>"
    )
    behind = tables.groupBy("conv").applyInArrow(_costs_behind, f"{keys}, after array<long>")
    exits = joined(behind).select("conv", "block", "after", "kind").mapInArrow(
        _per_group(_exits, [*arrow_keys, costs, ("exits", pa.list_(pa.int32()))]), f"{keys}, after array<long>, exits array<int>"
    )
    entries = exits.groupBy("conv").applyInArrow(_entries, f"{keys}, after array<long>, entry int")
    return repaired.union(repair(joined(entries)))
