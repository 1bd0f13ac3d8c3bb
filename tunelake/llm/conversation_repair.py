"""Repair of damaged conversations at the least cost, by a parallel Viterbi search.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Turns are kept, given the other role, deleted
or inserted. The cheapest edits follow from costs computed backwards over the
turns, for each of four states between turns.

Long conversations are cut into chunks that are computed at the same time. Every
chunk but the last starts from guessed costs at its end; then chunks whose
successor found other costs are computed again, until all agree. Costs that differ
only by a constant lead to the same edits, so they count as equal, and few turns
suffice to reach that: almost every chunk is right after the second pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tunelake.llm.lineage import durable, stored

#: Most turns of a chunk.
CHUNK_TURNS = 1000

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# States: 0 nothing yet, 1 after the system turn, 2 after a user, 3 after an assistant.
_MOVES = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
#: The state after a new turn, which always has the one role that fits: from state 2 the assistant's, else the user's.
_FORWARD = (2, 2, 3, 2)
#: Costs at the end of a conversation: what is missing is inserted.
END = (0, 2 * INSERT, INSERT, 0)

_SPACE = r"\x20\x09-\x0D"

EDITS = ("conv_id long, step long, edit string, times long, fault string, turn long, old_role string, role string, "
         "digest binary")
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


@lru_cache(100_000)
def _costs_before(after: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """Costs by state before a turn, given those after it. ``turn`` is the role's
    initial (o for any other role), in capitals if the text is truncated, or x for
    a turn that has to go."""
    extra = TRUNCATED if turn.isupper() else 0
    costs = []
    for state in range(4):
        options = [DELETE + after[state]]
        if turn != "x":
            options.append(REROLE + extra + after[_FORWARD[state]])
            if state in _MOVES[turn.lower()]:
                options.append(extra + after[_MOVES[turn.lower()][state]])
        costs.append(min(options))
    for _ in range(2):  # turns inserted before this one
        costs = [min(c, INSERT + costs[_FORWARD[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def _shape(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs without their common constant."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(100_000)
def _edit(after: tuple[int, ...], turn: str, state: int) -> tuple[str, int]:
    """The first of the cheapest edits in alphabetical order at a turn, such as K
    or IK, and the state after it."""
    before, letters = _costs_before(after, turn), ""
    while DELETE + after[state] != before[state]:
        if INSERT + before[_FORWARD[state]] == before[state]:
            letters, state = letters + "I", _FORWARD[state]
            continue
        extra, kept = TRUNCATED if turn.isupper() else 0, _MOVES[turn.lower()].get(state)
        if kept is not None and extra + after[kept] == before[state]:
            return letters + "K", kept
        return letters + "R", _FORWARD[state]
    return letters + "D", state


def _costs_after(turns: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """For every turn of a chunk, the costs after it; first those before the chunk."""
    found = [end]
    for turn in reversed(turns):
        found.append(_shape(_costs_before(found[-1], turn)))
    return found[::-1]


@F.pandas_udf(ArrayType(IntegerType()))
def _first_costs(turns: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([list(_costs_after(t, tuple(map(int, e)))[0]) for t, e in zip(turns, end, strict=True)])


@F.pandas_udf(ArrayType(IntegerType()))
def _exits(turns: pd.Series, end: pd.Series) -> pd.Series:
    """The state after the chunk for each state before it."""
    found = []
    for t, e in zip(turns, end, strict=True):
        states = [0, 1, 2, 3]
        for turn, after in zip(t, _costs_after(t, tuple(map(int, e)))[1:], strict=True):
            states = [_edit(after, turn, s)[1] for s in states]
        found.append(states)
    return pd.Series(found)


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut the sorted turns of a task into chunks of one conversation each."""
    names = ["turn", "old_role", "digest", "copies", "fault", "symbol"]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string()]
    done, held, owner, number = [], [], None, 0

    def batch() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True))
        arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64())]
        arrays += [pa.array(c, pa.list_(k)) for c, k in zip(columns[2:7], kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(columns[7], pa.string())],
                                          ["conv_id", "chunk", *(f"{n}s" for n in names[:5]), "turns_seen"])

    def close() -> None:
        nonlocal number
        fields = list(zip(*held, strict=True))
        done.append((owner, (part << 28) + number, *(list(f) for f in fields[:5]), "".join(fields[5])))
        number += 1
        held.clear()

    for b in batches:
        if not b.num_rows:
            continue
        part = b.column("part")[0].as_py()
        for conv, *row in zip(*(b.column(n).to_pylist() for n in ["conv_id", *names]), strict=True):
            if held and (conv != owner or len(held) == size):
                close()
            owner = conv
            held.append(row)
        if sum(len(d[2]) for d in done) > 5000:
            yield batch()
            done.clear()
    if held:
        close()
    if done:
        yield batch()


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the states from chunk to chunk of each conversation."""
    owner, state = object(), 0
    for b in batches:
        entries = []
        for conv, exits in zip(b.column("conv_id").to_pylist(), b.column("exits").to_pylist(), strict=True):
            state = state if conv == owner else 0
            entries.append(state)
            owner, state = conv, exits[state]
        yield pa.RecordBatch.from_arrays([b.column("chunk"), b.column("end"), b.column("last"), pa.array(entries, pa.int32())],
                                         ["chunk", "end", "last", "entry"])


def _edits(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The edits of every chunk, now that the costs after it and the state before it are known."""
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("times", pa.int64()),
                        ("fault", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()),
                        ("digest", pa.binary())])
    fits = ("user", "user", "assistant", "user")
    for b in batches:
        out = []
        for c in b.to_pylist():
            state, conv, step = c["entry"], c["conv_id"], c["chunk"] * 4 * (size + 1)
            costs = _costs_after(c["turns_seen"], tuple(c["end"]))[1:]
            rows = zip(c["turns_seen"], costs, c["turns"], c["old_roles"], c["digests"], c["copiess"], c["faults"], strict=True)
            for symbol, after, turn, role, digest, copies, fault in rows:
                letters, last = _edit(after, symbol, state)
                if letters[0] == "I":
                    out.append((conv, step, "I", 1, None, None, None, fits[state], None))
                    state = _FORWARD[state]
                new = {"K": role, "R": fits[state], "D": None}[letters[-1]]
                gone = symbol == "x"
                out.append((conv, step + 1, letters[-1], copies if gone else 1, fault, turn, role, new, digest if new else None))
                if copies > 1 and not gone:
                    out.append((conv, step + 2, "D", copies - 1, "duplicate", turn, role, None, None))
                state, step = last, step + 4
            while c["last"] and state in (1, 2):
                out.append((conv, step, "I", 1, None, None, None, fits[state], None))
                state, step = _FORWARD[state], step + 1
        columns = zip(*out, strict=True) if out else [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema, strict=True)], schema=schema)


def _agreed_costs(chunks: DataFrame) -> DataFrame:
    """Add ``end`` (costs after the chunk, but for a constant) and ``last`` to every chunk."""
    along = Window.partitionBy("conv_id").orderBy("chunk")
    known, guess = (F.array(*map(F.lit, costs)) for costs in (END, (0, 0, 0, 0)))
    last = F.lead("chunk").over(along).isNull()
    state = chunks.withColumn("last", last).withColumn("end", F.when(F.col("last"), known).otherwise(guess))
    state = durable(state.withColumn("first", _first_costs("turns_seen", "end")))
    while True:
        true_end = F.when(F.col("last"), known).otherwise(F.lead("first").over(along))
        state = state.withColumn("true_end", true_end)
        wrong = durable(state.where("end <> true_end").withColumn("end", F.col("true_end")))
        if wrong.isEmpty():
            return state.drop("first", "true_end")
        again = wrong.withColumn("first", _first_costs("turns_seen", "end"))
        state = durable(state.where("end = true_end").unionByName(again).drop("true_end"))


def _faults(turns: DataFrame) -> DataFrame:
    """One row per different turn of a conversation, with its number of copies and first fault."""
    keys = ["conv", "at", "old_role", "digest"]
    once = turns.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min("blank").alias("blank"), F.min("cut").alias("cut"))
    first = once.groupBy("conv", "old_role", "digest").agg(F.min("at").alias("first_at"))
    fault = F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first_at"), "duplicate").when(F.col("cut"), "truncated")
    return once.join(first, ["conv", "old_role", "digest"]).select(*keys, "copies", fault.alias("fault"))


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The cheapest edits that make every conversation well-formed.

    ``turns`` has conv_id, turn, role and text. Turns are taken by number, nulls
    first, then by role and a digest of the text. Blank turns and those that repeat
    an earlier role and text have to go (3 each). Others are kept (0), get the
    role user or assistant (2) or go; turns with these roles and no text may be
    inserted (2). A text that stays without ending in ``.``, ``!`` or ``?`` costs 1.
    Of equally cheap edits the alphabetically first are taken.

    Returns one row per edit: conv_id, step (orders the edits of a conversation),
    edit (K keep, R new role, D delete, I insert), times (how many identical turns it
    deletes), fault (blank, duplicate, truncated or null), turn, old_role, role and
    text; the last two are null for deleted turns. Null roles and texts count as
    one space, null conv_ids as one conversation. Other columns are ignored, and an
    empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    # In structs nulls equal each other and come first.
    rows = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conv"), F.struct(F.col("turn").cast("long").alias("turn")).alias("at"),
        role.alias("old_role"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"),
        (~text.rlike(f"[^{_SPACE}]")).alias("blank"), (~text.rlike(rf"[.!?][{_SPACE}]*\z")).alias("cut"))
    keys = ["conv", "at", "old_role", "digest"]
    initial = F.substring("old_role", 1, 1)
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(symbol)).otherwise(symbol)
    ordered = _faults(rows.drop("text")).withColumn("symbol", symbol).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = ordered.select(F.spark_partition_id().cast("long").alias("part"), "conv.conv_id", "at.turn", "old_role", "digest", "copies", "fault", "symbol")
    chunks = stored(ordered.mapInArrow(
        lambda b: _chunks(b, chunk_turns), "conv_id long, chunk long, turns array<long>, old_roles array<string>, "
        "digests array<binary>, copiess array<long>, faults array<string>, turns_seen string"), "conversation-chunks")

    costs = _agreed_costs(chunks.select("conv_id", "chunk", "turns_seen"))
    costs = costs.withColumn("exits", _exits("turns_seen", "end")).drop("turns_seen")
    entries = costs.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(
        _entries, "chunk long, end array<int>, last boolean, entry int")
    edits = durable(chunks.join(entries, "chunk").mapInArrow(lambda b: _edits(b, chunk_turns), EDITS))

    texts = rows.groupBy(*keys).agg(F.first("text").alias("text"))
    kept = edits.where("digest is not null").select(
        "*", F.struct("conv_id").alias("conv"), F.struct("turn").alias("at")).join(texts, keys)
    columns = ["conv_id", "step", "edit", "times", "fault", "turn", "old_role", "role"]
    new = F.when(F.col("edit") == "I", "")
    return kept.select(*columns, "text").union(edits.where("digest is null").select(*columns, new.alias("text")))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the sorted edits of one conversation after the other, holding only counters."""
    names = [f.split()[0] for f in SUMMARY.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    prices = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    done, seen, owner = [], None, None

    def close() -> None:
        gaps = seen["high"] - seen["low"] + 1 - seen["turns"] if seen["turns"] else 0
        done.append((owner, gaps, *(seen[k] for k in names[2:6]), seen["cost"], "".join(seen["audit"]), seen["sha"].hexdigest()))

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)

    for b in batches:
        for conv, edit, times, fault, turn, old_role, role, text in zip(*(b.column(i).to_pylist() for i in range(8)), strict=True):
            if seen is None or conv != owner:
                if seen is not None:
                    close()
                owner, before = conv, None
                seen = dict.fromkeys(["turns", "low", "high", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
                seen |= {"audit": [], "sha": hashlib.sha256(), "any": False}
            if edit is None:
                continue
            seen["audit"].append(edit * times)
            seen["cost"] += prices[edit] * times + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if fault:
                seen[fault] += times
            if edit != "I":
                initial = old_role[:1]
                seen["illegal"] += times - 1 + (before is not None and before + initial not in ("su", "ua", "au"))
                before = initial
                if turn is not None and (not seen["turns"] or turn != seen["high"]):
                    seen["low"] = seen["low"] if seen["turns"] else turn
                    seen["high"], seen["turns"] = turn, seen["turns"] + 1
            if role is not None:
                seen["sha"].update(("\n" * seen["any"] + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                seen["any"] = True
        if len(done) > 1000:
            yield result()
            done.clear()
    if seen is not None:
        close()
    if done:
        yield result()


def summarize_repairs(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations``: what was wrong and what the repair did.

    ``edits`` come from ``repair_conversations``. Returns conv_id; gaps (missing turn
    numbers); blank, duplicate and truncated turns; illegal (neighbouring turns whose
    roles may not follow each other); cost and audit (letters) of the edits;
    repaired_sha256 of the repaired ``role:text`` lines. Conversations without edits
    have zeros and an empty audit. A SHA-256 needs its text in order, so each
    conversation runs through one task, which holds no more than a batch of it.
    """
    nothing: list[Column] = [F.lit(None).cast(t) for t in ("string", "long", "string", "long", "string", "string", "string")]
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(-1).cast("long"), *nothing).distinct()
    rows = edits.select("conv_id", "step", "edit", "times", "fault", "turn", "old_role", "role", "text").union(every)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return rows.drop("step").mapInArrow(_summaries, SUMMARY)
