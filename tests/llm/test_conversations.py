"""Repair of conversations against a brute-force search. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tunelake.llm.conversation_repair import repair_conversations, summarize_repairs

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, audit, repaired lines) by trying edits in order of cost, then alphabet."""
    live, seen = [], set()
    for role, text in rows:
        gone = not text.strip(" \t\n\v\f\r") or (role, text) in seen
        seen.add((role, text))
        live.append((role, text, gone, text.rstrip(" \t\n\v\f\r")[-1:] not in (".", "!", "?")))
    allowed = re.compile(r"(s?(ua)*u?)?")
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(live) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        state = (at, roles[:1] == "s" and len(roles) == 1, len(roles) > 0, roles[-1:])
        if state in done:
            continue
        done.add(state)
        steps = [("I", r, 2, at, "") for r in ("user", "assistant")]
        if at < len(live):
            role, text, gone, cut = live[at]
            steps.append(("D", None, 3, at + 1, ""))
            if not gone:
                steps.append(("K", role, cut, at + 1, text))
                steps += [("R", r, 2 + cut, at + 1, text) for r in ("user", "assistant")]
        for letter, role, price, next_at, text in steps:
            new = roles + (role or "")[:1]
            if role is None:
                heapq.heappush(queue, (cost + price, audit + letter, next_at, roles, lines))
            elif len(new) > len(roles) and allowed.fullmatch(new):
                heapq.heappush(queue, (cost + price, audit + letter, next_at, new, (*lines, f"{role}:{text}")))


def random_turns(rng, n):
    texts = ["Yes.", "No", "Why?", "", " \t", "Go on!\n", "half a sentence", *(f"Answer {i}." for i in range(n))]
    return [(i, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "User"]), rng.choice(texts)) for i in range(n)]


@pytest.mark.parametrize("chunk_turns", [2, 1000])
def test_repairs_are_the_cheapest(spark, chunk_turns):
    rng = random.Random(3)
    conversations = {c: random_turns(rng, rng.randrange(1, 14)) for c in range(150)} | {999: random_turns(rng, 120)}
    rows = [(c, *t) for c, turns in conversations.items() for t in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, TURNS)
    found = {r["conv_id"]: r for r in summarize_repairs(repair_conversations(table, chunk_turns), table).collect()}
    assert found.keys() == conversations.keys()
    for c, turns in conversations.items():
        cost, audit, text = cheapest([(role, text) for _, role, text in turns])
        got = found[c]
        assert (got["cost"], got["audit"]) == (cost, audit)
        assert got["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_counts_of_faults_with_nulls_gaps_and_repeated_rows(spark):
    rows = [(1, None, "system", "Be kind."), (1, 3, "user", "Hello?"), (1, 3, "user", "Hello?"), (1, 6, "assistant", None),
            (1, 7, None, "No role"), (2, None, "user", "Hi."), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found.")]
    extra = spark.createDataFrame([(*r, 1.5, "x") for r in rows], TURNS + ", step double, fault string")
    known = extra.select("conv_id").union(spark.createDataFrame([(5,)], "conv_id long"))
    found = {r["conv_id"]: r[1:8] for r in summarize_repairs(repair_conversations(extra), known).collect()}
    assert found == {
        1: (2, 1, 1, 1, 2, 9, "KKDDR"), 2: (0, 0, 0, 0, 0, 2, "KI"), None: (0, 0, 0, 0, 0, 0, "KK"), 5: (0, 0, 0, 0, 0, 0, "")}


def test_repaired_turns_and_empty_tables(spark):
    rows = [(1, 0, "assistant", "Word " * 50_000 + "."), (1, 1, "assistant", "Second answer.")]
    edits = repair_conversations(spark.createDataFrame(rows, TURNS)).orderBy("step").collect()
    assert [e["edit"] for e in edits] == ["R", "K"]
    assert [e["role"] for e in edits if e["role"]] == ["user", "assistant"]
    assert edits[0]["text"] == rows[0][3]
    nothing = spark.createDataFrame([], TURNS)
    assert repair_conversations(nothing).count() == 0
    assert summarize_repairs(repair_conversations(nothing), nothing).count() == 0
