"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from fxledger.llm.conversation_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, extra string"
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SPACE = " \t\n\v\f\r"


@pytest.fixture
def many_pieces(spark):
    """Sorted rows stay in as many tasks as there are shuffle partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] or ""))


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = (text or "").strip(SPACE)
        if not words:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append(None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def expected(rows):
    """(cost, audit, hash) of the cheapest repair, the least audit first."""
    rows = in_order(rows)
    found = faults(rows)
    names = {"u": "user", "a": "assistant"}
    behind = {0: (0, "", ()), 1: (10, "II", ("user:", "assistant:")), 2: (5, "I", ("assistant:",)), 3: (0, "", ())}
    for (_, role, text), fault in zip(reversed(rows), reversed(found)):

        @cache
        def best(state, inserted=0, behind=behind, role=role, text=text, fault=fault):
            def then(cost, edit, lines, rest):
                return (cost + rest[0], edit + rest[1], lines + rest[2])

            options = [then(2, "D", (), behind[state])]
            for initial, name in names.items():
                to = FOLLOWS.get((state, initial))
                if to is not None and fault not in ("blank", "duplicate"):
                    options.append(then(1 + 5 * (fault == "truncated"), "R", (f"{name}:{text}",), behind[to]))
                if to is not None and inserted < 3:
                    options.append(then(5, "I", (f"{name}:",), best(to, inserted + 1)))
            to = FOLLOWS.get((state, (role or "")[:1]))
            if to is not None and fault not in ("blank", "duplicate"):
                options.append(then(5 * (fault == "truncated"), "K", (f"{role}:{text}",), behind[to]))
            return min(options, key=lambda o: o[:2])

        behind = {state: best(state) for state in range(4)}
    cost, audit, lines = behind[0]
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def random_turns(rng, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "A longer answer."]
    return [
        (rng.choice([None, *range(n)]), rng.choice(roles), f"{text}" if text is None or rng.random() < 0.3 else f"{i} {text}")
        for i, text in enumerate(rng.choices(texts, k=n))
    ]


def checked(spark, conversations):
    rows = [(c, *row, "x") for c, turns in conversations.items() for row in turns]
    reports = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert reports.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        got = reports[conv_id]
        assert (got["cost"], got["audit"], got["repaired_sha256"]) == expected(turns)
        found = faults(in_order(turns))
        assert [got[k] for k in ("blank", "duplicate", "truncated")] == [
            found.count(k) for k in ("blank", "duplicate", "truncated")
        ]
        initials = [(role or "")[:1] for _, role, _ in in_order(turns)]
        pairs = [a + b for a, b in zip(initials, initials[1:])]
        assert got["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)
        numbers = {turn for turn, _, _ in turns if turn is not None}
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_random_conversations(spark):
    rng = random.Random(3)
    checked(spark, {c: random_turns(rng, rng.randint(1, 9)) for c in range(150)})


def test_a_long_conversation_is_repaired_in_pieces(spark, many_pieces):
    rng = random.Random(4)
    long = [(i, rng.choice(["user", "assistant"]), f"{i} said.") for i in range(900)]
    checked(spark, {1: random_turns(rng, 5), 2: long, 3: random_turns(rng, 5)})


def test_a_guess_that_stays_wrong_is_corrected(spark, many_pieces):
    # Blank turns leave every vector as it is, so the costs behind them reach all pieces.
    checked(spark, {1: [(0, "user", "Well.")] + [(i, "user", "") for i in range(1, 400)]})


def test_many_equal_turns_and_odd_ids(spark):
    checked(spark, {None: [(1, "user", "Hi.")], 7: [(2, "user", "Hi.")] * 500 + [(3, "assistant", "Yes.")]})


def test_repaired_turns_are_in_order(spark):
    rows = [(1, 0, "assistant", "Hello.", None), (1, 1, "assistant", "x" * 200_000 + ".", None)]
    turns = repaired_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("place", "step").collect()
    assert [(t["edit"], t["role"], len(t["text"])) for t in turns] == [("R", "user", 6), ("K", "assistant", 200_001)]


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
