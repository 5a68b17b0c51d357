"""The trie of conversation openings against one built from all openings in memory."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np

from strata.llm import prefix_trie
from strata.llm.prefix_trie import Parentheses, conversation_trie
from strata.llm.shared import table

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows, extra_ids=()):
    """The trie by listing every opening."""
    turns = defaultdict(list)
    for c in extra_ids:
        turns[c] = []
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(said)] for c, said in turns.items()}
    members, below = defaultdict(list), defaultdict(list)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    for opening in members:
        if opening:
            below[opening[:-1]].append(opening)
    leaves, saved = {}, {}
    for o in sorted(members, key=len, reverse=True):
        leaves[o] = sum(leaves[x] for x in below[o]) or 1
        saved[o] = sum(saved[x] for x in below[o]) + ((len(members[o]) - 1) * len(o[-1][1].encode()) if o else 0)
    return sorted((
        (min(m), len(o), min(members[o[:-1]]) if o else None, len(m), len(below[o]), leaves[o], saved[o],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(talks[c]) == len(o)).encode()).hexdigest())
        for o, m in members.items()), key=repr)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_trie_of_made_up_chats(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "STRETCH", 3)
    draw = random.Random(5)
    # Chats made up for the test: few different turns, so that openings are shared, copied and continued.
    rows = [(c, t, draw.choice(["user", "bot"]), draw.choice(["hi", "hé", "", "so"])) for c in range(80)
            for t in range(draw.choice([1, 2, 3, 9]))]
    rows += [(c, t, "user", "the same long talk") for c in range(100, 140) for t in range(12)]
    rows += [(200, None, None, None), (200, 1, None, "x" * 100_000), (201, None, "", ""), (None, 1, "user", "hi")]
    rows += [(202, 4, "user", "twice")] * 2
    assert found(conversation_trie(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_conversations_without_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "hi")]
    ids = spark.createDataFrame([(1,), (7,), (9,)], "conv_id long")
    assert found(conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)) == expected(rows, [1, 7, 9])
    assert found(conversation_trie(spark.createDataFrame([], SCHEMA))) == []


def test_columns_may_have_any_name(spark):
    rows = [(1, 0, "user", "hi", "extra"), (2, 0, "user", "hi", "extra")]
    named = spark.createDataFrame(rows, "depth long, first long, n string, saved string, conv string")
    got = found(conversation_trie(named, None, "depth", "first", "n", "saved"))
    assert got == expected([r[:4] for r in rows])


def test_trie_of_the_given_conversations(spark, data_root):
    for folder in ("odd", "sf0.01"):
        path = os.path.join(data_root, folder)
        turns = table(spark, path, "conversations")
        rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
        assert found(conversation_trie(turns)) == expected(rows)


def test_closing_parentheses_are_found_in_any_tree():
    draw = random.Random(2)
    for size in (1, 5, 40, 3_000):
        for deep in (0.1, 0.5, 0.9):
            steps, open_, close = [], [], {}
            left = size
            while left or open_:
                if left and (not open_ or draw.random() < deep):
                    open_.append(len(steps))
                    steps.append(1)
                    left -= 1
                else:
                    close[open_.pop()] = len(steps)
                    steps.append(-1)
            at = np.array(sorted(close))
            assert Parentheses(np.array(steps)).find_close(at).tolist() == [close[i] for i in at]
