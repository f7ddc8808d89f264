"""The trie of conversation beginnings against brute force, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from plinth.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, node string, size string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(turns: list[tuple], others: list[int] = ()) -> set[tuple]:
    convs: dict[int, list] = {c: [] for c in others}
    for conv, turn, role, text in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv in sorted(convs):
        path = tuple(t[2:] for t in sorted(convs[conv]))
        ends.setdefault(path, []).append(conv)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
    saved = {p: (len(m) - 1) * len(p[-1][1].encode()) if p else 0 for p, m in members.items()}
    children: dict[tuple, int] = {}
    for p in members:
        if p:
            children[p[:-1]] = children.get(p[:-1], 0) + 1
    leaves, total = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            total[p[:d]] += saved[p]
    digest = {p: hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest() for p in members}
    return {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), children.get(p, 0), leaves[p], total[p], digest[p])
        for p, m in members.items()
    }


def made_up_turns() -> list[tuple]:
    """Conversations with common beginnings, some of them deep, with nulls, ties and odd texts."""
    rng = random.Random(3)
    stories = [[("user" if i % 2 else "assistant", f"t{rng.randrange(2)} é") for i in range(n)] for n in (3, 40, 300)]
    turns = []
    for conv in range(40):
        story = rng.choice(stories)
        cut = rng.randrange(len(story) + 1)
        own = [("user", f"own {rng.randrange(3)}") for _ in range(rng.randrange(4))]
        turns += [(conv * 7, i, role, text) for i, (role, text) in enumerate(story[:cut] + own)]
    turns += [(3, None, None, None), (3, 1, "user", "b"), (3, 1, "user", "a"), (3, 1, "user", "a"), (None, 1, "user", "a")]
    turns += [(4, None, "", ""), (4, 5, "user", "a"), (5, 1, "user", "long " * 300_000), (6, 0, "user", "long " * 300_000)]
    rng.shuffle(turns)
    return turns


@pytest.mark.parametrize("band", [2, 16])
def test_trie_equals_brute_force(spark, monkeypatch, band):
    monkeypatch.setattr("plinth.llm.prefix_trie.BAND", band)
    turns = made_up_turns()
    rows = [(*t, "x", "y", "z") for t in turns]
    others = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), others).select(*COLUMNS).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(turns, [1, 2])


def test_no_conversations_give_no_rows(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_conversations_without_turns_meet_in_the_root(spark):
    got = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(9,), (10,)], "conv_id bigint"))
    assert {tuple(r) for r in got.select(*COLUMNS).collect()} == brute_force([], [9, 10])
