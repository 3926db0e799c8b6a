"""The prefix trie against one that holds every beginning in memory."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from quotelake.llm import prefix_trie as operator

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _expected(said: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conversation, turns in sorted(said.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conversation)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * words
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node], saved[node])
        for node, ids in members.items()
    )


@pytest.mark.parametrize("tail", [0, 500_000])
def test_trie_equals_one_in_memory(spark, monkeypatch, tail):
    monkeypatch.setattr(operator, "TAIL_TURNS", tail)
    monkeypatch.setattr(operator, "SPREAD_LEVELS", 2)
    # made-up chat turns: shared openings, whole copies, null parts, a null place, and conversations of no turns
    said = {i: tuple(("user" if d % 2 == 0 else "bot", f"turn {d} {i % (d + 1)}") for d in range(i % 7)) for i in range(60)}
    said |= {70: (("", ""), ("bot", "hi")), 71: (("", ""),)}
    rows = [(i, d or None, role or None, text or None, "x") for i, turns in said.items() for d, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], SCHEMA).repartition(3)
    known = spark.createDataFrame([(i, "x") for i in [*said, 5, None]], "conv_id long, words string")
    trie = operator.prefix_trie(frame, known)
    found = [tuple(-1 if x is None else x for x in row) for row in trie.nodes.drop("a", "b").collect()]
    assert sorted(found) == _expected(said)
    assert sorted(row.conv_id for row in trie.endings.collect()) == sorted(said)


def test_digests_cover_every_ending_in_order(spark, monkeypatch):
    monkeypatch.setattr(operator, "_IDS_A_PIECE", 7)
    rows = [(1, 2, i) for i in range(-5, 300)] + [(1, 3, 4), (0, 9, 11), (0, 9, 10)]
    endings = spark.createDataFrame(rows, "a long, b long, conv_id long").repartition(4)
    found = {(row.a, row.b): row.ends_sha256 for row in operator.ending_digests(endings).collect()}
    texts = {(1, 2): ",".join(map(str, range(-5, 300))), (1, 3): "4", (0, 9): "10,11"}
    assert found == {node: hashlib.sha256(text.encode()).hexdigest() for node, text in texts.items()}


def test_no_conversations_give_no_nodes(spark):
    assert operator.prefix_trie(spark.createDataFrame([], SCHEMA)).nodes.count() == 0
