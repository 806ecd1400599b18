"""The tree of shared beginnings against a plain version over small made-up chats."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tidecast.llm import prefix_tree as module
from tidecast.llm.prefix_tree import NodeTable, gather_turns, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, depth string"


def brute_force(conversations):
    members = {}
    for conv, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    ends = {}
    for conv, turns in conversations:
        ends.setdefault(tuple(turns), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        text = ",".join(map(str, sorted(ends.get(node, []))))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved,
            hashlib.sha256(text.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def conversations():
    """Made-up chats over few texts, so that beginnings repeat; many are copies of one."""
    rng = random.Random(3)
    out = [(i, [("user", rng.choice(["a", "bé", ""])) for _ in range(rng.randint(0, 6))]) for i in range(120)]
    out += [(i, [("user", "a"), ("assistant", "hot")]) for i in range(200, 290)]
    return out + [(i, [("user", "a"), ("assistant", "hot")] + [("user", "x")] * 40) for i in range(300, 304)]


@pytest.mark.parametrize("size", [module.RANGE_TURNS, 1])
def test_tree_equals_plain_version(spark, size, monkeypatch):
    monkeypatch.setattr(module, "RANGE_TURNS", size)
    rows = [(c, [{"role": r, "text": t} for r, t in turns], "clash") for c, turns in conversations()]
    frame = spark.createDataFrame(
        [*rows, (None, [], "no id")], "conv_id long, turns array<struct<role: string, text: string>>, node string"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = prefix_tree(frame).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=str) == brute_force(conversations())


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c", "x"), (1, None, "user", None, "x"), (1, 1, None, "b", "x"), (1, 1, None, "b", "x"),
            (2, 0, "user", "z", None)]
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {1: [("user", ""), ("", "b"), ("", "b"), ("user", "c")], 2: [("user", "z")]}


def test_empty_table(spark):
    assert prefix_tree(gather_turns(spark.createDataFrame([], TURNS))).count() == 0


def test_every_digest_has_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = NodeTable(digests)
    assert sorted(table.slots(digests).tolist()) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots(digests[:1] + np.uint64(1))
    with pytest.raises(ValueError):
        NodeTable(np.repeat(digests[:1], 2, axis=0))
