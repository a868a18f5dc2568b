from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from zonelens.llm.conversation_trie import conversation_trie, with_places

DDL = "conv_id long, turn long, role string, text string, node string"


def trie_by_definition(turns, silent=()):
    """{turn texts: (smallest id, parent's, conversations, children, leaves, saved bytes)} and {id: turn texts}."""
    said = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple((r, t) for _, _, r, t in sorted(rows)) for c, rows in said.items()} | {c: () for c in silent if c not in said}
    members = defaultdict(list)
    for conv, seq in whole.items():
        for depth in range(len(seq) + 1):
            members[seq[:depth]].append(conv)
    out = {}
    for seq in members:
        below = [s for s in members if s[:len(seq)] == seq]
        children = [s for s in below if len(s) == len(seq) + 1]
        leaves = sum(not any(s[:-1] == b for s in members if s) for b in below)
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        out[seq] = (min(members[seq]), min(members[seq[:-1]]) if seq else None, len(members[seq]), len(children), leaves, saved)
    return out, whole


def check(spark, turns, silent=()):
    want, whole = trie_by_definition(turns, silent)
    convs = spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None
    nodes, ends = conversation_trie(spark.createDataFrame(turns, DDL), convs)
    rows = nodes.collect()
    got = sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in rows)
    assert got == sorted((len(seq), c, -1 if p is None else p, *rest) for seq, (c, p, *rest) in want.items())
    depth = {r.node: r.depth for r in rows}
    assert {r.conv_id: depth[r.node] for r in ends.collect()} == {c: len(seq) for c, seq in whole.items()}


def test_totals_equal_those_by_definition(spark):
    rng = np.random.default_rng(3)
    turns = [(c, t, "user" if t % 2 == 0 else None, None if t == 3 else f"é{int(rng.integers(0, 2 + (t > 1)))}", "x")
             for c in range(60) for t in range(int(rng.integers(1, 7)))]
    turns += [(100, t, "user", "long", "x") for t in range(37)]  # an unbranched chain
    turns += [turns[0], (5, None, "user", "no turn number", "x"), (5, 0, "user", "a tie", "x"), (None, 0, "user", "no conversation", "x")]
    check(spark, turns, silent=[3, 200, 201])
    check(spark, [(7, 0, "user", "alone", "x")])


def test_without_conversations_there_is_no_node(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], DDL))
    assert nodes.count() == ends.count() == 0


def test_one_key_may_spread_over_many_partitions(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2500, 1).otherwise(F.col("id")).alias("key"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = with_places(rows, "key", [F.col("id")]).where("key = 1").orderBy("id").collect()
        assert [r.place for r in places] == list(range(1, 2501))
        deep = rows.select("key", "id", F.lit("r").alias("role"), F.lit("t").alias("text")).where("id < 1200")
        nodes, _ = conversation_trie(deep, conv_id="key", turn="id")
        assert sorted((r.depth, r.n_leaves) for r in nodes.collect()) == [(d, 1) for d in range(1201)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
