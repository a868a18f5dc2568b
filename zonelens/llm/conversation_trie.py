"""Merges conversations that begin alike into a trie, and totals what lies below each node.

A node stands for a sequence of first turns that one or more conversations share. It is named
by a 128-bit hash, the combined hashes of its turns and their places, so a node's parent
follows from its own last turn and no conversation has to lie in one task. Totals over subtrees
come from parallel tree contraction: each round takes unary chains out of the tree (compress)
and adds leaves to their parents (rake), until nothing is left. The chains are then put back, last
round first, and each of their nodes gets its total from the node below the chain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelens.session import materialize

ROOT = "named_struct('a', 0L, 'b', 0L)"


def _ordered(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The rows sorted by ``key`` and ``order`` and stored, with their place ``_at`` and the number ``_part`` of the partition that sorted them."""
    # Borders between partitions follow from the key and the first of ``order``, so the driver samples no texts.
    in_order = rows.repartitionByRange(key, order[0]).sortWithinPartitions(key, *order)
    stored = materialize(in_order.withColumn("_at", F.monotonically_increasing_id()), "in-order")
    return stored.withColumn("_part", F.shiftright("_at", 33))


def _cut(ordered: DataFrame, key: str) -> DataFrame:
    """Keys whose rows lie in several partitions, at most one for each border between two."""
    ends = ordered.groupBy("_part").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    ends = ends.select(F.explode(F.array_distinct(F.array("first", "last"))).alias(key))
    return F.broadcast(materialize(ends.groupBy(key).count().where("count > 1").select(key), "cut-keys"))


def with_places(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Adds each row's ``place`` (from 1) among the rows of its ``key``; a key with very many rows is numbered by several tasks."""
    ordered = _ordered(rows, key, order)
    return _with_places(ordered, _cut(ordered, key), key).drop("_at", "_part")


def _with_places(ordered: DataFrame, cut: DataFrame, key: str) -> DataFrame:
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.join(cut, key, "left_semi").groupBy(key, "_part").count()
    before = parts.select(key, "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_at"))
    rows = ordered.withColumn("_own", own).join(F.broadcast(before), [key, "_part"], "left")
    return rows.withColumn("place", F.coalesce("_before", F.lit(0)) + F.col("_own")).drop("_before", "_own")


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn, the node that it completes and the node before: ``conv``, ``depth``, ``node``, ``parent``, ``size``.

    ``turns`` has ``conv``, ``turn``, ``role`` and ``text``. Only the sort moves texts.
    """
    said = turns.select("conv", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    hashes = [F.xxhash64(F.lit(side), "role", "text").alias(side) for side in "ab"]
    in_order = said.repartitionByRange("conv", F.asc_nulls_first("turn")).sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "text")
    sorted_rows = in_order.withColumn("_at", F.monotonically_increasing_id())
    ordered = materialize(sorted_rows.select("conv", "_at", *hashes, F.octet_length("text").cast("long").alias("size")), "turns")
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33))
    cut = _cut(ordered, "conv")

    def numbered(rows: DataFrame) -> DataFrame:
        return _with_places(rows, cut, "conv").withColumns({side: F.xxhash64(F.lit(side), "place", "a", "b") for side in "ab"})

    earlier = Window.partitionBy("conv").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = numbered(ordered.join(cut, "conv", "left_semi")).groupBy("conv", "_part").agg(*[F.bit_xor(s).alias(s) for s in "ab"])
    parts = parts.select("conv", "_part", *[F.coalesce(F.bit_xor(s).over(earlier), F.lit(0)).alias(f"_{s}") for s in "ab"])
    so_far = Window.partitionBy("conv", "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    rows = numbered(ordered).withColumns({f"{s}_here": F.bit_xor(s).over(so_far) for s in "ab"})
    rows = rows.join(F.broadcast(parts), ["conv", "_part"], "left")
    node = {s: F.col(f"{s}_here").bitwiseXOR(F.coalesce(f"_{s}", F.lit(0))) for s in "ab"}
    parent = {s: node[s].bitwiseXOR(F.col(s)) for s in "ab"}
    # The first turn leaves nothing of the hash, which is the root's name.
    return rows.select("conv", F.col("place").alias("depth"), F.struct(*[node[s].alias(s) for s in "ab"]).alias("node"),
                       F.struct(*[parent[s].alias(s) for s in "ab"]).alias("parent"), "size")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """For each ``node`` of a forest, the sums of ``values`` over itself and all below it.

    ``tree`` has ``node`` (a struct of two longs ``a`` and ``b``), ``parent`` (null for a root) and
    ``values``. A round takes out all leaves and unary chains, so what is left has at most half as
    many leaves as before. Chains shorten by pointer doubling. Every step is stored.
    """
    # What the chain that was taken out above a node adds to each value on the way up.
    skipped = [f"{v}_skipped" for v in values]
    both = [*zip(values, skipped)]
    active = tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(s) for s in skipped])
    finished, chains = [], []
    while not active.isEmpty():
        below = active.where("parent is not null").groupBy("parent").agg(
            F.count("*").alias("children"), F.struct(F.max("node.a").alias("a"), F.max("node.b").alias("b")).alias("child"),
            *[F.sum(s).alias(f"_{s}") for s in skipped])
        below = materialize(below.withColumnRenamed("parent", "node"), "children")
        only = below.where("children = 1").select(F.col("child").alias("node"), F.lit(True).alias("only_child"))
        marked = materialize(active.join(below, "node", "left").join(only, "node", "left"), "marked")

        unary = marked.where("children = 1")
        chain = unary.select("node", F.col("child").alias("next"), *[(F.col(v) + F.col(f"_{s}")).alias(v) for v, s in both])
        chain = _to_chain_ends(chain, values)
        heads = unary.where("only_child is null").select("node", F.struct("parent", *skipped).alias("above"))
        heads = chain.join(heads, "node").select(
            F.col("next").alias("node"), F.struct("above.parent", *[(F.col(v) + F.col(f"above.{s}")).alias(s) for v, s in both]).alias("above"))
        rest = marked.where("children is null or children > 1").join(heads, "node", "left")
        moved = [F.when(F.col("above").isNotNull(), F.col(f"above.{c}")).otherwise(F.col(c)).alias(c) for c in ("parent", *skipped)]
        rest = materialize(rest.select("node", "children", *values, *moved), "without-chains")
        chains.append(chain)

        leaves = rest.where("children is null")
        finished.append(leaves.select("node", *values))
        raked = leaves.groupBy("parent").agg(*[F.sum(F.col(v) + F.col(s)).alias(f"_{v}") for v, s in both]).withColumnRenamed("parent", "node")
        active = rest.where("children is not null").join(raked, "node", "left")
        active = materialize(active.select("node", "parent", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values], *skipped), "raked")

    totals = reduce(DataFrame.unionByName, finished) if finished else tree.select("node", *values)
    for chain in reversed(chains):
        below = totals.select(F.col("node").alias("next"), *[F.col(v).alias(f"_{v}") for v in values])
        back = chain.join(below, "next").select("node", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
        totals = totals.unionByName(materialize(back, "expanded"))
    return totals


def _to_chain_ends(chain: DataFrame, values: list[str]) -> DataFrame:
    """Moves ``next`` of each chain node to the first node below the chain, and adds up ``values`` on the way there.

    Each pass doubles the distance. Nodes that have arrived only serve the others as stations.
    """
    arrived, moving = [], materialize(chain, "chain")
    while not moving.isEmpty():
        stations = reduce(DataFrame.unionByName, arrived, moving)
        stations = stations.select(F.col("node").alias("next"), F.col("next").alias("_next"), *[F.col(v).alias(f"_{v}") for v in values])
        stepped = materialize(moving.join(stations, "next", "left"), "chain")
        arrived.append(stepped.where("_next is null").select("node", "next", *values))
        moving = stepped.where("_next is not null").select("node", F.col("_next").alias("next"), *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
    return reduce(DataFrame.unionByName, arrived) if arrived else chain


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, as its nodes and the node at which each conversation ends.

    Turns follow ``turn`` (null first), then role and text; null roles and texts are empty, and
    repeated rows are further turns. ``conversations`` may name conversations without turns; they
    end at the root. Rows without a conversation id are left out. Without any conversation there is no node.

    Nodes have ``node``; ``depth``, their number of turns; ``parent`` (null for the root); ``conv_id``, the
    smallest conversation that begins with these turns, and ``parent_conv_id``, that of the parent;
    ``n_convs``, how many begin with them; ``n_children``; ``n_leaves``, the nodes without children in the
    subtree; and ``saved_bytes``, the UTF-8 bytes of text in the subtree that one copy of each
    shared turn saves. The second table has ``conv_id`` and ``node``.
    """
    columns = {"conv": conv_id, "turn": turn, "role": role, "text": text}
    rows = materialize(_prefixes(turns.select(*[F.col(c).alias(k) for k, c in columns.items()]).where("conv is not null")), "prefixes")
    ends = rows.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv", "last.node")
    if conversations is not None:
        silent = conversations.select(F.col(conv_id).alias("conv")).where("conv is not null").distinct()
        ends = ends.unionByName(silent.join(rows.where("depth = 1"), "conv", "left_anti").withColumn("node", F.expr(ROOT)))
    ends = materialize(ends, "ends")

    root = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.expr(ROOT).alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).alias("parent"), "conv", "n_convs", F.lit(0).cast("long").alias("saved"))
    nodes = rows.groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("parent.a").alias("a"), F.min("parent.b").alias("b"), F.min("conv").alias("conv"),
        F.count("*").alias("n_convs"), F.min("size").alias("size"))
    nodes = nodes.select("node", "depth", F.struct("a", "b").alias("parent"), "conv", "n_convs", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    nodes = materialize(nodes.unionByName(root), "nodes")

    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = materialize(nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")), "nodes")
    sums = subtree_sums(nodes, ["leaves", "saved"]).select("node", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    nodes = nodes.drop("leaves", "saved").join(above, "parent", "left").join(sums, "node")
    return nodes.withColumnRenamed("conv", "conv_id"), ends.withColumnRenamed("conv", "conv_id")
