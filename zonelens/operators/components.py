"""Connected components of a graph given as links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.session import materialize


def _towards_smallest(arcs: DataFrame) -> DataFrame:
    """Links every node ``b`` that meets ``a`` to the smallest node around ``a``, itself included."""
    smallest = arcs.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("root"))
    return arcs.join(smallest, "a")


def _large_star(links: DataFrame) -> DataFrame:
    arcs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _towards_smallest(arcs).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` run from the larger node ``a`` to the smaller ``b``."""
    near = _towards_smallest(links)
    moved = near.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(near.select("a", F.col("root").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node that has a link, as ``node`` and ``component`` (its smallest node).

    ``links`` has two columns of one ordered type, in either direction; repeats, loops
    and null ends are allowed and add nothing. Each pass replaces links by links to the
    smallest neighbour, so stars merge in a logarithmic number of passes and no task
    gathers a component. Each pass is written to the shared checkpoint folder.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    now, seen = materialize(ends.where("a <> b").distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        now = materialize(_small_star(_large_star(now)).distinct(), "links")
