"""Brings two copies of a set of names into step without sending all names.

The hashes of names are cut into ranges, and each copy tells a digest for each range. Ranges are cut
further only where digests differ, down to a few names; only those names are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.session import materialize

# Bits of the hash that one more level of ranges looks at, and names in the last ranges, about.
LEVEL_BITS, NAMES_IN_RANGE = 8, 64


def _digests(names: DataFrame, bits: int) -> DataFrame:
    return names.groupBy(F.shiftrightunsigned("hash", 64 - bits).alias("range")).agg(F.count("*").alias("n"), F.bit_xor("hash").alias("digest"))


def reconcile(first: DataFrame, second: DataFrame, first_name: str, second_name: str, key: str = "domain") -> tuple[DataFrame, dict]:
    """Names in only one of two copies, with the copy they are ``missing_from``, and how many ranges and names were exchanged.

    Both copies hold each name once.
    """
    copies = [materialize(names.select(key, F.xxhash64(key).alias("hash")), "copy") for names in (first, second)]
    most = max(copy.count() for copy in copies)
    depth = min(48, LEVEL_BITS * -(-max(1, (most // NAMES_IN_RANGE).bit_length()) // LEVEL_BITS))
    exchanged, differing = {"ranges": 0, "names": 0}, None
    leaves = [materialize(_digests(copy, depth), "digests") for copy in copies]
    for bits in range(LEVEL_BITS, depth + 1, LEVEL_BITS):
        wider = F.shiftrightunsigned("range", depth - bits)
        told = [leaf.groupBy(wider.alias("range")).agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest")) for leaf in leaves]
        if differing is not None:
            above = differing.withColumnRenamed("range", "_above")
            told = [t.join(above, F.shiftrightunsigned("range", LEVEL_BITS) == F.col("_above"), "left_semi") for t in told]
        a, b = (t.select("range", F.struct("n", "digest").alias(side)) for t, side in zip(told, "ab"))
        both = materialize(a.join(b, "range", "full"), "compared")
        exchanged["ranges"] += both.count()
        differing = materialize(both.where(~F.col("a").eqNullSafe(F.col("b"))).select("range"), "differing")
    sent = [copy.withColumn("range", F.shiftrightunsigned("hash", 64 - depth)).join(differing, "range", "left_semi").select(key, F.lit(side).alias("side"))
            for copy, side in zip(copies, (first_name, second_name))]
    names = materialize(sent[0].unionByName(sent[1]), "exchanged")
    exchanged["names"] = names.count()
    lone = names.groupBy(key).agg(F.count("*").alias("n"), F.min("side").alias("side")).where("n = 1")
    return lone.select(key, F.when(F.col("side") == first_name, second_name).otherwise(first_name).alias("missing_from")), exchanged
