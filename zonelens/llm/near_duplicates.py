"""Near-duplicate documents by SimHash fingerprints and a ring of fingerprint segments.

Two documents are linked if their 64-bit fingerprints differ in at most ``max_bits`` bits.
The eight bytes of a fingerprint form a ring. If two fingerprints differ in at most ``t``
bits, then from some byte on every run of ``n`` bytes differs in at most ``n * t / 8``
bits. The first bytes of that run are thus equal, and as long as the budget stays below
two, all bytes but one are. These equal bytes are the join keys (32 of the 64 bits for
``t = 3``), and the budgets of the run are checked before whole fingerprints are compared.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from zonelens.operators.components import connected_components
from zonelens.llm.words import text_bytes
from zonelens.session import materialize
from zonelens.tables import load

SEGMENTS = 8
ALL_BITS = (1 << 64) - 1
HASH_SEED = 42

# Distinct fingerprints that are compared with each other at once. Larger groups are
# split by further equal bits until they fit; no group can outgrow that splitting.
GROUP_LIMIT = 1024


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the lower-cased text's word shingles: a bit is set if over half the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-n // 65536)):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed 64-bit number; null and wordless texts have fingerprint zero."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(x, shingle_words) for x in text_bytes(texts)], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _segments(places) -> int:
    return sum(255 << 8 * (p % SEGMENTS) for p in places)


def ring_masks(max_bits: int) -> dict[int, int]:
    """The sets of equal bytes that one start on the ring can rely on, each with the run whose budget it must keep."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    equal, once = (max(n for n in range(1, SEGMENTS + 1) if n * max_bits < budget * SEGMENTS) for budget in (1, 2))
    masks: dict[int, int] = {}
    for start in range(SEGMENTS):
        run = range(start, start + once)
        for left_out in run[equal:] or [None]:
            mask = _segments(p for p in run if p != left_out)
            masks[mask] = _segments(run) if masks.get(mask, _segments(run)) == _segments(run) else ALL_BITS
    return masks


def _finer(mask: int, max_bits: int) -> list[int]:
    """``mask`` plus one of ``max_bits + 1`` even parts of the other bits: one part at least has no difference."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in part) for part in np.array_split(free, max_bits + 1) if len(part)]


def _joined(fingerprints: np.ndarray, run: int, max_bits: int) -> np.ndarray:
    """For each fingerprint of a group, the smallest one reachable over links within the group."""
    values = np.sort(fingerprints)
    differing = values[:, None] ^ values[None, :]
    near = np.bitwise_count(differing & np.uint64(run)) <= max_bits * run.bit_count() // 64
    near[near] = np.bitwise_count(differing[near]) <= max_bits
    label = np.arange(len(values))
    while True:
        new = np.where(near, label[None, :], len(values)).min(axis=1)
        if (new == label).all():
            return values[label[np.searchsorted(values, fingerprints)]]
        label = new


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints in column ``fp`` as all pairs within ``max_bits`` would.

    A group of fingerprints with equal key bits yields a link from each member to the
    smallest one it reaches there, not all its pairs.
    """
    spark = prints.sparkSession

    @F.arrow_udf("array<long>")
    def smallest(groups: pa.Array, runs: pa.Array) -> pa.Array:
        found = [_joined(np.array(g, np.int64).view(np.uint64), r & ALL_BITS, max_bits).view(np.int64)
                 for g, r in zip(groups.to_pylist(), runs.to_pylist())]
        return pa.array(found, pa.list_(pa.int64()))

    masks = ring_masks(max_bits)
    keyed = prints.select("fp", F.explode(F.array(*(
        F.struct(F.lit(_signed(m)).alias("mask"), F.lit(_signed(run)).alias("run")) for m, run in masks.items()))).alias("k"))
    keyed = keyed.select("fp", "k.mask", "k.run", F.col("fp").bitwiseAND(F.col("k.mask")).alias("part"))
    links = []
    while True:
        crowded = materialize(keyed.groupBy("mask", "part").count().where(F.col("count") > GROUP_LIMIT).select("mask", "part"), "crowded")
        dense = not crowded.isEmpty()
        fitting = keyed.join(crowded, ["mask", "part"], "left_anti") if dense else keyed
        groups = fitting.groupBy("mask", "part").agg(F.collect_list("fp").alias("fps"), F.first("run").alias("run")).where(F.size("fps") > 1)
        pairs = groups.select(F.explode(F.arrays_zip("fps", smallest("fps", "run").alias("roots"))).alias("p"))
        links.append(materialize(pairs.select(F.col("p.fps").alias("a"), F.col("p.roots").alias("b")).where("a <> b").distinct(), "links"))
        if not dense:
            break
        finer = {m: _finer(m, max_bits) for m in masks}
        steps = spark.createDataFrame([(_signed(m), _signed(f)) for m, fs in finer.items() for f in fs], "mask long, finer long")
        keyed = keyed.join(crowded, ["mask", "part"], "left_semi").join(F.broadcast(steps), "mask")
        keyed = keyed.select("fp", F.col("finer").alias("mask"), F.lit(-1).cast("long").alias("run"), F.col("fp").bitwiseAND(F.col("finer")).alias("part")).distinct()
        masks = {f: ALL_BITS for fs in finer.values() for f in fs}
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out


def near_duplicates(docs: DataFrame, max_bits: int, fp: str = "fp", doc_id: str = "doc_id") -> DataFrame:
    """Every row of ``docs``, which holds its fingerprint in column ``fp``, with its group of near duplicates.

    Adds ``component_id`` (the smallest id reachable over links, the row's own included;
    null if no row of the group has an id) and ``first_of_group`` (true for one row of each
    group: a row with that id). Columns of these names are replaced. Repeated rows and rows
    with a null id are documents of their own; a row with a null fingerprint counts as zero.
    """
    rows = docs.drop("component_id", "first_of_group", "_row", "_first").withColumn(fp, F.coalesce(fp, F.lit(0).cast("long")))
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col("_row").alias("row")))
    prints = materialize(rows.groupBy(F.col(fp).alias("fp")).agg(first.alias("_first")), "prints")
    roots = connected_components(fingerprint_links(prints.select("fp"), max_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    groups = rooted.groupBy("component").agg(F.min("_first").alias("_first"))
    placed = rooted.select(F.col("fp").alias(fp), "component").join(groups, "component").drop("component")
    return rows.join(materialize(placed, "groups"), fp).withColumn("component_id", F.col("_first.id")).withColumn(
        "first_of_group", F.col("_first.row") == F.col("_row")).drop("_first", "_row")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 3-word-shingle fingerprints link at three or fewer differing bits."""
    docs = load(spark, root, "documents").select("doc_id", fingerprint_column("text", 3).alias("fp"))
    return near_duplicates(docs, max_bits=3).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
