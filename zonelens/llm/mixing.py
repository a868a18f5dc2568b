"""Interleaves the documents of several sources so that every stretch holds them in target shares.

Each source's documents form blocks. With the share ``w`` of all blocks, its block ``k``
(from 0) is released at turn ``floor(k / w)`` and due before turn ``ceil((k + 1) / w)``. Each
turn takes, of the released blocks, the one due first. So at every turn each source is
less than one block away from its share. The turns repeat after a fixed period, so one
small table of turns serves any number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from zonelens.operators.joins import broadcast_if_small
from zonelens.session import materialize
from zonelens.tables import load

# Turns after which the order of sources repeats; shares are multiples of one part in this. With many sources there are more, by this many for each.
PERIOD, TURNS_PER_SOURCE = 10_000, 10


def whole_shares(weights: list[float], period: int = PERIOD) -> list[int]:
    """The weights in whole parts of ``period``, by largest remainder; each gets one part at least."""
    if not 0 < len(weights) <= period or min(weights) <= 0:
        raise ValueError(f"needs 1 to {period} weights above zero")
    spare = period - len(weights)
    exact = [spare * w / sum(weights) for w in weights]
    parts = [int(x) for x in exact]
    for i in sorted(range(len(weights)), key=lambda i: parts[i] - exact[i])[:spare - sum(parts)]:
        parts[i] += 1
    return [1 + x for x in parts]


def turns(shares: list[int]) -> list[tuple[int, int, int]]:
    """(source, its block, turn) for one period, by earliest deadline among released blocks."""
    period = sum(shares)
    waiting = [(0, source, 0) for source in range(len(shares))]
    ready, out = [], []
    for turn in range(period):
        while waiting and waiting[0][0] <= turn:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // shares[source]), source, block))
        _, source, block = heapq.heappop(ready)
        out.append((source, block, turn))
        if block + 1 < shares[source]:
            heapq.heappush(waiting, ((block + 1) * period // shares[source], source, block + 1))
    return out


def mixed(docs: DataFrame, weights: dict | None = None, smoothing: float = 0.7, block_rows: int = 16, source: str = "source", doc_id: str = "doc_id", period: int | None = None) -> DataFrame:
    """Every row of ``docs`` with its ``position`` in the mix, by which a writer sorts.

    ``weights`` gives each source's target weight; sources it leaves out, or all without it,
    weigh their number of rows to the power ``smoothing``. Within a source rows follow a hash
    of the id. No row is dropped or repeated: once a source has run out, its turns stay
    empty (positions then have gaps) and the others keep their shares of the rest. Rows with
    a null source form a source of their own. A column ``position`` is replaced.
    """
    spark = docs.sparkSession
    stored = materialize(docs.drop("position").orderBy(source, F.xxhash64(doc_id), doc_id), "by-source")
    # The files are sorted, so a row's rank in its source follows from its index in its file and the files before.
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    rows = stored.select("*", part.alias("_part"), F.col("_metadata.row_index").alias("_index"))
    spans = rows.groupBy(F.col(source).alias("_source"), "_part").agg(F.min("_index").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first"))

    sizes = spans.groupBy("_source").agg(F.sum("_rows").alias("n")).orderBy("_source").collect()  # one row for each source
    period = period or max(PERIOD, TURNS_PER_SOURCE * len(sizes))
    shares = whole_shares([(weights or {}).get(x["_source"], x["n"] ** smoothing) for x in sizes], period) if sizes else []
    # One row for each source, and one for each turn.
    sources = spark.createDataFrame([(x["_source"], i, share) for i, (x, share) in enumerate(zip(sizes, shares))], StructType([
        StructField("_of", docs.schema[source].dataType), StructField("_number", IntegerType()), StructField("_share", IntegerType())]))
    plan = spark.createDataFrame(turns(shares), "_number int, _due_block int, _turn int")

    # One row for each file and source, as few as the table has files.
    spans = spans.join(broadcast_if_small(sources), F.col("_source").eqNullSafe(F.col("_of"))).select("_source", "_part", "_before", "_number", "_share")
    spans = spans.withColumnRenamed("_part", "_of_part")
    ranked = rows.join(F.broadcast(spans), F.col(source).eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of_part")))
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_index")).withColumn("_block", F.expr(f"_rank div {block_rows}"))
    ranked = ranked.withColumn("_due_block", (F.col("_block") % F.col("_share")).cast("int")).join(broadcast_if_small(plan), ["_number", "_due_block"])
    turn = F.expr("_block div _share") * period + F.col("_turn")
    return ranked.withColumn("position", turn * block_rows + F.col("_rank") % block_rows).select(*stored.columns, "position")


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mixed(load(spark, root, "documents").select("doc_id", "source"))
