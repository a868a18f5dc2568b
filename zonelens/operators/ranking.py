"""Global ranking without a single-partition window.

A global ``row_number`` puts every row in one task. Instead the rows are sorted
with range partitioning, numbered within each partition, and offset by the row
counts of the partitions before them (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelens.session import materialize


def global_rank(df: DataFrame, order, out: str = "rank") -> DataFrame:
    """Adds ``out``: 1-based position of each row in the total ``order`` (ties must be broken by ``order``).

    The sorted rows are written once with their partition number as a column,
    so the per-partition counts and the numbering read the same assignment.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()), "ranked")
    local = ordered.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_part", "_off")
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(out, (F.col("_off") + F.col("_pos")).cast("int")).drop("_part", "_pos", "_off")


def top_k(df: DataFrame, k: int, order, out: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank; each partition keeps only its own top k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))
