"""Nearest vectors by inner product: cross-polytope hashing, then exact scores of the candidates.

In each table a random rotation turns a unit vector, which is then filed under the signed
axis closest to it. Rotations are made of sign flips and Hadamard transforms, so they need no
matrix. A query looks under its few closest axes in every table, and is compared exactly,
on the original vectors, with all it finds there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonelens.session import materialize
from zonelens.tables import load

TABLES = 16
PROBES = 6
SEED = 7

# Vectors of one table and axis that a task compares at once; more are dealt to several tasks.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096

# Rows that a query should meet, counted in each table; below, hashing may have missed near ones.
FEW_ROWS = 1_000

# Beyond the rounding error of a matrix product of unit-sized numbers.
SLACK = 1e-9


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, whose length is a power of two, scaled to keep lengths."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def closest_axes(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """For each vector and table, its ``probes`` closest signed axes, numbered from 0 within all tables."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    flips = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, 3, width))
    out = np.empty((len(vectors), tables, probes), np.int64)
    for table in range(tables):
        turned = padded
        for flip in flips[table]:
            turned = hadamard(turned * flip)
        both = np.concatenate([-turned, turned], axis=1)
        out[:, table] = table * 2 * width + np.argsort(both, axis=1, kind="stable")[:, ::-1][:, :probes]
    return out.reshape(len(vectors), -1)


def _matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(arrays), -1)


def axes_column(vector: str, tables: int, probes: int) -> Column:
    @F.arrow_udf("array<long>")
    def axes(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int64()))
        return pa.array(list(closest_axes(_matrix(vectors), tables, probes)), pa.list_(pa.int64()))

    return axes(vector)


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, row id, score) of the ``k`` best rows for each query; ties go to the smaller row id."""
    rough = np.where(query_ids[:, None] == row_ids[None, :], -np.inf, queries @ rows.T)
    least = np.partition(rough, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(queries), -np.inf)
    q, r = np.nonzero((rough >= least[:, None] - SLACK) & (rough > -np.inf))
    # Summed pair by pair, so that equal vectors get equal scores whatever block they are in.
    score = (queries[q] * rows[r]).sum(axis=1)
    order = np.lexsort((row_ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[place < k]], row_ids[r[place < k]], score[place < k]


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest ``rows`` found for each of ``queries``, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an id and a vector of numbers. A row is no candidate for a query of its
    own id; repeated ids count once. Vectors that are null, zero, or hold nulls or non-finite
    numbers take no part, nor do those of another length than most have. A query that met few rows in
    the tables, or found fewer than ``k``, is compared with all rows, in blocks. More ``tables`` or
    ``probes`` find more of the true neighbours. Hashing goes by direction, so it finds most
    where vectors have about the same length.
    """
    def usable(df: DataFrame) -> DataFrame:
        bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select(F.col(vec_id).alias("id"), F.col(vector).alias("v")).where(
            F.col("id").isNotNull() & F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))

    rows, queries = usable(rows), usable(queries)
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = length["length"] if length else 0
    rows, queries = rows.where(F.size("v") == length), queries.where(F.size("v") == length)
    filed = materialize(rows.withColumn("axis", F.explode(axes_column("v", tables, 1))), "filed")
    asked = materialize(queries.withColumn("axis", F.explode(axes_column("v", tables, probes))), "asked")
    found = _compared(asked, filed, k)

    # Rows that a query met, counted in each table. Who met few is compared with all rows.
    sizes = F.broadcast(filed.groupBy("axis").count())
    met = asked.join(sizes, "axis", "left").groupBy("id").agg(F.sum(F.coalesce("count", F.lit(0))).alias("met"))
    enough = found.groupBy(F.col("query_id").alias("id")).agg(F.countDistinct("vec_id").alias("n")).where(F.col("n") >= k)
    lonely = materialize(met.where(F.col("met") >= FEW_ROWS).join(enough, "id", "left_semi").select("id"), "served")
    lonely = materialize(queries.join(lonely, "id", "left_anti").withColumn("axis", F.lit(0).cast("long")), "lonely")
    if not lonely.isEmpty():
        found = found.unionByName(_compared(lonely, rows.withColumn("axis", F.lit(0).cast("long")), k))

    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _compared(asked: DataFrame, filed: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows under each axis for each query that looks there.

    Full axes are cut into blocks, and every block of queries meets every block of rows.
    """
    # One row for each axis of each table.
    blocks = F.broadcast(filed.groupBy("axis").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks")).join(
        asked.groupBy("axis").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "axis"))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    filed = filed.join(blocks, "axis").withColumn("row_block", deal("row_blocks")).withColumn("query_block", every("query_blocks"))
    asked = asked.join(blocks, "axis").withColumn("query_block", deal("query_blocks")).withColumn("row_block", every("row_blocks"))

    def compare(asked: pa.Table, filed: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(asked) and len(filed):
            vectors, ids = zip(*((_matrix(t["v"].combine_chunks()), t["id"].to_numpy()) for t in (asked, filed)))
            found = best_pairs(vectors[0], ids[0], vectors[1], ids[1], k)
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    key = ["axis", "row_block", "query_block"]
    columns = [*key, "id", "v"]
    return asked.select(columns).groupBy(key).cogroup(filed.select(columns).groupBy(key)).applyInArrow(compare, "query_id long, vec_id long, score double")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = load(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)
