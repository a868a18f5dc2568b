"""How stored answers and sightings of names developed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelens.functions.hosts import clean_host
from zonelens.functions.times import epoch_seconds, whole_second
from zonelens.operators.answers import normalize_observations
from zonelens.operators.changes import as_set

SLICE_SECONDS = 3600


def _joined_runs(rows: DataFrame, key: list[str]) -> DataFrame:
    """Merges neighbours in time with equal rcode and answers, within ``key``; adds their number ``period``."""
    in_time = Window.partitionBy(*key).orderBy("first")
    value = F.struct("rcode", "answers")
    numbered = rows.withColumn("starts", (~value.eqNullSafe(F.lag(value).over(in_time))).cast("int"))
    numbered = numbered.withColumn("period", F.sum("starts").over(in_time).cast("int"))
    return numbered.groupBy(*key, "period").agg(
        F.first("rcode").alias("rcode"), F.first("answers").alias("answers"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.sum("observations").alias("observations"))


def answer_history(obs: DataFrame) -> DataFrame:
    """Per type and name, the periods in which the rcode and the set of answers stayed the same.

    Rows merge within each hour first. A name that holds a large part of all rows is
    thus spread over many tasks, and only its changes meet in one.
    """
    key = ["rtype", "name"]
    rows = normalize_observations(obs).withColumn("slice", F.floor(epoch_seconds("observed_at") / SLICE_SECONDS))
    # Replayed rows are exact copies, so they share a slice.
    rows = rows.repartition(*key, "slice").dropDuplicates([*key, "slice", "seq"])
    at = F.struct("observed_at", "seq")
    rows = rows.select(*key, "slice", "rcode", as_set(F.col("answers")).alias("answers"), at.alias("first"), at.alias("last"),
                       F.lit(1).cast("bigint").alias("observations"))
    periods = _joined_runs(_joined_runs(rows, [*key, "slice"]).drop("period"), key)
    newest = F.max("period").over(Window.partitionBy(*key))
    return periods.select(*key, "period", "rcode", "answers", F.col("first.observed_at").alias("first_seen"),
                          F.col("last.observed_at").alias("last_seen"), "observations", (F.col("period") == newest).alias("is_current"))


def evidence_ledger(obs: DataFrame, captures: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per source, name and second in which that source saw the name, with a reproducible ``id``."""
    seen = [(obs, F.lit("dns"), "name", "observed_at"), (captures, F.col("kind"), "host", "captured_at"),
            (feeds, F.col("dataset"), "domain", "ingested_at")]
    parts = [df.select(source.alias("source"), clean_host(name).alias("entity"), whole_second(at).alias("seen_at"))
             for df, source, name, at in seen]
    pieces = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("entity") != "").distinct()
    return pieces.withColumn("id", F.xxhash64("source", "entity", epoch_seconds("seen_at")))


def entity_sightings(ledger: DataFrame) -> DataFrame:
    """Per name, which sources saw it, how often, and when first and last."""
    return ledger.groupBy("entity").agg(
        F.array_sort(F.collect_set("source")).alias("sources"), F.count("*").alias("evidence"),
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
