"""Daily summaries of stored answers, from which the report of any period follows.

A summary holds exact counts and, for each day and top-level domain, a sketch of the distinct names.
Sketches merge, so a name that is seen on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.hosts import clean_host, last_label
from zonelens.sources.dimensions import stored_rows

# Base-two logarithm of a sketch's registers; estimates are then within about 1%.
REGISTERS = 14
FAILURES = ("SERVFAIL", "TIMEOUT")


def daily_summaries(obs: DataFrame) -> DataFrame:
    """Per UTC day and last label: answers, failures and a sketch of the names. Copies of an answer share its ``seq`` and count once."""
    rows = obs.select(F.to_date("observed_at").alias("day"), clean_host("name").alias("name"), F.col("rcode").isin(*FAILURES).alias("failed"), "seq")
    rows = rows.where("name <> ''").dropDuplicates(["day", "seq"])
    return rows.groupBy("day", last_label("name").alias("tld")).agg(
        F.count("*").alias("answers"), F.count_if("failed").alias("failures"), F.hll_sketch_agg("name", REGISTERS).alias("names"))


def renew_summaries(spark: SparkSession, obs: DataFrame, folder: str) -> list:
    """Writes the summaries of all days that have new answers since they were last summarised; returns these days.

    Only the times of answers are read to find them. Each day has a folder of its own, replaced as a whole.
    """
    now = obs.groupBy(F.to_date("observed_at").alias("day")).agg(F.count("*").alias("rows"), F.max("seq").alias("newest"))
    known = stored_rows(spark, f"{folder}/days")
    changed = now if known is None else now.join(known.select(*now.columns), now.columns, "left_anti")
    changed = changed.collect()  # one row for each day
    days = [r["day"] for r in changed]
    if days:
        parts = {"partitionOverwriteMode": "dynamic"}
        fresh = daily_summaries(obs.where(F.to_date("observed_at").isin(days)))
        fresh.repartition("day").write.mode("overwrite").options(**parts).partitionBy("day").parquet(f"{folder}/summaries")
        # Written last, so a run that stops in between is made up for by the next.
        marks = spark.createDataFrame(changed, "day date, rows long, newest long").withColumn("of", F.col("day"))
        marks.write.mode("overwrite").options(**parts).partitionBy("of").parquet(f"{folder}/days")
    return days


def period_report(summaries: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Answers, failures and estimated distinct names per top-level domain from ``from_day`` to ``to_day``, both included."""
    rows = summaries.where(F.col("day").between(F.lit(from_day).cast("date"), F.lit(to_day).cast("date")))
    return rows.groupBy("tld").agg(F.sum("answers").alias("answers"), F.sum("failures").alias("failures"),
                                   F.hll_sketch_estimate(F.hll_union_agg("names")).alias("names_est"))
