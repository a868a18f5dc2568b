"""Alerts on brand and platform hits that wait for DNS answers which arrive soon after.

Hits and answers are kept by day. A hit is settled once both streams have moved past its waiting
time by the lateness allowed to answers; it is then written with what it met, by the one
micro-batch in which that happens. Each micro-batch reads only the days of hits that fall due
in it and of the answers they can meet, and earlier days can be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.answers import is_positive, mx_parts, normalize_answers
from zonelens.functions.hosts import clean_host, strip_space
from zonelens.functions.times import ts
from zonelens.operators.corpus import HIT_FEEDS
from zonelens.operators.resolve import empty_strings
from zonelens.schemas import FEED_EVENTS, OBSERVATIONS
from zonelens.session import materialize, work_dir
from zonelens.sources.dimensions import stored_rows
from zonelens.streaming.common import run_once, table_stream, tidy

WAIT, LATENESS = "7 days", "6 days"
TYPES = ("A", "NS", "MX")
HIT = ["dataset", "domain", "ingested_at"]


def arrivals(feeds: DataFrame, observations: DataFrame) -> DataFrame:
    """Hits and positive answers in one shape: ``source``, ``domain``, ``at``, and a hit's ``dataset`` or an answer's ``rtype`` and ``names``.

    All other rows only tell how far their stream has come, with a null domain.
    """
    hit = F.col("dataset").isin(*HIT_FEEDS)
    hits = feeds.select(F.lit("hit").alias("source"), F.when(hit, clean_host("domain")).alias("domain"), F.col("ingested_at").alias("at"), F.when(hit, F.col("dataset")).alias("dataset"),
                        F.lit(None).cast("string").alias("rtype"), F.lit(None).cast("array<string>").alias("names"))
    rtype = F.upper(strip_space("rtype"))
    told = F.coalesce(rtype.isin(*TYPES) & is_positive("rcode", "answers"), F.lit(False))
    names = F.transform(normalize_answers(rtype, "answers"), lambda a: F.when(rtype == "MX", mx_parts(a)["exchange"]).otherwise(a))
    answers = observations.select(F.lit("answer").alias("source"), F.when(told, clean_host("name")).alias("domain"), F.col("observed_at").alias("at"), F.lit(None).cast("string").alias("dataset"),
                                  rtype.alias("rtype"), F.when(told, names).alias("names"))
    return hits.unionByName(answers)


def with_evidence(hits: DataFrame, answers: DataFrame, wait: str = WAIT) -> DataFrame:
    """One row per hit with the sorted answers of its domain from its arrival to ``wait`` later, both included."""
    seen = answers.select("domain", "rtype", "names", "at")
    met = hits.join(seen, "domain").where(F.col("at").between(F.col("ingested_at"), F.col("ingested_at") + F.expr(f"INTERVAL {wait}")))
    lists = [F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("rtype") == t, F.col("names")))))).alias(t.lower()) for t in TYPES]
    met = met.groupBy(*HIT).agg(*lists, F.min("at").alias("evidence_at"))
    return hits.join(met, HIT, "left").select(*HIT, *[F.coalesce(t, empty_strings()).alias(t) for t in ("a", "ns", "mx")], "evidence_at")


def _between(rows: DataFrame, first, last) -> DataFrame:
    """Arrivals from ``first`` to ``last``; only the days between are read."""
    return rows.where(F.col("day").between(F.to_date(first), F.to_date(last)) & F.col("at").between(first, last))


def _hits(rows: DataFrame) -> DataFrame:
    return rows.where("source = 'hit'").select("dataset", "domain", F.col("at").alias("ingested_at")).distinct()


def _reached(spark: SparkSession, base: str, batch_id: int):
    """The time that both streams had reached after ``batch_id``; long ago if one had not begun."""
    marks = stored_rows(spark, f"{base}/reached")
    newest = [] if marks is None else marks.where(F.col("batch_id") <= batch_id).groupBy("source").agg(F.max("at").alias("at")).collect()
    return min(r["at"] for r in newest) if len(newest) == 2 else "1970-01-01 00:00:00"


def settle_batch(base: str, wait: str = WAIT, lateness: str = LATENESS):
    """A foreachBatch writer that keeps a micro-batch's arrivals under ``base`` and writes the alerts that fall due with it.

    A hit that itself comes too late to wait is due at once, unless it repeats an earlier one.
    """
    span = F.expr(f"INTERVAL {wait} + INTERVAL {lateness}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = materialize(batch.withColumns({"day": F.to_date("at"), "batch_id": F.lit(batch_id).cast("int")}), "arrivals")
        kept = rows.where("domain <> ''")
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(f"{base}/arrivals")
        rows.groupBy("source").agg(F.max("at").alias("at")).write.mode("overwrite").parquet(f"{base}/reached/batch_id={batch_id}")
        known = stored_rows(spark, f"{base}/arrivals")
        if known is None:
            return
        known = known.where(F.col("batch_id") <= batch_id)
        before, now = (ts(_reached(spark, base, b)) - span for b in (batch_id - 1, batch_id))
        due = _hits(_between(known, before, now).where(F.col("at") > before))
        late = _hits(kept.where(F.col("at") <= before))
        days = F.broadcast(late.select(F.to_date("ingested_at").alias("day")).distinct())
        late = late.join(_hits(known.where(F.col("batch_id") < batch_id).join(days, "day", "left_semi")), HIT, "left_anti")
        due = materialize(due.unionByName(late), "due-hits")
        first, last = due.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        answers = known.where("source = 'answer'")
        answers = _between(answers, ts(first), ts(last) + F.expr(f"INTERVAL {wait}")) if first else answers.limit(0)
        with_evidence(due, answers, wait).write.mode("overwrite").parquet(f"{base}/alerts/batch_id={batch_id}")

    return tidy(write)


def open_hits(spark: SparkSession, base: str, wait: str = WAIT, lateness: str = LATENESS) -> DataFrame:
    """The hits that still wait, with what they have met so far."""
    known = spark.read.parquet(f"{base}/arrivals")
    since = ts(_reached(spark, base, 2**31 - 1)) - F.expr(f"INTERVAL {wait} + INTERVAL {lateness}")
    recent = known.where((F.col("day") >= F.to_date(since)) & (F.col("at") > since))
    return with_evidence(_hits(recent), recent.where("source = 'answer'"), wait)


def alert_evidence_stream_job(spark: SparkSession, root: str, wait: str = WAIT) -> DataFrame:
    """Every brand or platform hit of the feed stream with the DNS answers that arrived within ``wait``; hits that still wait are included."""
    base = work_dir(spark, "alert_evidence")
    stream = arrivals(table_stream(spark, root, "feed_events", FEED_EVENTS), table_stream(spark, root, "observations", OBSERVATIONS))
    run_once(stream.writeStream.foreachBatch(settle_batch(base, wait)), f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/alerts").drop("batch_id").unionByName(open_hits(spark, base, wait))
