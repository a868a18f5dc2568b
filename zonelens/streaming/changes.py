"""Continuous change tracking of worklist rows arriving as a stream.

State is the stored per-domain table plus an append-only log: micro-batch
``b`` writes the updated rows of its delta domains (and the deltas themselves)
under folders named by ``b``, so a replayed batch rewrites the same output.
To compare, a batch reads the stored rows of its own domains overlaid with the
latest logged row per domain from earlier batches; nothing rewrites the whole
state per batch. ``compact_state`` folds the log into a new stored table on a
slower cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.operators.answers import share_answer_store
from zonelens.operators.changes import TRACKED, change_deltas, domain_signatures
from zonelens.operators.normalize import worklist_domains
from zonelens.schemas import DOMAINS
from zonelens.session import materialize, work_dir
from zonelens.streaming.common import earlier_batches, latest_per_key, run_once, table_stream, tidy
from zonelens.tables import loader

STATE_KEEP = ("domain", "sig", "is_active", "last_seen_ts", "ns", "a", "mx", "cname", "ptr", "sig_only")


def _log(spark: SparkSession, base: str, before: int) -> DataFrame | None:
    """Logged state rows of batches before ``before``, or None when there are none."""
    return earlier_batches(spark, f"{base}/state_log", before)


def current_state(spark: SparkSession, base: str, initial: DataFrame, domains: DataFrame, batch_id: int) -> DataFrame:
    """State rows of ``domains`` as of the start of ``batch_id``: stored rows overlaid by the latest logged ones."""
    stored = initial.select(*STATE_KEEP).join(domains, "domain", "left_semi").withColumn("batch_id", F.lit(-1))
    log = _log(spark, base, batch_id)
    if log is None:
        return stored.drop("batch_id")
    logged = log.join(domains, "domain", "left_semi").select(*STATE_KEEP, "batch_id")
    return latest_per_key(stored.unionByName(logged), ["domain"]).select(*STATE_KEEP)


def updated_rows(deltas: DataFrame, signatures: DataFrame, as_of: int) -> DataFrame:
    """The state rows of the delta domains after applying their deltas, with their new signatures."""
    d = deltas.select("domain", F.col("is_active").alias("_active"), *[F.col(x).alias(f"_{x}") for x in TRACKED])
    j = d.join(signatures.select("domain", "sig"), "domain", "left")
    cols = {"sig": F.col("sig"), "is_active": F.col("_active"), "last_seen_ts": F.lit(as_of).cast("bigint"),
            "sig_only": F.lit(False)}
    for x in TRACKED:
        cols[x] = F.col(f"_{x}")
    return j.select("domain", *[cols[c].alias(c) for c in STATE_KEEP if c != "domain"])


def track_batch(spark: SparkSession, base: str, obs: DataFrame, initial: DataFrame, suffixes: DataFrame, as_of: int):
    """A foreachBatch writer applying change tracking to one micro-batch of worklist rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        domains = materialize(worklist_domains(batch), "stream-domains")
        state = current_state(spark, base, initial, domains, batch_id)
        deltas = materialize(change_deltas(domains, obs, state, suffixes), "stream-deltas")
        deltas.write.mode("overwrite").parquet(f"{base}/deltas/batch_id={batch_id}")
        signatures = domain_signatures(deltas.select("domain"), obs, suffixes)
        updated_rows(deltas, signatures, as_of).write.mode("overwrite").parquet(f"{base}/state_log/batch_id={batch_id}")

    return tidy(write)


def compact_state(spark: SparkSession, base: str, initial: DataFrame) -> DataFrame:
    """The stored state with every logged row folded in (latest per domain), for writing as a new base."""
    log = _log(spark, base, 2**62)
    stored = initial.select(*STATE_KEEP).withColumn("batch_id", F.lit(-1))
    if log is None:
        return stored.drop("batch_id")
    return latest_per_key(stored.unionByName(log.select(*STATE_KEEP, "batch_id")), ["domain"]).select(*STATE_KEEP)


def track_changes_stream_job(spark: SparkSession, root: str, as_of: int = 1798761600) -> DataFrame:
    """Deltas emitted over the whole worklist stream."""
    t = loader(spark, root)
    base = work_dir(spark, "track_changes")
    stream = table_stream(spark, root, "domains", DOMAINS)
    obs = t("observations")
    share_answer_store(obs)
    writer = stream.writeStream.foreachBatch(track_batch(spark, base, obs, t("domain_state"), t("suffixes"), as_of))
    run_once(writer, f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/deltas").select("domain", "is_new", "reactivated", "changed_records")
