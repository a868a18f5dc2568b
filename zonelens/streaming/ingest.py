"""Streaming ingest of raw DNS answers into the answer store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.answers import RCODES, RECORD_TYPES
from zonelens.functions.hosts import clean_host, strip_space
from zonelens.operators.answers import normalize_observations
from zonelens.schemas import OBSERVATIONS
from zonelens.session import materialize, work_dir
from zonelens.streaming.common import earlier_batches, run_once, table_stream, tidy

STORE_COLUMNS = ("seq", "rtype", "name", "rcode", "answers", "ttl", "observed_at")


def rejection_reason():
    """Why a raw observation is quarantined, or null when it is valid."""
    rtype = F.upper(strip_space("rtype"))
    return (
        F.when(~F.coalesce(rtype.isin(*RECORD_TYPES), F.lit(False)), F.lit("bad_rtype"))
        .when(~F.coalesce(F.col("rcode").isin(*RCODES), F.lit(False)), F.lit("bad_rcode"))
        .when(F.coalesce(clean_host("name"), F.lit("")) == "", F.lit("empty_name"))
    )


def ingest_batch(store: str, quarantine: str):
    """A foreachBatch writer: new valid answers to ``store`` by observation date, invalid rows to ``quarantine``.

    A replayed answer is an exact copy, so it is looked for among earlier batches'
    answers of the same dates, however late it comes. Folders are named by batch id,
    so a batch that runs again after a stop rewrites its own output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = materialize(batch.withColumn("reason", rejection_reason()), "ingest")
        tagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        good = normalize_observations(tagged.filter(F.col("reason").isNull()).drop("reason")).dropDuplicates(["seq"])
        good = good.select(*STORE_COLUMNS, F.to_date("observed_at").alias("obs_date"))
        earlier = earlier_batches(batch.sparkSession, store, batch_id)
        if earlier is not None:
            dates = good.select("obs_date").distinct()
            good = good.join(earlier.join(F.broadcast(dates), "obs_date", "left_semi").select("seq"), "seq", "left_anti")
        good.select(*STORE_COLUMNS, "obs_date").write.mode("overwrite").partitionBy("obs_date").parquet(f"{store}/batch_id={batch_id}")

    return tidy(write)


def ingest_stream(raw: DataFrame, store: str, quarantine: str, checkpoint: str, once: bool = False):
    """Append valid, normalized answers to ``store``, each once, and bad rows with their reason to ``quarantine``."""
    writer = raw.writeStream.foreachBatch(ingest_batch(store, quarantine))
    return run_once(writer, checkpoint) if once else writer.option("checkpointLocation", checkpoint).start()


def ingest_observations_job(spark: SparkSession, root: str) -> DataFrame:
    """The accepted answers of the whole observation stream, one per observation."""
    base = work_dir(spark, "ingest_observations")
    raw = table_stream(spark, root, "observations", OBSERVATIONS)
    ingest_stream(raw, f"{base}/store", f"{base}/quarantine", f"{base}/_checkpoint", once=True)
    return spark.read.parquet(f"{base}/store").select(*STORE_COLUMNS)
