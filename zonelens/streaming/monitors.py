"""Windowed stream monitors: resolver penalty periods per five-minute window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.plans.reports import FAILED, penalty_columns
from zonelens.schemas import PROBES
from zonelens.session import work_dir
from zonelens.streaming.common import event_time, run_once, table_stream

PENALTY_WINDOW = "5 minutes"


def penalty_batch(out: str, every: str = PENALTY_WINDOW):
    """A foreachBatch writer of each window's sums over one batch, in a folder named by the batch.

    Nothing is kept between batches, so no probe can come too late.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        window = F.window(event_time("probed_at"), every)
        sums = batch.groupBy(window.alias("w"), "tld").agg(
            F.count("*").alias("tested"), F.count_if(F.col("status").isin(*FAILED)).alias("failures"),
            F.sum("response_time").alias("seconds"), F.count("response_time").alias("timed"),
            F.max(F.coalesce(F.col("rcode") == "SERVFAIL", F.lit(False))).alias("_servfail"))
        sums.select(F.col("w.start").alias("window_start"), "tld", "tested", "failures", "seconds", "timed", "_servfail") \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def monitor_penalties(probes: DataFrame, out: str, checkpoint: str, every: str = PENALTY_WINDOW, once: bool = False):
    """Write each micro-batch's window sums under ``out/batch_id=<id>``; ``penalty_windows`` adds them up."""
    writer = probes.writeStream.foreachBatch(penalty_batch(out, every))
    if once:
        return run_once(writer, checkpoint)
    return writer.trigger(processingTime=every).option("checkpointLocation", checkpoint).start()


def penalty_windows(spark: SparkSession, out: str) -> DataFrame:
    """The figures and the penalty decision of every window and TLD written so far."""
    windows = spark.read.parquet(out).groupBy("window_start", "tld").agg(
        F.sum("tested").alias("tested"), F.sum("failures").alias("failures"),
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_response_time"), F.max("_servfail").alias("_servfail"))
    return windows.withColumns(penalty_columns())


def penalty_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    """Penalty decision per TLD and five-minute window over the probe stream."""
    base = work_dir(spark, "penalty_monitor")
    monitor_penalties(table_stream(spark, root, "probes", PROBES), f"{base}/updates", f"{base}/_checkpoint", once=True)
    return penalty_windows(spark, f"{base}/updates").select("window_start", "tld", "tested", "failures", "failure_rate", "avg_response_time", "in_penalty",
                        "reason", "suggested_wait_min")
