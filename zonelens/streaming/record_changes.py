"""Reports each change of a known domain's nameservers, addresses or mail hosts as answers stream in.

The last list of each domain and record type starts from the stored domain state. Each micro-batch logs the
lists that it renewed beside the stream's progress, and reads back only those of its own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelens.functions.answers import is_positive, mx_parts, normalize_answers
from zonelens.functions.hosts import clean_host, strip_space
from zonelens.schemas import OBSERVATIONS
from zonelens.session import materialize, work_dir
from zonelens.sources.dimensions import stored_rows
from zonelens.streaming.common import earlier_batches, event_time, latest_per_key, run_once, table_stream, tidy
from zonelens.tables import load

WATCHED = {"NS": "ns", "A": "a", "MX": "mx"}
KEY = ("domain", "rtype")
CHANGES = "seq long, domain string, rtype string, before array<string>, after array<string>, changed_at timestamp"


def _names(rtype, answers):
    hosts = F.transform(normalize_answers(rtype, answers), lambda a: F.when(F.col("rtype") == "MX", mx_parts(a)["exchange"]).otherwise(a))
    return F.array_sort(F.array_distinct(F.filter(hosts, lambda h: h != "")))


def watched_answers(observations: DataFrame) -> DataFrame:
    """Positive answers of the watched types: ``domain``, ``rtype``, ``names``, ``observed_at`` and ``seq``."""
    rows = observations.withColumn("rtype", F.upper(strip_space("rtype"))).where(F.col("rtype").isin(*WATCHED) & is_positive("rcode", "answers"))
    return rows.select(clean_host("name").alias("domain"), "rtype", _names("rtype", "answers").alias("names"), event_time("observed_at").alias("observed_at"), "seq")


def known_lists(state: DataFrame) -> DataFrame:
    """The stored list of each domain and watched type; null where only a signature is stored."""
    lists = F.explode(F.create_map(*[x for rtype, column in WATCHED.items() for x in (F.lit(rtype), F.col(column))])).alias("rtype", "names")
    rows = state.select("domain", "sig_only", lists)
    names = F.when(~F.coalesce("sig_only", F.lit(False)), F.array_sort(F.array_distinct("names")))
    return rows.select("domain", "rtype", names.alias("names"), F.lit(None).cast("timestamp").alias("taken_at"), F.lit(-1).cast("long").alias("taken_seq"))


def lists_before(state: DataFrame, folder: str, answers: DataFrame, batch_id: int) -> DataFrame:
    """The known lists before a micro-batch: those in ``state``, replaced by what earlier batches logged for the names in ``answers``."""
    known = known_lists(state)
    log = earlier_batches(state.sparkSession, folder, batch_id)
    if log is None:
        return known
    logged = latest_per_key(log.join(answers.select(*KEY).distinct(), list(KEY), "left_semi"), KEY)
    return known.join(logged.select(*KEY), list(KEY), "left_anti").unionByName(logged.select(*known.columns))


def renewed_lists(answers: DataFrame, known: DataFrame) -> DataFrame:
    """Each answer that gives a known domain its next list, with the list ``before`` it (null while unknown).

    Answers count in the order of ``seq``. Repeated ones and those observed before an answer already taken are passed
    over. ``last`` marks the list that stays. Names without a known list drop out.
    """
    in_order = Window.partitionBy(*KEY).orderBy("seq")
    rows = answers.join(known.withColumnRenamed("names", "known"), list(KEY)).filter(F.col("seq") > F.col("taken_seq"))
    rows = rows.withColumn("repeats", F.lag("seq").over(in_order) == F.col("seq")).filter(~F.coalesce("repeats", F.lit(False)))
    newest = F.max("observed_at").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("newest", F.greatest(newest, "taken_at")).filter(F.col("observed_at") == F.col("newest"))
    first = F.row_number().over(in_order) == 1
    return rows.select("seq", *KEY, F.when(first, F.col("known")).otherwise(F.lag("names").over(in_order)).alias("before"),
                       "names", "observed_at", F.lead("seq").over(in_order).isNull().alias("last"))


def watch_batch(state: DataFrame, out: str, folder: str):
    """A foreachBatch writer that appends a micro-batch's changes to ``out`` and logs its lists under ``folder``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, log = batch.sparkSession, f"{folder}/batch_id={batch_id}"
        answers = watched_answers(batch)
        renewed = materialize(renewed_lists(answers, lists_before(state, folder, answers, batch_id)), "renewed-lists")
        changes = renewed.filter(F.col("before") != F.col("names")).select(
            "seq", *KEY, "before", F.col("names").alias("after"), F.col("observed_at").alias("changed_at"))
        if stored_rows(spark, log) is not None:
            # This batch was begun before, so some of its changes may be in the table.
            written = spark.read.schema(CHANGES).parquet(out).select("seq") if stored_rows(spark, out) is not None else None
            changes = changes if written is None else changes.join(written, "seq", "left_anti")
        renewed.filter("last").select(*KEY, "names", F.col("observed_at").alias("taken_at"), F.col("seq").alias("taken_seq")) \
            .write.mode("overwrite").parquet(log)
        changes.write.mode("append").parquet(out)

    return tidy(write)


def watch_records(observations: DataFrame, state: DataFrame, out: str, checkpoint: str):
    """Appends the changes to the table ``out``, each once, over all input there is; a later run goes on from ``checkpoint``."""
    return run_once(observations.writeStream.foreachBatch(watch_batch(state, out, f"{checkpoint}/lists")), checkpoint)


def record_change_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a known domain's NS, A or MX answers over the whole observation stream."""
    base = work_dir(spark, "record_changes")
    stream = table_stream(spark, root, "observations", OBSERVATIONS)
    watch_records(stream, load(spark, root, "domain_state"), f"{base}/changes", f"{base}/_checkpoint")
    return spark.read.schema(CHANGES).parquet(f"{base}/changes")
