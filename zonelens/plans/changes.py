"""Change-tracking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.times import epoch_of, ts
from zonelens.operators import changes as C
from zonelens.operators.answers import observations_for, share_answer_store
from zonelens.operators.normalize import worklist_domains
from zonelens.operators.resolve import CORE_TYPES
from zonelens.session import materialize, work_dir
from zonelens.sources.dimensions import write_dataset, written
from zonelens.tables import loader

# End of the run (2027-01-01 00:00:00 UTC) in epoch seconds.
RUN_AS_OF = 1798761600


def domain_signatures_job(spark: SparkSession, root: str) -> DataFrame:
    """Infrastructure signature per worklist domain."""
    t = loader(spark, root)
    obs = t("observations")
    share_answer_store(obs, types=C.LOOKED_UP)
    return C.domain_signatures(worklist_domains(t("domains")), obs, t("suffixes"))


def change_deltas_job(spark: SparkSession, root: str) -> DataFrame:
    """Deltas for new, reactivated or changed worklist domains against stored state, written as a dataset."""
    t = loader(spark, root)
    return _written_deltas(t, t("observations"))


def _written_deltas(t, obs: DataFrame) -> DataFrame:
    share_answer_store(obs, types=C.LOOKED_UP)
    domains = materialize(worklist_domains(t("domains")), "worklist")
    deltas = materialize(C.change_deltas(domains, obs, t("domain_state"), t("suffixes")), "deltas")
    return written(deltas, "deltas", work_dir(obs.sparkSession, "change_deltas"), skip_empty=True)


#: What the state report shows; the stored state has more.
REPORTED_STATE = ("domain", "is_active", "last_seen_ts", "ns", "a", "mx", "prev_ns", "prev_a", "prev_mx",
                  "ns_changed_ts", "a_changed_ts", "mx_changed_ts", "sig_only")


def apply_deltas_state_job(spark: SparkSession, root: str, as_of: int = RUN_AS_OF) -> DataFrame:
    """Stored state with this run's deltas applied, written as a new version."""
    t = loader(spark, root)
    obs = t("observations")
    deltas = _written_deltas(t, obs)
    signatures = C.domain_signatures(deltas.select("domain"), obs, t("suffixes"))
    state = C.apply_deltas(t("domain_state"), deltas, signatures, as_of)
    return written(state, "state", work_dir(spark, "domain_state"), as_of).select(*REPORTED_STATE)


def merge_signatures_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of updated and unchanged signatures; rows with a new or different signature are written for the state."""
    t = loader(spark, root)
    current = materialize(domain_signatures_job(spark, root), "signatures")
    changed, counts = C.merge_signatures(current, t("domain_state"))
    write_dataset(changed, "signatures", work_dir(spark, "merge_signatures"), 0, skip_empty=True)
    return counts


SCAN_TIMES = ("2026-11-01 00:00:00", "2026-12-01 00:00:00", "2027-01-01 00:00:00")


def scan(domains: DataFrame, obs: DataFrame, state: DataFrame, suffixes: DataFrame, out: str, at: str,
         since: str | None = None) -> DataFrame:
    """One scan at time ``at``: writes its deltas and the next state under ``out``, and returns that state.

    It covers the domains with a core answer observed before ``at``, and not before ``since``
    if given. Both outputs are named by the time, so a scan that runs again replaces its own.
    """
    run = int(epoch_of(at))
    before = obs.filter(F.col("observed_at") < ts(at))
    share_answer_store(before, types=C.LOOKED_UP)
    recent = before if since is None else before.filter(F.col("observed_at") >= ts(since))
    answered = observations_for(recent, CORE_TYPES).select(F.col("name").alias("domain"))
    covered = materialize(domains.join(answered, "domain", "left_semi"), "covered")
    deltas = C.change_deltas(covered, before, state, suffixes).select(ts(at).alias("scan_time"), *C.DELTA_COLUMNS)
    deltas = written(deltas, "deltas", out, run)
    signatures = C.domain_signatures(deltas.select("domain"), before, suffixes)
    return written(C.apply_deltas(state, deltas, signatures, run), "state", out, run)


def replay_scans_job(spark: SparkSession, root: str, scan_times: tuple[str, ...] = SCAN_TIMES) -> DataFrame:
    """Scans the worklist at each time in turn, each against the state that the one before wrote; returns all deltas."""
    t = loader(spark, root)
    out, state, since = work_dir(spark, "replay_scans"), t("domain_state"), None
    domains = materialize(worklist_domains(t("domains")), "worklist")
    for at in scan_times:
        state = scan(domains, t("observations"), state, t("suffixes"), out, at, since)
        since = at
    return spark.read.parquet(f"{out}/deltas").drop("batch_id")
