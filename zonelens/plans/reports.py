"""Aggregate reports over collection results, probes and profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.addresses import ipv4_int, is_ipv4
from zonelens.functions.hosts import last_label
from zonelens.operators import normalize as NZ
from zonelens.operators import posture as P
from zonelens.operators import resolve as R
from zonelens.operators.answers import normalize_observations, share_answer_store
from zonelens.operators.joins import join_shared_key
from zonelens.operators.ranking import global_rank, top_k
from zonelens.operators.risk import ip_cloud, ip_network_risk
from zonelens.operators.suffixes import with_suffix_text
from zonelens.operators.summaries import period_report, renew_summaries
from zonelens.plans.network import domain_addresses
from zonelens.session import materialize, work_dir
from zonelens.tables import load, loader

log = logging.getLogger(__name__)


def batch_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch file: domains, successes, retries and counts per status."""
    t = loader(spark, root)
    rows = NZ.cleaned_worklist(t("domains").select("domain", "batch_file")).select("batch_file", "domain").distinct()
    status = R.classify_status(rows.select("domain").distinct(), t("observations")).select("domain", "status")
    j = rows.join(status, "domain", "left").withColumn(
        "status", F.coalesce(F.nullif(F.col("status"), F.lit("")), F.lit("unknown")))
    per = j.groupBy("batch_file", "status").agg(F.count("*").alias("n"))
    out = per.groupBy("batch_file").agg(
        F.sum("n").cast("bigint").alias("domain_count"),
        F.sum(F.when(F.col("status") == "alive", F.col("n")).otherwise(0)).cast("bigint").alias("success_count"),
        F.sum(F.when(F.col("status") == "needs_retry", F.col("n")).otherwise(0)).cast("bigint").alias("retry_count"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("status", F.col("n").cast("bigint"))))).alias("status_counts"),
    )
    return out


ERROR_GROUPS = (("com_net", ("com", "net")), ("uk_de", ("uk", "de")), ("rest", ()))


def core_error_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """SERVFAIL and TIMEOUT rates on core lookups per TLD group; always three rows."""
    t = loader(spark, root)
    core = R.core_rows(NZ.worklist_domains(t("domains")), t("observations"))
    core = with_suffix_text(core, "domain", t("suffixes"), out="suffix")
    grp = F.lit("rest")
    for name, members in reversed(ERROR_GROUPS[:-1]):
        grp = F.when(F.col("suffix").isin(*members), F.lit(name)).otherwise(grp)

    def any_code(code):
        return F.coalesce((F.col("NS.rcode") == code) | (F.col("SOA.rcode") == code) | (F.col("A.rcode") == code), F.lit(False))

    flags = core.select(grp.alias("grp"), any_code("SERVFAIL").alias("sf"), any_code("TIMEOUT").alias("to"))
    agg = flags.groupBy("grp").agg(F.count("*").alias("total"), F.count_if("sf").alias("servfail"), F.count_if("to").alias("timeout"))
    groups = spark.createDataFrame([(g,) for g, _ in ERROR_GROUPS], "grp string")
    out = groups.join(F.broadcast(agg), "grp", "left").fillna(0, ["total", "servfail", "timeout"])

    def pct(c):
        return F.when(F.col("total") > 0, F.col(c) * 100.0 / F.col("total")).otherwise(F.lit(0.0))

    return out.select("grp", F.col("total").cast("bigint"), F.col("servfail").cast("bigint"), pct("servfail").alias("servfail_pct"),
                      F.col("timeout").cast("bigint"), pct("timeout").alias("timeout_pct"))


# TLDs whose resolvers recover slowly and get a longer wait.
SLOW_RECOVERY_TLDS = ("com", "uk")
FAILURE_RATE_LIMIT = 0.3
RESPONSE_TIME_LIMIT = 3.0


# Probe outcomes that count as failures; NXDOMAIN is an answer.
FAILED = ("TIMEOUT", "ERROR")


def penalty_aggregates():
    return [
        F.count("*").cast("bigint").alias("tested"),
        F.count_if(F.col("status").isin(*FAILED)).cast("bigint").alias("failures"),
        F.avg("response_time").alias("avg_response_time"),
        F.bool_or(F.col("rcode") == "SERVFAIL").alias("_servfail"),
    ]


def penalty_columns():
    rate = F.col("failures") / F.col("tested")
    high = rate > FAILURE_RATE_LIMIT
    slow = F.coalesce(F.col("avg_response_time") > RESPONSE_TIME_LIMIT, F.lit(False))
    sf = F.coalesce(F.col("_servfail"), F.lit(False))
    reasons = F.concat_ws(" | ", F.when(high, F.lit("high_failure_rate")), F.when(slow, F.lit("slow_responses")),
                          F.when(sf, F.lit("servfail")))
    return {
        "failure_rate": rate.cast("double"),
        "in_penalty": high | slow | sf,
        "reason": F.when(reasons == "", F.lit("OK")).otherwise(reasons),
        "suggested_wait_min": F.when(F.col("tld").isin(*SLOW_RECOVERY_TLDS), F.lit(30)).otherwise(F.lit(15)),
    }


def detect_penalties(probes: DataFrame, by=("tld",)) -> DataFrame:
    """Per group: tested, failures, failure rate, mean latency, penalty flag, reasons and suggested wait."""
    agg = probes.groupBy(*by).agg(*penalty_aggregates()).withColumns(penalty_columns())
    return agg.select(*by, "tested", "failures", "failure_rate", "avg_response_time", "in_penalty", "reason", "suggested_wait_min")


def resolver_penalties_job(spark: SparkSession, root: str) -> DataFrame:
    """Penalty decision per TLD over all health probes."""
    return detect_penalties(loader(spark, root)("probes"))


def throughput_report(runs: DataFrame, target_qps: float = 100.0) -> DataFrame:
    """Domains per second per TLD over a run log (tld, domains, elapsed_s), flagged slow, fast or ok."""
    agg = runs.groupBy("tld").agg(F.sum("domains").cast("bigint").alias("domains"),
                                  F.coalesce(F.sum("elapsed_s"), F.lit(0.0)).alias("elapsed_s"))
    rate = F.when(F.col("elapsed_s") > 0, F.col("domains") / F.col("elapsed_s")).otherwise(F.lit(0.0))
    agg = agg.withColumn("domains_per_sec", rate)
    flag = F.when(F.col("domains_per_sec") < 0.8 * target_qps, "slow").when(F.col("domains_per_sec") > 1.2 * target_qps, "fast").otherwise("ok")
    return agg.withColumn("flag", flag)


def throughput_report_job(spark: SparkSession, root: str, target_qps: float = 100.0) -> DataFrame:
    """Throughput per TLD from a run log built from the probes: one run per TLD and UTC day."""
    probes = loader(spark, root)("probes")
    runs = probes.groupBy("tld", F.to_date("probed_at").alias("day")).agg(
        F.count("*").alias("domains"), F.coalesce(F.sum("response_time"), F.lit(0.0)).alias("elapsed_s"))
    return throughput_report(runs, target_qps).select("tld", "domains", "elapsed_s", "domains_per_sec", "flag")


def mail_provider_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Domains per mail-provider domain from primary MX hosts, with share and rank."""
    t = loader(spark, root)
    obs = t("observations")
    share_answer_store(obs)
    mx = R.mx_profile(NZ.worklist_domains(t("domains")), obs, t("suffixes")).select("domain", "mx_regdom")
    per = mx.groupBy("mx_regdom").agg(F.count("*").cast("bigint").alias("domains"))
    total = mx.agg(F.count("*").alias("_total"))
    per = per.crossJoin(F.broadcast(total)).withColumn("share", F.col("domains") / F.col("_total")).drop("_total")
    return global_rank(per, [F.col("domains").desc(), F.col("mx_regdom").asc_nulls_last()]) \
        .select("mx_regdom", "domains", "share", "rank")


def nameserver_provider_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Domains per name-server provider domain (registrable domain of the first NS host), with share and rank."""
    t = loader(spark, root)
    obs = t("observations")
    share_answer_store(obs)
    ns = R.ns_profile(NZ.worklist_domains(t("domains")), obs, t("suffixes")).select("domain", "ns_regdom")
    per = ns.groupBy("ns_regdom").agg(F.count("*").cast("bigint").alias("domains"))
    total = ns.agg(F.count("*").alias("_total"))
    per = per.crossJoin(F.broadcast(total)).withColumn("share", F.col("domains") / F.col("_total")).drop("_total")
    return global_rank(per, [F.col("domains").desc(), F.col("ns_regdom").asc_nulls_last()]) \
        .select("ns_regdom", "domains", "share", "rank")


def top_nameserver_hosts_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k name-server hosts serving the most worklist domains."""
    t = loader(spark, root)
    d = R.lookup(NZ.worklist_domains(t("domains")), t("observations"), "NS", "domain", "n").filter(F.col("n").isNotNull())
    pairs = d.select("domain", F.explode(F.array_distinct("n.answers")).alias("host")).distinct()
    per = pairs.groupBy("host").agg(F.count("*").cast("bigint").alias("domains"))
    return top_k(per, k, [F.col("domains").desc(), F.col("host").asc()]).select("rank", "host", "domains")


def hosting_by_cloud_job(spark: SparkSession, root: str) -> DataFrame:
    """Worklist domains and addresses per cloud provider and class of their web addresses."""
    t = loader(spark, root)
    pairs = materialize(domain_addresses(NZ.worklist_domains(t("domains")), t("observations")), "domain-addresses")
    cloud = ip_cloud(pairs.select("ip", "ip_int").distinct(), t("range_labels"))
    rows = join_shared_key(pairs, cloud, "ip", "inner", stored=True)
    return rows.groupBy("cloud_provider", "cloud_class").agg(
        F.countDistinct("domain").cast("bigint").alias("domains"), F.countDistinct("ip").cast("bigint").alias("ips"))


# Counts below this are made exact; larger ones come from HyperLogLog++ sketches.
EXACT_BELOW = 200
SKETCH_RSD = 0.01


def approx_domains_per_asn_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names per ASN of their addresses: a sketch estimate, made exact for small counts."""
    t = loader(spark, root)
    obs = t("observations")
    norm = normalize_observations(obs).filter((F.col("rtype") == "A") & F.col("positive"))
    pairs = norm.select("name", F.explode("raw_answers").alias("ip")).filter(is_ipv4("ip"))
    ips = pairs.select("ip").distinct().withColumn("ip_int", ipv4_int("ip"))
    asn = ip_network_risk(ips, t("addr_ranges"), t("asn_scores"), t("prefix_scores")).select("ip", "asn") \
        .filter(F.col("asn").isNotNull())
    rows = join_shared_key(pairs, asn, "ip", "inner")
    est = rows.groupBy("asn").agg(F.approx_count_distinct("name", SKETCH_RSD).alias("est"))
    small = est.filter(F.col("est") < EXACT_BELOW).select("asn")
    exact = rows.join(F.broadcast(small), "asn", "left_semi").groupBy("asn").agg(F.countDistinct("name").alias("exact"))
    out = est.join(exact, "asn", "left")
    return out.select("asn", F.coalesce("exact", "est").cast("bigint").alias("domains_est"))


# Relative rank error allowed to the TTL percentiles.
PERCENTILE_ACCURACY = 10_000


def ttl_quantiles_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count and approximate median and 95th percentile of positive answer TTLs per record type."""
    obs = loader(spark, root)("observations").dropDuplicates(["seq"])
    norm = normalize_observations(obs).filter("positive")
    q = F.percentile_approx("ttl", [0.5, 0.95], PERCENTILE_ACCURACY)
    out = norm.groupBy("rtype").agg(F.count("*").cast("bigint").alias("n"), q.alias("q"))
    return out.select("rtype", "n", F.get("q", 0).cast("int").alias("p50"), F.get("q", 1).cast("int").alias("p95"))


def email_posture_by_tld_job(spark: SparkSession, root: str) -> DataFrame:
    """Shares of domains with SPF, DMARC, MTA-STS and DNSSEC per TLD."""
    t = loader(spark, root)
    domains = NZ.worklist_domains(t("domains"))
    obs, suffixes = t("observations"), t("suffixes")
    auth = P.txt_records(domains, obs, suffixes, ("spf", "dmarc", "mta_sts")).select("domain", "spf", "dmarc", "mta_sts")
    dnssec = P.dnssec_presence(domains, obs, suffixes)
    rows = auth.join(dnssec, "domain", "left").withColumn(
        "tld", F.when(F.instr("domain", ".") > 0, last_label("domain")).otherwise(F.lit("")))

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    return rows.groupBy("tld").agg(
        F.count("*").cast("bigint").alias("domains"), share(F.col("spf").isNotNull()).alias("spf_share"),
        share(F.col("dmarc").isNotNull()).alias("dmarc_share"), share(F.col("mta_sts").isNotNull()).alias("mta_sts_share"),
        share(F.coalesce("dnssec", F.lit(False))).alias("dnssec_share"))


def period_report_job(spark: SparkSession, root: str, from_day: str = "2026-11-01", to_day: str = "2026-11-30", folder: str | None = None) -> DataFrame:
    """Answers, failures and distinct names per TLD in a period, from the daily summaries under ``folder``.

    Days with new answers are summarised again first; without ``folder``, all days are.
    """
    folder = folder or work_dir(spark, "summaries")
    days = renew_summaries(spark, load(spark, root, "observations"), folder)
    log.info("days summarised: %d", len(days))
    return period_report(spark.read.parquet(f"{folder}/summaries"), from_day, to_day)
