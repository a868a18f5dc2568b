"""Jobs over the answer store: normalization, current answers, status and per-domain resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.hosts import strip_space
from zonelens.operators import answers as A
from zonelens.operators import normalize as NZ
from zonelens.operators import resolve as R
from zonelens.operators.history import answer_history
from zonelens.operators.risk import a_record_addresses
from zonelens.operators.suffixes import with_registered_domain
from zonelens.session import materialize, work_dir
from zonelens.sources.dimensions import write_dataset
from zonelens.sources.worklists import read_domains
from zonelens.tables import loader, table_path

AS_OF = "2026-12-15 00:00:00"
SNAPSHOT_AS_OF = "2027-01-01 00:00:00"
PREVIOUS_AS_OF = "2026-11-15 00:00:00"


def _distinct_cleaned(t) -> DataFrame:
    return NZ.clean_domains(t("domains").select("domain")).distinct()


def read_domains_job(spark: SparkSession, root: str) -> DataFrame:
    """The worklist file read into the four-column worklist shape."""
    return read_domains(spark, table_path(root, "domains"), "parquet")


def clean_domains_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned worklist domains, duplicates kept."""
    return NZ.clean_domains(loader(spark, root)("domains").select("domain"))


def tld_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned worklist domains with their TLD and pacing bucket."""
    return NZ.tld_buckets(_distinct_cleaned(loader(spark, root)))


def canonicalize_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned worklist domains canonicalized to ASCII host names."""
    return NZ.canonicalize_hosts(_distinct_cleaned(loader(spark, root))).select("domain", "host")


def registered_domains_job(spark: SparkSession, root: str) -> DataFrame:
    """Registrable domain and TLD of each worklist domain under the public-suffix rules."""
    t = loader(spark, root)
    d = NZ.worklist_domains(t("domains"))
    return with_registered_domain(d, "domain", t("suffixes")).select("domain", "registered_domain", "tld")


def normalize_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    """Address text from worklists and A/AAAA answers, validated and canonicalized."""
    t = loader(spark, root)
    obs = t("observations").filter(F.upper(strip_space("rtype")).isin("A", "AAAA"))
    from_answers = obs.select(F.explode("answers").alias("v"))
    values = t("domains").select(F.col("ip").alias("v")).unionByName(from_answers)
    values = values.select(strip_space("v").alias("input")).filter(F.col("input") != "").distinct()
    return NZ.normalize_addresses(values)


def normalize_record_sets_job(spark: SparkSession, root: str) -> DataFrame:
    """Worklist NS lists as display-ordered, sorted and pipe-joined record sets."""
    ns = loader(spark, root)("domains").select("ns").filter(F.col("ns").isNotNull()).distinct()
    return NZ.normalize_record_sets(ns, "ns")


def normalize_observations_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored answer with normalized type, name, answer text and TTL."""
    norm = A.normalize_observations(loader(spark, root)("observations"))
    return norm.select("seq", "rtype", "name", "rcode", "answers", "ttl", "observed_at", "positive")


def parse_record_answers_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of MX, SOA, CAA, SRV and NAPTR answers in force."""
    return NZ.parse_record_answers(loader(spark, root)("observations"))


def file_provenance_job(spark: SparkSession, root: str) -> DataFrame:
    """Source, batch class and output dataset of each worklist file name."""
    return NZ.file_provenance(loader(spark, root)("domains")).select("batch_file", "source", "class", "dataset")


def conform_worklist_job(spark: SparkSession, root: str, blanks_as_null: bool = False) -> DataFrame:
    """Worklist rows conformed to the fixed worklist schema."""
    return NZ.conform_worklist(loader(spark, root)("domains"), blanks_as_null)


def current_answers_job(spark: SparkSession, root: str, as_of=AS_OF, only_positive: bool = False,
                        include_expired: bool = False) -> DataFrame:
    """The answer in force per (type, name) at ``as_of``."""
    return A.current_answers(loader(spark, root)("observations"), as_of, only_positive, include_expired)


WANTED_TYPES = ("NS", "SOA", "A", "AAAA", "MX", "TXT")


def pending_lookups_job(spark: SparkSession, root: str, as_of=AS_OF, bypass_negative=("A", "AAAA")) -> DataFrame:
    """Wanted (type, name) keys of the worklist with no unexpired stored answer."""
    t = loader(spark, root)
    d = NZ.worklist_domains(t("domains"))
    wanted = d.select(F.explode(F.array(*[F.lit(x) for x in WANTED_TYPES])).alias("rtype"), F.col("domain").alias("name"))
    return A.pending_lookups(wanted, t("observations"), as_of, bypass_negative)


def answer_changes_job(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, prev_as_of=PREVIOUS_AS_OF) -> DataFrame:
    """Which stored answers changed between two snapshots."""
    return A.answer_changes(loader(spark, root)("observations"), as_of, prev_as_of)


def worklist_status(spark: SparkSession, root: str) -> DataFrame:
    """alive, dormant or needs_retry per worklist domain, with reasons and failed types."""
    t = loader(spark, root)
    return R.classify_status(NZ.worklist_domains(t("domains")), t("observations"))


def classify_status_job(spark: SparkSession, root: str) -> DataFrame:
    """The status of every worklist domain; those to try again are also written apart."""
    status, retries = R.split_retries(materialize(worklist_status(spark, root), "status"))
    write_dataset(retries, "retries", work_dir(spark, "classify_status"), 0)
    return status


def nearest_soa_job(spark: SparkSession, root: str) -> DataFrame:
    """The SOA governing each worklist domain."""
    t = loader(spark, root)
    return R.nearest_soa(NZ.worklist_domains(t("domains")), t("observations"))


def cname_start_hosts(t) -> DataFrame:
    d = NZ.worklist_domains(t("domains")).select(F.col("domain").alias("host"))
    return d.unionByName(R.mx_hosts(t("observations"))).distinct()


def follow_cnames_job(spark: SparkSession, root: str, max_hops: int = 8) -> DataFrame:
    """CNAME chains of worklist domains and mail hosts."""
    t = loader(spark, root)
    return R.follow_cnames(cname_start_hosts(t), t("observations"), max_hops)


def host_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    """A and AAAA answers of every mail host."""
    obs = loader(spark, root)("observations")
    return R.host_addresses(R.mx_hosts(obs), obs)


def reverse_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """PTR host of each address in A answers."""
    obs = loader(spark, root)("observations")
    rows = obs.filter(F.upper(strip_space("rtype")) == "A").select(F.explode("answers").alias("ip"))
    ips = rows.select(strip_space("ip").alias("ip")).filter(F.col("ip").isNotNull()).distinct()
    return R.reverse_lookup(ips, obs)


def mx_profile_job(spark: SparkSession, root: str, max_hops: int = 8) -> DataFrame:
    """Primary mail exchanger profile per worklist domain."""
    t = loader(spark, root)
    return R.mx_profile(NZ.worklist_domains(t("domains")), t("observations"), t("suffixes"), max_hops)


def ns_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """First name server profile per worklist domain."""
    t = loader(spark, root)
    return R.ns_profile(NZ.worklist_domains(t("domains")), t("observations"), t("suffixes"))


def subhost_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """www and mail hosts under each worklist domain's registrable domain."""
    t = loader(spark, root)
    return R.subhost_profile(NZ.worklist_domains(t("domains")), t("observations"), t("suffixes"))


def changed_core_domains(obs: DataFrame, as_of, prev_as_of) -> DataFrame:
    """Names whose NS or SOA answers changed between the snapshots (``domain``)."""
    ch = A.answer_changes(obs.filter(F.upper(strip_space("rtype")).isin("NS", "SOA")), as_of, prev_as_of)
    return ch.filter("changed").select(F.col("name").alias("domain")).distinct()


def service_records_job(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, prev_as_of=PREVIOUS_AS_OF,
                        mode: str = "new_only") -> DataFrame:
    """XMPP and SIP service records of domains whose NS or SOA changed (or of all, in mode always)."""
    t = loader(spark, root)
    obs = t("observations")
    changed = changed_core_domains(obs, as_of, prev_as_of) if mode == "new_only" else None
    return R.service_records(NZ.worklist_domains(t("domains")), obs, t("suffixes"), changed, as_of)


def apex_records_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """One list column per apex record type, with TTLs and fallbacks."""
    t = loader(spark, root)
    return R.apex_records(NZ.worklist_domains(t("domains")), t("observations"), t("suffixes"), as_of)


def stored_observations(t) -> DataFrame:
    """The observations, with the latest answers of all their keys stored once for the lookups of a job."""
    obs = t("observations")
    A.share_answer_store(obs)
    return obs


def domain_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Narrow per-domain summary used as input to ASN enrichment."""
    t = loader(spark, root)
    return R.domain_summary(NZ.worklist_domains(t("domains")), stored_observations(t), t("suffixes"))


def answer_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which the answers of each type and name stayed the same."""
    return answer_history(loader(spark, root)("observations"))


def dangling_targets_job(spark: SparkSession, root: str) -> DataFrame:
    """Hosts whose CNAME, MX or NS records point to names that no longer exist."""
    t = loader(spark, root)
    return R.dangling_targets(NZ.worklist_domains(t("domains")), stored_observations(t), t("suffixes"))


def ip_discovery_job(spark: SparkSession, root: str) -> DataFrame:
    """From every address in A answers as a seed: PTR, domain, MX and the MX host's addresses."""
    t = loader(spark, root)
    obs = stored_observations(t)
    seeds = a_record_addresses(obs).select("ip", F.lit("").alias("asn"))
    return R.ip_discovery(seeds, obs, t("suffixes"))
