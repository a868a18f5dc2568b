"""The expanded and detailed DNS profiles, retry records and the domain-file scan.

The profile is one row per worklist domain, composed by left joins on
``domain`` of the resolution, posture and risk operators. Work on shared hosts
(mail exchangers, name servers, addresses) happens once per distinct host inside
those operators. The domain list and each part are written once as Parquet so nothing is
recomputed by every branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.addresses import ipv4_int, ipv4_reverse_name
from zonelens.functions.times import epoch_of, epoch_seconds, ts
from zonelens.operators import changes as C
from zonelens.operators import normalize as NZ
from zonelens.operators import posture as P
from zonelens.operators import resolve as R
from zonelens.operators.answers import observations_before
from zonelens.operators.joins import join_shared_key
from zonelens.operators.posture import latest_captures
from zonelens.operators.resolve import empty_strings
from zonelens.operators.suffixes import with_registered_domain
from zonelens.session import materialize, work_dir
from zonelens.sources.dimensions import write_dataset, written
from zonelens.tables import loader

SCAN_AS_OF = "2027-01-01 00:00:00"


def scanned_domains(rows: DataFrame) -> DataFrame:
    """Distinct cleaned domains of worklist rows with the provenance of their smallest batch file."""
    clean = NZ.cleaned_worklist(rows.select("domain", "batch_file"))
    first = clean.groupBy("domain").agg(F.min(F.lower("batch_file")).alias("batch_file"))
    prov = NZ.provenance_columns("batch_file")
    return first.select("domain", "batch_file", prov["source"].alias("source"), prov["dataset"].alias("dataset"))


def scan_status(domains: DataFrame, obs: DataFrame, as_of=SCAN_AS_OF, own: DataFrame | None = None) -> DataFrame:
    """Per domain: status, reason, errors and the chosen core rows, from answers observed before ``as_of``."""
    core = R.core_rows(domains.select("domain"), obs, as_of=as_of, inclusive=False, own=own)
    return core.withColumns(R.status_columns())


def _pipe(col):
    return F.coalesce(F.array_join(col, "|"), F.lit(""))


def _text(col):
    return F.coalesce(col, F.lit(""))


def _lst(col):
    return F.coalesce(col, empty_strings())


def profile_parts(d: DataFrame, obs: DataFrame, suffixes: DataFrame, captures: DataFrame, as_of) -> dict:
    """Every per-domain piece of the profile, each keyed by ``domain``.

    Each piece is checkpointed to the shared checkpoint folder: the final join
    then reads materialized tables, which keeps its plan small and lets a lost
    executor recompute only its own piece.
    """
    parts = {}
    own = parts["own"] = materialize(R.own_answers(d, obs, as_of), "profile-own")
    core = scan_status(d, obs, as_of, own)
    parts["core"] = core.select("domain", "status", "reason", "errors",
                                *[F.struct(f"{t}.rcode").alias(f"core_{t.lower()}") for t in R.CORE_TYPES])
    parts["apex"] = R.apex_records(d, obs, suffixes, as_of, own)
    facts = R.own_facts(own, ["CNAME", "NAPTR", "DNSKEY"])
    parts["facts"] = facts.select("domain", F.col("cname").alias("f_cname"), F.col("naptr").alias("f_naptr"),
                                  F.col("dnskey").alias("f_dnskey"))
    srv = R.service_records(d, obs, suffixes, None, as_of)
    srv = srv.withColumn("rec", F.transform("records", lambda a: NZ.srv_struct(a, F.col("service"))))
    srv = srv.withColumn("rec", F.transform("rec", lambda r: r.withField("ttl", F.col("ttl"))))
    parts["srv"] = srv.groupBy("domain").agg(
        F.flatten(F.collect_list("records")).alias("srv_list"), F.flatten(F.collect_list("rec")).alias("srv_records"))
    parts["sub"] = R.subhost_profile(d, obs, suffixes)
    parts["mx"] = R.mx_profile(d, obs, suffixes, own=own)
    parts["ns"] = R.ns_profile(d, obs, suffixes, own)
    txt = materialize(P.txt_records(d, obs, suffixes, ("spf", "dmarc", "bimi", "mta_sts", "tlsrpt")), "profile-policies")
    parts["txt"] = txt.select("domain", "spf", "dmarc", "bimi", "tlsrpt")
    rua = F.trim(F.regexp_extract("tlsrpt", r"(?i)rua=([^;]*)", 1))
    parts["txt"] = parts["txt"].withColumn("tlsrpt_rua", F.when(F.col("tlsrpt").isNull(), F.lit(None))
                                           .when(rua == "", F.col("tlsrpt")).otherwise(rua)).drop("tlsrpt")
    parts["sts"] = P.mta_sts(d, obs, suffixes, captures, records=txt)
    parts["dnssec"] = P.dnssec_presence(d, obs, suffixes)
    parts["caa"] = P.caa_issuers(d, obs, own=own)
    parts["sec"] = P.security_txt(d, suffixes, captures)
    read_as_they_are = ("own", "core", "facts", "txt", "caa")
    return {name: part if name in read_as_they_are else materialize(part, f"profile-{name}") for name, part in parts.items()}


def ptr_columns(apex: DataFrame, obs: DataFrame) -> DataFrame:
    """ptr (PTR of the first A) and ptr_list (all PTRs of the A addresses, sorted)."""
    a = apex.select("domain", F.col("a").alias("a_list"))
    ex = a.select("domain", F.posexplode("a_list").alias("i", "ip")).withColumn("rev", ipv4_reverse_name("ip"))
    hit = join_shared_key(ex, R.ptr_names(obs), "rev", "inner").filter(F.col("ptr").isNotNull())
    return hit.groupBy("domain").agg(
        F.min_by("ptr", "i").alias("ptr_first"), F.array_sort(F.collect_set("ptr")).alias("ptr_list"))


def banner_columns(mx: DataFrame, captures: DataFrame) -> DataFrame:
    """Latest SMTP greeting of each domain's final MX host, classified."""
    caps = latest_captures(captures, "smtp_banner").select("host", F.col("cap.banner").alias("banner"))
    caps = caps.filter(F.col("banner").isNotNull())
    classified = P.classify_banners(caps)
    rows = join_shared_key(mx.select("domain", F.col("final_host").alias("host")), classified, "host", "inner")
    return rows.select("domain", "banner", "banner_host", "banner_details", "provider", "category")


def expand_domains(d: DataFrame, obs: DataFrame, suffixes: DataFrame, captures: DataFrame, as_of=SCAN_AS_OF,
                   detail: bool = False, parts_out: dict | None = None) -> DataFrame:
    """The expanded profile of the domains in ``d`` (``domain``, ``source``); ``detail`` adds the detailed columns.

    Every column shows what was known before ``as_of``: later answers and captures take no part.
    ``parts_out``, when given, receives the materialized parts for reuse by later steps.
    """
    obs = observations_before(obs, as_of)
    captures = captures.filter(F.col("captured_at") < ts(as_of))
    d = with_registered_domain(d, "domain", suffixes, out="registered_domain", tld_out=None)
    d = materialize(d, "profile-domains")
    parts = profile_parts(d, obs, suffixes, captures, as_of)
    if parts_out is not None:
        parts_out.update(parts)
    ptr = materialize(ptr_columns(parts["apex"], obs), "profile-ptr")
    banners = materialize(banner_columns(parts["mx"], captures), "profile-banners")
    mx_rows = parts["mx"]
    certs_in = mx_rows.select("domain", "mx_host", "mx_under_customer").join(
        parts["sts"].select("domain", "has_mta_sts"), "domain", "left")
    certs_in = certs_in.filter(F.coalesce("mx_under_customer", F.lit(False)) | F.coalesce("has_mta_sts", F.lit(False)))
    certs_in = certs_in.join(d.select("domain", F.col("registered_domain").alias("reg")), "domain")
    certs = materialize(P.cert_health(certs_in, captures, as_of), "profile-certs")
    if detail:
        chains = R.follow_cnames(mx_rows.select(F.col("mx_host").alias("host")), obs).select(
            F.col("host").alias("mx_host"), F.col("chain").alias("mx_cname_chain"))
        mx_rows = join_shared_key(mx_rows, chains, "mx_host", stored=True)
    j = d
    for name in ("core", "apex", "facts", "srv", "sub", "ns", "txt", "sts", "dnssec", "caa", "sec"):
        j = j.join(parts[name], "domain", "left")
    j = j.join(mx_rows, "domain", "left").join(ptr, "domain", "left").join(certs, "domain", "left")
    j = j.join(banners.select("domain", *[F.col(c).alias(f"b_{c}") for c in banners.columns if c != "domain"]), "domain", "left")
    return profile_columns(j, as_of, detail)


def _records_json():
    types = (("ns", "ns"), ("soa", "soa"), ("a", "a"), ("aaaa", "aaaa"), ("mx", "mx"), ("txt", "txt"), ("caa", "caa"),
             ("cname", "f_cname.answers"), ("naptr", "f_naptr.answers"), ("srv", "srv_list"), ("dnskey", "f_dnskey.answers"))
    entries = F.array(*[F.struct(F.lit(k).alias("k"), _lst(F.col(c)).alias("v")) for k, c in types])
    return F.to_json(F.map_from_entries(F.filter(entries, lambda e: F.size(e["v"]) > 0)))


def profile_columns(j: DataFrame, as_of, detail: bool) -> DataFrame:
    """The final projection: "" for missing text, [] for missing lists, null numbers; dormant rows carry no records."""
    live = F.col("status") != "dormant"

    def txt(col):
        return F.when(live, _text(col)).otherwise(F.lit(""))

    def lst(col):
        return F.when(live, _lst(col)).otherwise(empty_strings())

    def pipe(col):
        return F.when(live, _pipe(col)).otherwise(F.lit(""))

    def num(col):
        return F.when(live, col)

    def typed(arr, fn, empty_type):
        return F.when(live, F.transform(_lst(arr), fn)).otherwise(F.array().cast(empty_type))

    mx_type = "array<struct<preference:int,exchange:string>>"
    caa_type = "array<struct<flags:int,tag:string,value:string>>"
    naptr_type = "array<struct<order:int,preference:int,flags:string,services:string,regexp:string,replacement:string>>"
    srv_type = "array<struct<priority:int,weight:int,port:int,target:string,service:string,proto:string,ttl:int>>"
    own = F.col("mx_under_customer") == F.lit(True)
    first_soa = F.get(_lst(F.col("soa")), 0)
    # A column of its own, so that the text is split once and not for each field that reads it.
    j = j.withColumn("soa_fields", NZ.soa_struct(first_soa, "bigint"))
    soa_fields = F.col("soa_fields")
    rcodes = F.map_from_entries(F.filter(F.array(*[
        F.struct(F.lit(t.lower()).alias("k"), F.col(f"core_{t.lower()}.rcode").alias("v")) for t in R.CORE_TYPES
    ]), lambda e: e["v"].isNotNull()))
    meta = F.to_json(F.struct(
        rcodes.alias("rcodes"),
        F.struct(*[F.col(f"{t}_ttl").alias(t) for t in ("a", "aaaa", "mx", "txt", "caa")]).alias("ttls"),
        F.when(first_soa.isNotNull(), soa_fields).alias("soa"),
        F.col("issuers").alias("caa_issuers"),
    ))
    cols = {
        "domain": F.col("domain"),
        "source": F.col("source"),
        "status": F.col("status"),
        "timestamp": epoch_seconds(ts(as_of)).cast("double"),
        "records_json": F.when(live, _records_json()).otherwise(F.lit("{}")),
        "registered_domain": _text(F.col("registered_domain")),
        "ns": pipe(F.col("ns")), "ns_list": lst(F.col("ns")),
        "soa": txt(F.get(F.split(first_soa, r"\s+"), 0)),
        "a": pipe(F.col("a")), "a_list": lst(F.col("a")),
        "aaaa": pipe(F.col("aaaa")), "aaaa_list": lst(F.col("aaaa")),
        "mx": pipe(F.col("mx")),
        "mx_records": typed(F.col("mx"), lambda a: F.struct(
            R.mx_parts(a)["preference"].alias("preference"), R.mx_parts(a)["exchange"].alias("exchange")), mx_type),
        "txt": pipe(F.col("txt")), "txt_list": lst(F.col("txt")),
        "cname": txt(F.get(F.col("f_cname.answers"), 0)),
        "caa": pipe(F.col("caa")), "caa_records": typed(F.col("caa"), NZ.caa_struct, caa_type),
        "naptr": pipe(F.col("f_naptr.answers")),
        "naptr_records": typed(F.col("f_naptr.answers"), NZ.naptr_struct, naptr_type),
        "srv": pipe(F.col("srv_list")),
        "srv_records": F.when(live, F.coalesce(F.col("srv_records"), F.array().cast(srv_type))).otherwise(F.array().cast(srv_type)),
        "a_ttl": num(F.col("a_ttl")), "aaaa_ttl": num(F.col("aaaa_ttl")), "mx_ttl": num(F.col("mx_ttl")),
        "txt_ttl": num(F.col("txt_ttl")), "caa_ttl": num(F.col("caa_ttl")), "naptr_ttl": num(F.col("f_naptr.ttl")),
        "ptr": txt(F.col("ptr_first")), "ptr_list": lst(F.col("ptr_list")),
        "www": txt(F.concat(F.lit("www."), F.col("registered_domain"))), "www_cname": txt(F.col("www_cname")),
        "mail_mx": txt(F.col("mx_host")), "mx_host_final": txt(F.col("final_host")),
        "mx_regdom_final": txt(F.col("mx_regdom")), "mx_ips": pipe(F.col("mx_ips")),
        "mx_ptr": pipe(F.col("ptr_hosts")), "mx_ptr_regdom": pipe(F.col("ptr_domains")),
        "ns_ips": pipe(F.col("ns_ips")), "ns_ip_int": num(F.col("ns_ip_int")), "ns_ptr": pipe(F.col("ns_ptr")),
        "ns_ptr_regdom": pipe(F.col("ns_ptr_regdom")),
        "spf": txt(F.col("spf")), "dmarc": txt(F.col("dmarc")), "bimi": txt(F.col("bimi")),
        "www_a": txt(F.col("www_a")), "www_int": num(F.col("www_int")), "www_ptr": txt(F.col("www_ptr")),
        "mail_a": txt(F.col("mail_a")), "mail_int": num(F.col("mail_int")), "mail_ptr": txt(F.col("mail_ptr")),
        "mail_cname": txt(F.col("mail_cname")),
        "mail_mx_domain": txt(F.col("mx_regdom")), "mail_mx_tld": txt(F.col("mx_tld")),
        "mail_spf": txt(F.col("spf")), "mail_dmarc": txt(F.col("dmarc")),
        "mx_banner_raw": txt(F.when(own, F.col("b_banner"))), "mx_banner_host": txt(F.when(own, F.col("b_banner_host"))),
        "mx_banner_details": txt(F.when(own, F.col("b_banner_details"))),
        "mx_banner_provider": txt(F.when(own, F.col("b_provider"))),
        "mx_banner_category": txt(F.when(own, F.col("b_category"))),
        "has_mta_sts": F.coalesce(F.col("has_mta_sts"), F.lit(False)) & live,
        "mta_sts_txt": txt(F.col("mta_sts_txt")), "mta_sts_mode": txt(F.col("mta_sts_mode")),
        "mta_sts_max_age": num(F.col("mta_sts_max_age")), "mta_sts_id": txt(F.col("mta_sts_id")),
        "tlsrpt_rua": txt(F.col("tlsrpt_rua")),
        "smtp_cert_ok": F.col("smtp_cert_ok"), "smtp_cert_days_left": F.col("smtp_cert_days_left"),
        "smtp_cert_issuer": _text(F.col("smtp_cert_issuer")),
        "https_cert_ok": F.col("https_cert_ok"), "https_cert_days_left": F.col("https_cert_days_left"),
        "https_cert_issuer": _text(F.col("https_cert_issuer")), "https_cert_san_count": F.col("https_cert_san_count"),
        "dnssec": F.coalesce(F.col("dnssec"), F.lit(False)) & live,
        "soa_serial": num(soa_fields["serial"]),
        "errors_json": F.to_json(F.coalesce(F.col("errors"), F.create_map().cast("map<string,string>"))),
        "meta_json": meta,
        "has_security_txt": F.coalesce(F.col("has_security_txt"), F.lit(False)),
        "security_txt_url": _text(F.col("security_txt_url")), "security_txt_preview": _text(F.col("security_txt_preview")),
    }
    names = list(EXPANDED_COLUMNS)
    if detail:
        errs = _text
        cols.update({
            "ns1": txt(F.col("ns_host")),
            "ns_error": errs(F.element_at("errors", F.lit("ns"))), "soa_error": errs(F.element_at("errors", F.lit("soa"))),
            "a_error": errs(F.element_at("errors", F.lit("a"))),
            "ip_int": num(ipv4_int(F.get(_lst(F.col("a")), 0))),
            "mx_domain": txt(F.col("mx_regdom")), "mx_tld": txt(F.col("mx_tld")), "mx_priority": num(F.col("mx_priority")),
            "mx_cname_chain": lst(F.col("mx_cname_chain")),
            "mx_under_customer": F.coalesce(F.col("mx_under_customer"), F.lit(False)),
            "mail_mx_banner_raw": txt(F.col("b_banner")), "mail_mx_banner_host": txt(F.col("b_banner_host")),
            "mail_mx_banner_details": txt(F.col("b_banner_details")),
            "mail_mx_banner_provider": txt(F.col("b_provider")), "mail_mx_banner_category": txt(F.col("b_category")),
            "refresh_date": F.date_format(ts(as_of), "yyyy-MM-dd"),
            "soa_records": F.when(live, F.transform(_lst(F.col("soa")), lambda a: NZ.soa_struct(a, "bigint"))),
        })
        names += list(DETAIL_COLUMNS)
    return j.select(*[cols[n].alias(n) for n in names])


EXPANDED_COLUMNS = (
    "domain", "source", "status", "timestamp", "records_json", "registered_domain", "ns", "ns_list", "soa", "a", "a_list",
    "aaaa", "aaaa_list", "mx", "mx_records", "txt", "txt_list", "cname", "caa", "caa_records", "naptr", "naptr_records",
    "srv", "srv_records", "a_ttl", "aaaa_ttl", "mx_ttl", "txt_ttl", "caa_ttl", "naptr_ttl", "ptr", "ptr_list", "www",
    "www_cname", "mail_mx", "mx_host_final", "mx_regdom_final", "mx_ips", "mx_ptr", "mx_ptr_regdom", "ns_ips",
    "ns_ip_int", "ns_ptr", "ns_ptr_regdom", "spf", "dmarc", "bimi", "www_a", "www_int", "www_ptr", "mail_a", "mail_int",
    "mail_ptr", "mail_cname", "mail_mx_domain", "mail_mx_tld", "mail_spf", "mail_dmarc", "mx_banner_raw",
    "mx_banner_host", "mx_banner_details", "mx_banner_provider", "mx_banner_category", "has_mta_sts", "mta_sts_txt",
    "mta_sts_mode", "mta_sts_max_age", "mta_sts_id", "tlsrpt_rua", "smtp_cert_ok", "smtp_cert_days_left",
    "smtp_cert_issuer", "https_cert_ok", "https_cert_days_left", "https_cert_issuer", "https_cert_san_count", "dnssec",
    "soa_serial", "errors_json", "meta_json", "has_security_txt", "security_txt_url", "security_txt_preview",
)
DETAIL_COLUMNS = (
    "ns1", "ns_error", "soa_error", "a_error", "ip_int", "mx_domain", "mx_tld", "mx_priority", "mx_cname_chain",
    "mx_under_customer", "mail_mx_banner_raw", "mail_mx_banner_host", "mail_mx_banner_details",
    "mail_mx_banner_provider", "mail_mx_banner_category", "refresh_date", "soa_records",
)


def expanded_profiles_job(spark: SparkSession, root: str, as_of=SCAN_AS_OF) -> DataFrame:
    """The 83-column expanded profile of every worklist domain."""
    t = loader(spark, root)
    d = scanned_domains(t("domains")).select("domain", "source")
    return expand_domains(d, t("observations"), t("suffixes"), t("host_captures"), as_of)


def detailed_profile_job(spark: SparkSession, root: str, as_of=SCAN_AS_OF) -> DataFrame:
    """The detailed profile (expanded plus seventeen columns) of every worklist domain."""
    t = loader(spark, root)
    d = scanned_domains(t("domains")).select("domain", "source")
    return expand_domains(d, t("observations"), t("suffixes"), t("host_captures"), as_of, detail=True)


def retry_records(status: DataFrame) -> DataFrame:
    """Compact retry records of the needs_retry rows of ``scan_status``: records, errors and meta as JSON."""
    rows = status.filter(F.col("status") == "needs_retry")
    entries = F.array(*[F.when(F.col(f"{t}.positive"), F.struct(F.lit(t.lower()).alias("k"), F.col(f"{t}.answers").alias("v")))
                        for t in sorted(R.CORE_TYPES, key=str.lower)])
    records = F.map_from_entries(F.filter(entries, lambda e: e.isNotNull()))
    errors = F.map_from_entries(F.array_sort(F.map_entries("errors")))
    meta = F.to_json(F.struct(F.col("reason").alias("reason"),
                              F.map_from_entries(F.filter(F.array(*[
                                  F.struct(F.lit(t.lower()).alias("k"), F.col(f"{t}.rcode").alias("v")) for t in R.CORE_TYPES
                              ]), lambda e: e["v"].isNotNull())).alias("rcodes")))
    return rows.select("domain", "status", F.to_json(records).alias("records_json"), F.to_json(errors).alias("errors_json"),
                       meta.alias("meta_json"))


def retry_records_job(spark: SparkSession, root: str, as_of=SCAN_AS_OF) -> DataFrame:
    """Retry records for worklist domains whose core lookups all failed."""
    t = loader(spark, root)
    d = scanned_domains(t("domains"))
    return written(retry_records(scan_status(d, t("observations"), as_of)), "retries", work_dir(spark, "retry_records"))


def run_scan(spark: SparkSession, root: str, out: str, run_id: str, as_of=SCAN_AS_OF, state_as_of: int | None = None) -> DataFrame:
    """Scan a worklist: write profiles by dataset, deltas, retries and the next state version under ``out``.

    Every output goes to a folder keyed by ``run_id`` and is replaced as a
    whole, so a rerun after a stop adds no duplicates. Returns the per-domain
    status and provenance.
    """
    t = loader(spark, root)
    obs, suffixes, state = observations_before(t("observations"), as_of), t("suffixes"), t("domain_state")
    d = scanned_domains(t("domains"))
    d = materialize(d, "profile-domains")
    parts = {}
    profiles = expand_domains(d.select("domain", "source"), obs, suffixes, t("host_captures"), as_of, parts_out=parts)
    profiles = profiles.join(d.select("domain", "dataset"), "domain")
    write_dataset(profiles, "profiles", out, run_id, kind="staging", partition_by=["dataset"])
    own = parts["own"]
    status = scan_status(d, obs, as_of, own)
    deltas = materialize(C.change_deltas(d.select("domain"), obs, state, suffixes, parts["mx"], own), "scan-deltas")
    delta_path = write_dataset(deltas, "deltas", out, run_id, kind="delta", skip_empty=True)
    write_dataset(retry_records(status), "retries", out, run_id, kind="staging", skip_empty=True)
    found = spark.read.parquet(delta_path) if delta_path else deltas.limit(0)
    signatures = C.domain_signatures(found.select("domain"), obs, suffixes, parts["mx"], own)
    seen = state_as_of if state_as_of is not None else int(epoch_of(as_of))
    write_dataset(C.apply_deltas(state, found, signatures, seen), "state", out, run_id, kind="staging")
    return status.join(d, "domain").select("domain", "status", "source", "dataset")


def scan_domain_file_job(spark: SparkSession, root: str, as_of=SCAN_AS_OF) -> DataFrame:
    """Scan the worklist file end to end, writing every output, and report status and provenance per domain."""
    out = work_dir(spark, "scan_domain_file")
    return run_scan(spark, root, out, "run", as_of)
