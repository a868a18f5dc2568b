"""Worklist, host, address and record-set normalization jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.functions.addresses import describe_addresses, ipv4_int, ipv4_reverse_name, is_ipv4
from zonelens.functions.hosts import HIGH_RISK_TLDS, _c, clean_host, is_ascii, ldh_repair, strip_space, tld_bucket, tld_of
from zonelens.functions.idna_names import idna_canonical, idna_worklist
from zonelens.operators.answers import latest_answers


def clean_domains(df: DataFrame, col: str = "domain") -> DataFrame:
    """Trim white space, drop trailing dots, lower-case; drop null and empty; keep duplicates."""
    cleaned = df.withColumn(col, clean_host(col))
    return cleaned.filter(F.col(col).isNotNull() & (F.col(col) != ""))


def _apply_to_non_ascii(df: DataFrame, col: str, udf) -> DataFrame:
    """Run a Python UDF only on rows whose ``col`` has a non-ASCII character."""
    plain = df.filter(is_ascii(col))
    other = df.filter(~is_ascii(col)).withColumn(col, udf(F.col(col)))
    return plain.unionByName(other)


def cleaned_worklist(domains: DataFrame, col: str = "domain") -> DataFrame:
    """Worklist rows with ``col`` cleaned and its Unicode labels IDNA-encoded; blanks dropped."""
    cleaned = clean_domains(domains, col)
    encoded = _apply_to_non_ascii(cleaned, col, idna_worklist)
    return encoded.filter(F.col(col) != "")


def worklist_domains(domains: DataFrame, col: str = "domain") -> DataFrame:
    """Distinct cleaned, IDNA-encoded worklist domains as one ``domain`` column."""
    return cleaned_worklist(domains.select(F.col(col).alias("domain"))).distinct()


def canonicalize_hosts(hosts: DataFrame, col: str = "domain", out: str = "host") -> DataFrame:
    """Host names to ASCII: UTS 46 per label; rejected labels keep only LDH characters.

    Plain ASCII names are repaired label by label in the JVM; names with other
    characters go through the IDNA codec in an Arrow-batched UDF.
    """
    labels = F.split(F.col(col), r"\.")
    repaired = F.filter(F.transform(labels, lambda l: ldh_repair(F.lower(l))), lambda l: l != "")
    plain = hosts.filter(is_ascii(col)).withColumn(out, F.array_join(repaired, "."))
    other = hosts.filter(~is_ascii(col)).withColumn(out, idna_canonical(F.col(col)))
    return plain.unionByName(other)


def normalize_addresses(values: DataFrame, col: str = "input") -> DataFrame:
    """Validity, version, canonical text, IPv4 integer and reverse-DNS name of address text.

    Dotted IPv4 is handled by JVM expressions; anything else (IPv6, networks,
    junk) by the address parser in an Arrow-batched UDF.
    """
    c = F.col(col)
    v4 = values.filter(is_ipv4(c)).select(
        c.alias("input"), F.lit(True).alias("valid"), F.lit(4).alias("version"), c.alias("canonical"),
        ipv4_int(c).alias("ip_int"), ipv4_reverse_name(c).alias("reverse_name"),
    )
    parsed = values.filter(~is_ipv4(c)).select(c.alias("input"), describe_addresses(c).alias("p"))
    other = parsed.select(
        "input", F.col("p.valid").alias("valid"), F.col("p.version").alias("version"),
        F.col("p.canonical").alias("canonical"), F.lit(None).cast("bigint").alias("ip_int"),
        F.col("p.reverse_name").alias("reverse_name"),
    )
    other = other.withColumn(
        "ip_int",
        F.when(F.col("version") == 4, ipv4_int(F.regexp_replace("canonical", "/.*$", ""))).cast("bigint"),
    )
    return v4.unionByName(other)


def normalize_record_sets(df: DataFrame, col: str) -> DataFrame:
    """A joined host list as clean record sets: display order, sorted, and pipe-joined text.

    Splits on pipe, comma or white space; drops trailing dots, lower-cases, drops
    empties and repeats.
    """
    items = F.split(F.coalesce(F.col(col), F.lit("")), r"[|,\s]+")
    clean = F.filter(F.transform(items, lambda i: F.lower(F.regexp_replace(i, r"\.+$", ""))), lambda i: i != "")
    display = F.array_distinct(clean)
    return df.select(
        F.col(col),
        display.alias("display"),
        F.array_sort(display).alias("sorted"),
        F.array_join(display, "|").alias("joined"),
    )


def tld_buckets(domains: DataFrame, col: str = "domain", risky=HIGH_RISK_TLDS) -> DataFrame:
    """Adds ``tld`` (after the last dot, empty without one) and the pacing ``bucket``."""
    return domains.withColumn("tld", tld_of(col)).withColumn("bucket", tld_bucket("tld", risky))


# Batch-file name markers that tell which feed produced a worklist, in priority order.
SOURCE_MARKERS = ("brand_hits", "new_domains", "signals", "burst")
# Batch-file name prefixes and the class of batch they mark.
CLASS_PREFIXES = (("prio_", "priority"), ("new_", "new_domain"), ("retry_", "retry"), ("std_", "standard"))


def provenance_columns(file_col) -> dict:
    """source, class and dataset derived from a batch file name."""
    name = F.lower(_c(file_col))
    source = F.lit("zone_file")
    for marker in reversed(SOURCE_MARKERS):
        source = F.when(name.contains(marker), F.lit(f"certstream_{marker}")).otherwise(source)
    klass = F.lit("unknown")
    for prefix, label in reversed(CLASS_PREFIXES):
        klass = F.when(name.startswith(prefix), F.lit(label)).otherwise(klass)
    dataset = F.when(name.contains("prio_"), "hourly_threat").otherwise("dns_expanded")
    return {"source": source, "class": klass, "dataset": dataset}


def file_provenance(domains: DataFrame, col: str = "batch_file") -> DataFrame:
    """One row per distinct batch file with its source, class and output dataset."""
    files = domains.select(col).distinct()
    return files.withColumns(provenance_columns(col))


WORKLIST_STRING_COLUMNS = ("domain", "ns", "ip", "country_dm", "tld", "registrar")


def conform_worklist(df: DataFrame, blanks_as_null: bool = False) -> DataFrame:
    """Worklist rows in the fixed shape domain, ns, ip, country_dm, tld, asn, registrar.

    Strings default to "" (or null with ``blanks_as_null``), ``asn`` to null;
    ``tld`` is derived from the uncleaned domain.
    """
    present = set(df.columns)
    cols = {}
    for c in ("domain", "ns", "ip", "country_dm", "registrar"):
        cols[c] = F.col(c).cast("string") if c in present else F.lit(None).cast("string")
    tld = F.when(cols["domain"].isNull(), F.lit("")).otherwise(tld_of(cols["domain"])) if "tld" not in present else F.col("tld")
    cols["tld"] = tld
    asn = F.col("asn").try_cast("bigint") if "asn" in present else F.lit(None).cast("bigint")
    out = {}
    for c in WORKLIST_STRING_COLUMNS:
        v = F.coalesce(cols[c], F.lit(""))
        out[c] = F.when(v == "", F.lit(None).cast("string")).otherwise(v) if blanks_as_null else v
    return df.select(
        out["domain"].alias("domain"), out["ns"].alias("ns"), out["ip"].alias("ip"),
        out["country_dm"].alias("country_dm"), out["tld"].alias("tld"), asn.alias("asn"),
        out["registrar"].alias("registrar"),
    )


PARSED_TYPES = ("MX", "SOA", "CAA", "SRV", "NAPTR")


def _tok(tokens, i):
    return F.regexp_replace(F.get(tokens, i), '"', "")


def _num(tokens, i):
    return F.get(tokens, i).try_cast("int")


def _fields(answer):
    a = strip_space(answer)
    t = F.split(a, r"\s+")
    return a, t, F.size(t)


def mx_struct(answer):
    """preference, exchange (lower-case, no trailing dot) of a raw MX answer; malformed text goes to exchange."""
    a, t, n = _fields(answer)
    host = F.lower(F.regexp_replace(_tok(t, 1), r"\.+$", ""))
    return F.when(n >= 2, F.struct(_num(t, 0).alias("preference"), host.alias("exchange"))).otherwise(
        F.struct(F.lit(None).cast("int").alias("preference"), a.alias("exchange")))


SOA_NUMBERS = ("serial", "refresh", "retry", "expire", "minimum")


def soa_struct(answer, number_type: str = "bigint"):
    """mname, rname and the five SOA numbers; malformed text goes to mname."""
    a, t, n = _fields(answer)
    ok = n >= 7
    return F.struct(
        F.when(ok, _tok(t, 0)).otherwise(a).alias("mname"),
        F.when(ok, _tok(t, 1)).otherwise(F.lit("")).alias("rname"),
        *[F.when(ok, F.get(t, i).try_cast(number_type)).alias(f) for i, f in enumerate(SOA_NUMBERS, start=2)],
    )


def caa_struct(answer):
    """flags, tag, value (quotes removed); malformed text goes to value."""
    a, t, n = _fields(answer)
    ok = n >= 3
    value = F.regexp_replace(F.array_join(F.slice(t, 3, 1_000_000), " "), '"', "")
    return F.struct(
        F.when(ok, _num(t, 0)).alias("flags"),
        F.when(ok, _tok(t, 1)).otherwise(F.lit("")).alias("tag"),
        F.when(ok, value).otherwise(a).alias("value"),
    )


def srv_struct(answer, name):
    """priority, weight, port, target, and service and proto from the first two labels of ``name``."""
    a, t, n = _fields(answer)
    ok = n >= 4
    labels = F.split(_c(name), r"\.")
    return F.struct(
        F.when(ok, _num(t, 0)).alias("priority"),
        F.when(ok, _num(t, 1)).alias("weight"),
        F.when(ok, _num(t, 2)).alias("port"),
        F.when(ok, _tok(t, 3)).otherwise(a).alias("target"),
        F.coalesce(F.get(labels, 0), F.lit("")).alias("service"),
        F.coalesce(F.get(labels, 1), F.lit("")).alias("proto"),
    )


def naptr_struct(answer):
    """order, preference, flags, services, regexp, replacement; malformed text goes to replacement."""
    a, t, n = _fields(answer)
    ok = n >= 6
    return F.struct(
        F.when(ok, _num(t, 0)).alias("order"),
        F.when(ok, _num(t, 1)).alias("preference"),
        F.when(ok, _tok(t, 2)).otherwise(F.lit("")).alias("flags"),
        F.when(ok, _tok(t, 3)).otherwise(F.lit("")).alias("services"),
        F.when(ok, _tok(t, 4)).otherwise(F.lit("")).alias("regexp"),
        F.when(ok, _tok(t, 5)).otherwise(a).alias("replacement"),
    )


def parsed_answer(rtype, answer, name):
    """Compact JSON of the typed fields of one MX, SOA, CAA, SRV or NAPTR answer (nulls written out)."""
    rt = _c(rtype)
    opts = {"ignoreNullFields": "false"}
    return (
        F.when(rt == "MX", F.to_json(mx_struct(answer), opts))
        .when(rt == "SOA", F.to_json(soa_struct(answer), opts))
        .when(rt == "CAA", F.to_json(caa_struct(answer), opts))
        .when(rt == "SRV", F.to_json(srv_struct(answer, name), opts))
        .when(rt == "NAPTR", F.to_json(naptr_struct(answer), opts))
    )


def parse_record_answers(obs: DataFrame) -> DataFrame:
    """Typed fields of each answer of the latest positive MX, SOA, CAA, SRV and NAPTR rows."""
    idx = latest_answers(obs, types=PARSED_TYPES).filter(F.col("pos").isNotNull())
    rows = idx.select("rtype", "name", F.posexplode("pos.raw_answers").alias("pos", "answer"))
    return rows.select("rtype", "name", F.col("pos").cast("int").alias("pos"),
                       parsed_answer("rtype", "answer", "name").alias("parsed"))
