"""Resolution as joins: stored answers looked up per domain or host.

Each lookup joins the per-key latest answers of one record type; work on shared
hosts (mail exchangers, name servers, addresses) is done once per distinct host
and joined back, with adaptive skew splitting covering hot hosts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.functions.addresses import first_ipv4, ipv4_int, ipv4_reverse_name, is_ipv4
from zonelens.functions.answers import mx_parts, primary_mx
from zonelens.functions.hosts import clean_host, strip_space
from zonelens.operators.answers import latest_answers
from zonelens.operators.joins import join_shared_key
from zonelens.operators.suffixes import with_registered_domain
from zonelens.session import materialize

CORE_TYPES = ("NS", "SOA", "A")


def empty_strings():
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def type_rows(obs: DataFrame, rtype: str, key: str, out: str, which: str = "pos", as_of=None,
              inclusive: bool = True, fields=None) -> DataFrame:
    """``key`` -> ``out`` (row struct) for one record type: the latest (``last``) or latest positive (``pos``) row.

    ``fields`` names the row fields that a caller needs, if not all.
    """
    idx = latest_answers(obs, types=[rtype], as_of=as_of, inclusive=inclusive, fields=fields, only_positive=which != "last")
    return idx.filter(F.col(which).isNotNull()).select(F.col("name").alias(key), F.col(which).alias(out))


def lookup(df: DataFrame, obs: DataFrame, rtype: str, key: str, out: str, which: str = "pos", as_of=None,
           inclusive: bool = True, fields=None) -> DataFrame:
    """Left-join one type's chosen row for the names in ``df[key]`` as struct column ``out``.

    There is a row for every name, and Spark's size estimate counts little of it, so the join is told to
    shuffle the rows rather than to send them all to the driver and every task.
    """
    return df.join(type_rows(obs, rtype, key, out, which, as_of, inclusive, fields).hint("merge"), key, "left")


def _only(row: str, fields):
    """The struct column ``row`` with the named fields alone, so that stored answers are read without the others."""
    return F.col(row) if fields is None else F.when(F.col(row).isNotNull(), F.struct(*[F.col(f"{row}.{f}").alias(f) for f in fields]))


def _by_type(rows: DataFrame, names: DataFrame | None, types) -> DataFrame:
    """(rtype, name, row) rows as one row per name with a column per type; only for the domains in ``names``, if given.

    Most stored names are hosts that a worklist doesn't have, so they are left out before their rows are put together.
    """
    if names is not None:
        rows = rows.join(names.select(F.col("domain").alias("name")), "name", "left_semi")
    return rows.groupBy("name").pivot("rtype", list(types)).agg(F.first("row"))


# ---------------------------------------------------------------- a domain's own name


# Record types that a profile reads under the domain's own name.
OWN_TYPES = ("NS", "SOA", "A", "AAAA", "MX", "TXT", "CAA", "CNAME", "NAPTR", "DNSKEY")


def own_answers(domains: DataFrame, obs: DataFrame, as_of) -> DataFrame:
    """One row per domain with a column per type of ``OWN_TYPES``, telling what is known of the domain's own name.

    Each column has ``pos``, the latest positive row, ``apex``, the row that ``apex_choice`` picks, and ``last``, how
    the latest lookup ended. Jobs that need several facts of these names make and store this table once and pass it on
    as ``own``, as each lookup would shuffle the stored answers again.
    """
    idx = latest_answers(obs, types=OWN_TYPES, as_of=as_of)
    fresh = _use_fresh(F.col("rtype"), FALLBACK_TYPES)
    apex = F.struct(*[F.when(fresh, F.col(f"fresh.{f}")).otherwise(F.col(f"last.{f}")).alias(f) for f in ("answers", "ttl")])
    row = F.struct(_only("pos", ("rcode", "positive", "answers", "ttl")).alias("pos"), apex.alias("apex"),
                   _only("last", ("rcode", "positive")).alias("last"))
    wide = _by_type(idx.select("rtype", "name", row.alias("row")), domains, OWN_TYPES)
    return domains.select("domain").join(wide.withColumnRenamed("name", "domain"), "domain", "left")


def own_facts(own: DataFrame, types) -> DataFrame:
    """``domain`` and the latest positive row of each type (lower-case) from an ``own_answers`` table."""
    return own.select("domain", *[F.col(f"{t}.pos").alias(t.lower()) for t in types])


def own_lookup(domains: DataFrame, obs: DataFrame, rtype: str, out: str, own: DataFrame | None = None) -> DataFrame:
    """``domain`` and its latest positive row of one type as ``out``, from ``own`` if given."""
    if own is None:
        return lookup(domains.select("domain"), obs, rtype, "domain", out)
    return own.select("domain", F.col(f"{rtype}.pos").alias(out))


# ---------------------------------------------------------------- status


def core_rows(domains: DataFrame, obs: DataFrame, as_of=None, inclusive: bool = True, fields=None,
              own: DataFrame | None = None) -> DataFrame:
    """Per domain and core type (NS, SOA, A): the latest positive row if any, else the latest row.

    ``own`` may pass the ``own_answers`` of these domains.
    """
    if own is not None:
        ended = {t: [F.coalesce(f"{t}.pos.{f}", f"{t}.last.{f}").alias(f) for f in ("rcode", "positive")] for t in CORE_TYPES}
        return own.select("domain", *[F.struct(*how, F.col(f"{t}.pos.answers").alias("answers")).alias(t) for t, how in ended.items()])
    idx = latest_answers(obs, types=CORE_TYPES, as_of=as_of, inclusive=inclusive, fields=fields)
    chosen = idx.select("rtype", "name", F.coalesce(_only("pos", fields), _only("last", fields)).alias("row"))
    return domains.join(_by_type(chosen, domains, CORE_TYPES).withColumnRenamed("name", "domain"), "domain", "left")


def status_columns() -> dict:
    """status, reason and errors from the chosen NS, SOA and A rows."""
    rows = [F.col(t) for t in CORE_TYPES]
    pos = [F.coalesce(r["positive"], F.lit(False)) for r in rows]
    rc = [r["rcode"] for r in rows]
    any_pos = pos[0] | pos[1] | pos[2]

    def all_are(code):
        return F.coalesce((rc[0] == code) & (rc[1] == code) & (rc[2] == code), F.lit(False))

    status = F.when(any_pos, "alive").when(all_are("NXDOMAIN"), "dormant").otherwise("needs_retry")
    reason = F.when(status == "needs_retry",
                    F.when(all_are("SERVFAIL"), "all_servfail").when(all_are("TIMEOUT"), "all_timeout").otherwise("all_failed"))
    entries = F.array(*[
        F.when(~p, F.struct(F.lit(t.lower()).alias("k"), F.coalesce(r["rcode"], F.lit("NO_ANSWER")).alias("v")))
        for t, r, p in zip(CORE_TYPES, rows, pos)
    ])
    errors = F.map_from_entries(F.filter(entries, lambda e: e.isNotNull()))
    return {"status": status, "reason": reason, "errors": errors}


def classify_status(domains: DataFrame, obs: DataFrame, as_of=None, inclusive: bool = True, own: DataFrame | None = None) -> DataFrame:
    """alive / dormant / needs_retry per domain, with the retry reason and the failed types' rcodes."""
    core = core_rows(domains.select("domain"), obs, as_of, inclusive, fields=("rcode", "positive"), own=own)
    return core.withColumns(status_columns()).select("domain", "status", "reason", "errors")


def split_retries(classified: DataFrame):
    """(all rows, needs_retry rows only)."""
    return classified, classified.filter(F.col("status") == "needs_retry")


# ---------------------------------------------------------------- SOA


def nearest_soa(domains: DataFrame, obs: DataFrame) -> DataFrame:
    """The governing SOA: the domain's own positive SOA, else the closest ancestor's, up to the TLD.

    Domains with their own SOA are settled by one join; only the rest explode
    their ancestors, which keeps hot parent names (TLDs) off the main join.
    """
    soa = latest_answers(obs, types=["SOA"])
    pos = soa.filter(F.col("pos").isNotNull()).select(F.col("name").alias("cand"), F.get(F.col("pos.raw_answers"), 0).alias("soa_text"))
    own_last = soa.select(F.col("name").alias("domain"), F.col("last.rcode").alias("own_rcode"))
    d = domains.select("domain")
    own = d.join(pos.withColumnRenamed("cand", "domain"), "domain", "left")
    found = own.filter(F.col("soa_text").isNotNull()).select(
        "domain", F.col("domain").alias("soa_owner"), F.lit(0).alias("depth"), F.col("soa_text").alias("soa"))
    rest = own.filter(F.col("soa_text").isNull()).select("domain")
    labels = F.split("domain", r"\.")
    n = F.size(labels)
    anc = rest.filter(n > 1).select("domain", F.explode(F.sequence(F.lit(1), n - 1)).alias("depth"))
    anc = anc.withColumn("cand", F.array_join(F.slice(labels, F.col("depth") + 1, n - F.col("depth")), "."))
    hit = join_shared_key(anc, pos, "cand", "inner")
    best = hit.groupBy("domain").agg(F.min_by(F.struct("cand", "depth", "soa_text"), "depth").alias("b"))
    up = rest.join(best, "domain", "left").select(
        "domain", F.col("b.cand").alias("soa_owner"), F.col("b.depth").cast("int").alias("depth"), F.col("b.soa_text").alias("soa"))
    allrows = found.unionByName(up).join(own_last, "domain", "left")
    rcode = F.when(F.col("soa_owner").isNotNull(), F.lit("NOERROR")).otherwise(F.col("own_rcode"))
    return allrows.select("domain", "soa_owner", F.col("depth").cast("int").alias("depth"), "soa", rcode.alias("rcode"))


# ---------------------------------------------------------------- CNAME chains


def cname_targets(obs: DataFrame) -> DataFrame:
    """name -> first cleaned answer of its latest positive CNAME row."""
    return type_rows(obs, "CNAME", "cur", "c").select("cur", F.get(F.col("c.answers"), 0).alias("next"))


def follow_cnames(hosts: DataFrame, obs: DataFrame, max_hops: int = 8) -> DataFrame:
    """Final host, chain (start included), hops and has_cname for each distinct ``host``.

    Hosts without a CNAME settle in the first join. Only chains that still move
    take the next hop, and the loop ends when none does. Stops at no CNAME or a
    self-reference; longer cycles run to ``max_hops``. Each hop is written once, so
    a lost executor repeats that hop only. Many chains may share a target, so hops
    split hot targets off.
    """
    targets = materialize(cname_targets(obs), "cname-targets")
    start = hosts.select("host").distinct()
    moved = start.join(targets.withColumnRenamed("cur", "host"), "host", "left").select(
        "host", F.col("host").alias("cur"), F.array("host").alias("chain"), "next")
    ended = []
    for hops in range(max_hops):
        moved = materialize(moved, "cname-hop")
        halt = F.col("next").isNull() | (F.col("next") == F.col("cur"))
        done = F.lit(hops > 0) | F.col("next").isNotNull()
        ended.append(moved.filter(halt).select("host", F.col("cur").alias("final_host"), "chain", F.lit(hops).alias("hops"),
                                               done.alias("has_cname")))
        moved = moved.filter(~halt).select("host", F.col("next").alias("cur"), F.concat("chain", F.array("next")).alias("chain"))
        if moved.isEmpty():
            break
        if hops + 1 < max_hops:
            moved = join_shared_key(moved, targets, "cur", stored=True)
    else:
        ended.append(moved.select("host", F.col("cur").alias("final_host"), "chain", F.lit(max_hops).alias("hops"),
                                  F.lit(True).alias("has_cname")))
    return reduce(DataFrame.unionByName, ended)


# ---------------------------------------------------------------- hosts and addresses


def mx_hosts(obs: DataFrame) -> DataFrame:
    """Distinct cleaned exchange hosts (text after the preference) in answers of positive MX rows."""
    rows = obs.filter((F.upper(strip_space("rtype")) == "MX") & (F.col("rcode") == "NOERROR"))
    ex = rows.select(F.explode("answers").alias("a")).select(strip_space("a").alias("a"))
    host = F.when(F.col("a").rlike(r"^\d+\s+"), F.regexp_extract("a", r"^\d+\s+(.*)$", 1)).otherwise(F.col("a"))
    return ex.select(clean_host(host).alias("host")).distinct()


def host_addresses(hosts: DataFrame, obs: DataFrame) -> DataFrame:
    """Per host, the latest A and AAAA rows: trimmed answers, rcode and stored TTL. Blank hosts get ERROR, 0."""
    h = hosts.select("host").distinct()
    h = lookup(h, obs, "A", "host", "ra", which="last")
    h = lookup(h, obs, "AAAA", "host", "rq", which="last")
    blank = F.col("host") == ""
    return h.select(
        "host",
        F.when(blank, empty_strings()).otherwise(F.coalesce("ra.raw_answers", empty_strings())).alias("a_ips"),
        F.when(blank, F.lit("ERROR")).otherwise(F.col("ra.rcode")).alias("a_rcode"),
        F.when(blank, F.lit(0)).otherwise(F.col("ra.raw_ttl")).cast("int").alias("a_ttl"),
        F.when(blank, empty_strings()).otherwise(F.coalesce("rq.raw_answers", empty_strings())).alias("aaaa_ips"),
        F.when(blank, F.lit("ERROR")).otherwise(F.col("rq.rcode")).alias("aaaa_rcode"),
        F.when(blank, F.lit(0)).otherwise(F.col("rq.raw_ttl")).cast("int").alias("aaaa_ttl"),
    )


def reverse_lookup(ips: DataFrame, obs: DataFrame, which: str = "last") -> DataFrame:
    """ip, ptr (first answer, cleaned; "" if none), rcode and TTL of the latest PTR row of its reverse name."""
    a = ips.select("ip").distinct().withColumn("rev", ipv4_reverse_name("ip"))
    a = lookup(a, obs, "PTR", "rev", "p", which=which)
    valid = is_ipv4("ip")
    return a.select(
        "ip",
        F.when(valid, F.coalesce(F.get(F.col("p.answers"), 0), F.lit(""))).otherwise(F.lit("")).alias("ptr"),
        F.when(valid, F.col("p.rcode")).otherwise(F.lit("ERROR")).alias("rcode"),
        F.when(valid, F.col("p.raw_ttl")).otherwise(F.lit(0)).cast("int").alias("ttl"),
    )


def ptr_names(obs: DataFrame) -> DataFrame:
    """reverse name -> first cleaned answer of its latest positive PTR row (``rev``, ``ptr``)."""
    return type_rows(obs, "PTR", "rev", "p").select("rev", F.get(F.col("p.answers"), 0).alias("ptr"))


def ptrs_of_addresses(keyed: DataFrame, key: str, arr: str, obs: DataFrame, out: str = "ptr_hosts") -> DataFrame:
    """Per key, sorted distinct PTR hosts of the IPv4 addresses in array ``arr``."""
    ex = keyed.select(key, F.explode(arr).alias("ip")).filter(is_ipv4("ip")).withColumn("rev", ipv4_reverse_name("ip"))
    hit = join_shared_key(ex, ptr_names(obs), "rev", "inner").filter(F.col("ptr").isNotNull())
    agg = hit.groupBy(key).agg(F.array_sort(F.collect_set("ptr")).alias(out))
    return keyed.select(key).join(agg, key, "left").withColumn(out, F.coalesce(out, empty_strings()))


def registered_domains_of_list(keyed: DataFrame, key: str, arr: str, suffixes: DataFrame, out: str) -> DataFrame:
    """Per key, sorted distinct registrable domains of the hosts in array ``arr``."""
    ex = keyed.select(key, F.explode(arr).alias("h"))
    names = ex.select("h").distinct()
    regs = with_registered_domain(names, "h", suffixes, out="_reg", tld_out=None)
    agg = ex.join(regs, "h", "inner").groupBy(key).agg(F.array_sort(F.collect_set("_reg")).alias(out))
    return keyed.select(key).join(agg, key, "left").withColumn(out, F.coalesce(out, empty_strings()))


def host_ips(hosts: DataFrame, obs: DataFrame, key: str = "host", with_aaaa: bool = True) -> DataFrame:
    """Per host, answers of its latest positive A row (stored order), then those of AAAA."""
    h = lookup(hosts.select(key).distinct(), obs, "A", key, "ha")
    if with_aaaa:
        h = lookup(h, obs, "AAAA", key, "hq")
        ips = F.concat(F.coalesce("ha.answers", empty_strings()), F.coalesce("hq.answers", empty_strings()))
    else:
        ips = F.coalesce("ha.answers", empty_strings())
    return h.select(key, ips.alias("ips"))


def mx_host_profiles(hosts: DataFrame, obs: DataFrame, suffixes: DataFrame, max_hops: int = 8) -> DataFrame:
    """Per distinct MX host: final host after CNAMEs, its registrable domain and TLD, addresses, PTRs.

    The CNAME chains and the address lists feed several branches, so each is
    materialized once (as Parquet in the shared checkpoint folder) instead of being
    re-planned and recomputed in every branch.
    """
    h = hosts.select("host").distinct()
    chains = materialize(follow_cnames(h, obs, max_hops).select("host", "final_host"), "mx-chains")
    finals = chains.select("final_host").distinct()
    regs = with_registered_domain(finals, "final_host", suffixes, out="mx_regdom", tld_out="mx_tld")
    ips = host_ips(finals.withColumnRenamed("final_host", "host"), obs).withColumnRenamed("host", "final_host") \
        .withColumnRenamed("ips", "mx_ips")
    ips = materialize(ips, "mx-addresses")
    ptrs = ptrs_of_addresses(ips, "final_host", "mx_ips", obs, "ptr_hosts")
    ptr_regs = registered_domains_of_list(ptrs, "final_host", "ptr_hosts", suffixes, "ptr_domains")
    facts = regs.join(ips, "final_host", "left").join(ptrs, "final_host", "left").join(ptr_regs, "final_host", "left")
    return chains.join(facts, "final_host", "left")


def primary_mx_of(domains: DataFrame, obs: DataFrame, own: DataFrame | None = None) -> DataFrame:
    """Domains with a latest positive MX row: ``mx_host`` and ``mx_priority`` of the primary exchanger."""
    d = own_lookup(domains, obs, "MX", "m", own).filter(F.col("m").isNotNull())
    p = primary_mx("m.answers")
    return d.select("domain", p["exchange"].alias("mx_host"), p["preference"].alias("mx_priority"), F.col("m.answers").alias("mx_answers"))


def mx_profile(domains: DataFrame, obs: DataFrame, suffixes: DataFrame, max_hops: int = 8, own: DataFrame | None = None) -> DataFrame:
    """Primary mail exchanger per domain with its final host, domain, TLD, addresses and reverse names."""
    prim = primary_mx_of(domains, obs, own)
    prim = with_registered_domain(prim, "domain", suffixes, out="domain_regdom", tld_out=None)
    prim = materialize(prim, "mx-primary")
    hosts = prim.select(F.col("mx_host").alias("host")).distinct()
    facts = mx_host_profiles(hosts, obs, suffixes, max_hops).withColumnRenamed("host", "mx_host")
    out = join_shared_key(prim, facts, "mx_host", stored=True)
    under = F.coalesce(F.col("mx_regdom") == F.col("domain_regdom"), F.lit(False))
    return out.select(
        "domain", "mx_host", F.col("mx_priority").cast("int").alias("mx_priority"), "final_host", "mx_regdom", "mx_tld",
        F.coalesce("mx_ips", empty_strings()).alias("mx_ips"), F.coalesce("ptr_hosts", empty_strings()).alias("ptr_hosts"),
        F.coalesce("ptr_domains", empty_strings()).alias("ptr_domains"), under.alias("mx_under_customer"),
        ((F.size(F.coalesce("mx_ips", empty_strings())) > 0) & (F.size(F.coalesce("ptr_hosts", empty_strings())) == 0)).alias("mx_ptr_missing"),
    )


def ns_profile(domains: DataFrame, obs: DataFrame, suffixes: DataFrame, own: DataFrame | None = None) -> DataFrame:
    """First (smallest) name server per domain: its domain, addresses, first address as integer and PTRs."""
    d = own_lookup(domains, obs, "NS", "n", own).filter(F.col("n").isNotNull())
    d = materialize(d.select("domain", F.array_min("n.answers").alias("ns_host")), "ns-first")
    hosts = d.select(F.col("ns_host").alias("host")).distinct()
    regs = with_registered_domain(hosts, "host", suffixes, out="ns_regdom", tld_out=None)
    ips = materialize(host_ips(hosts, obs, with_aaaa=False).withColumnRenamed("ips", "ns_ips"), "ns-addresses")
    ptrs = ptrs_of_addresses(ips, "host", "ns_ips", obs, "ns_ptr")
    ptr_regs = registered_domains_of_list(ptrs, "host", "ns_ptr", suffixes, "ns_ptr_regdom")
    facts = regs.join(ips, "host", "left").join(ptrs, "host", "left").join(ptr_regs, "host", "left") \
        .withColumnRenamed("host", "ns_host")
    out = join_shared_key(d, facts, "ns_host", stored=True)
    first = F.get(F.coalesce("ns_ips", empty_strings()), 0)
    return out.select(
        "domain", "ns_host", "ns_regdom", F.coalesce("ns_ips", empty_strings()).alias("ns_ips"),
        ipv4_int(first).alias("ns_ip_int"), F.coalesce("ns_ptr", empty_strings()).alias("ns_ptr"),
        F.coalesce("ns_ptr_regdom", empty_strings()).alias("ns_ptr_regdom"),
    )


SUBHOST_PREFIXES = ("www", "mail")


def subhost_profile(domains: DataFrame, obs: DataFrame, suffixes: DataFrame, prefixes=SUBHOST_PREFIXES) -> DataFrame:
    """For www and mail under the registrable domain: first address, its integer and PTR, and CNAME."""
    d = with_registered_domain(domains.select("domain"), "domain", suffixes, out="reg", tld_out=None)
    ex = d.select("domain", F.explode(F.array(*[F.lit(p) for p in prefixes])).alias("p"), "reg") \
        .withColumn("host", F.concat_ws(".", "p", "reg"))
    hosts = ex.select("host").distinct()
    facts = lookup(hosts, obs, "A", "host", "a")
    facts = lookup(facts, obs, "CNAME", "host", "c")
    facts = facts.select("host", F.get(F.col("a.answers"), 0).alias("first_a"), F.get(F.col("c.answers"), 0).alias("cname"))
    facts = join_shared_key(facts.withColumn("rev", ipv4_reverse_name("first_a")), ptr_names(obs), "rev")
    rows = ex.join(facts, "host", "left")
    agg = []
    for p in prefixes:
        sel = F.col("p") == p
        agg += [
            F.max(F.when(sel, F.coalesce("first_a", F.lit("")))).alias(f"{p}_a"),
            F.max(F.when(sel, ipv4_int("first_a"))).alias(f"{p}_int"),
            F.max(F.when(sel, F.coalesce("ptr", F.lit("")))).alias(f"{p}_ptr"),
            F.max(F.when(sel, F.coalesce("cname", F.lit("")))).alias(f"{p}_cname"),
        ]
    return rows.groupBy("domain").agg(*agg)


# ---------------------------------------------------------------- takeover


def dangling_targets(domains: DataFrame, obs: DataFrame, suffixes: DataFrame, prefixes=SUBHOST_PREFIXES) -> DataFrame:
    """CNAME, NS and MX targets of the domains and their www and mail hosts whose latest A answer is NXDOMAIN.

    Whoever registers or claims such a name controls what the host still points to.
    """
    names = with_registered_domain(domains.select("domain"), "domain", suffixes, out="reg", tld_out=None)
    beside = F.transform(F.array(*[F.lit(p) for p in prefixes]), lambda p: F.concat_ws(".", p, "reg"))
    hosts = materialize(names.select(F.explode(F.concat(F.array("domain"), beside)).alias("host")).distinct(), "hosts")
    links = None
    for rtype in ("CNAME", "NS", "MX"):
        found = hosts.join(type_rows(obs, rtype, "host", "r"), "host")
        answer = F.explode(F.array_distinct("r.answers")).alias("target")
        found = found.select("host", F.lit(rtype).alias("rtype"), answer)
        if rtype == "MX":
            found = found.withColumn("target", clean_host(mx_parts("target")["exchange"]))
        links = found if links is None else links.unionByName(found)
    gone = type_rows(obs, "A", "target", "a", which="last").filter((F.col("a.rcode") == "NXDOMAIN") & (F.col("target") != ""))
    rows = join_shared_key(links.distinct(), gone.select("target", F.col("a.observed_at").alias("last_seen")), "target", how="inner")
    rows = with_registered_domain(rows, "target", suffixes, out="target_domain", tld_out=None)
    rows = with_registered_domain(rows, "host", suffixes, out="host_domain", tld_out=None)
    external = F.col("target_domain") != F.col("host_domain")
    return rows.select("host", "rtype", "target", "target_domain", external.alias("external"), "last_seen")


# ---------------------------------------------------------------- services and apex


SERVICES = ("_xmpp._tcp", "_sip._tcp")


def service_records(domains: DataFrame, obs: DataFrame, suffixes: DataFrame, changed: DataFrame | None = None,
                    as_of="2027-01-01 00:00:00", services=SERVICES) -> DataFrame:
    """SRV records per domain and service, from the latest row at or before ``as_of``.

    ``changed`` (domains whose NS or SOA answers changed) restricts the domains
    by a semi-join when given.
    """
    d = domains.select("domain")
    if changed is not None:
        d = d.join(changed.select("domain"), "domain", "left_semi")
    d = with_registered_domain(d, "domain", suffixes, out="reg", tld_out=None)
    ex = d.select("domain", F.explode(F.array(*[F.lit(s) for s in services])).alias("service"), "reg") \
        .withColumn("name", F.concat_ws(".", "service", "reg"))
    rows = lookup(ex, obs, "SRV", "name", "s", which="last", as_of=as_of)
    err = F.when(F.col("s").isNull(), F.lit("NO_ANSWER")).when(F.col("s.positive"), F.lit(None)).otherwise(F.col("s.rcode"))
    return rows.select("domain", "service", F.coalesce("s.raw_answers", empty_strings()).alias("records"),
                       F.col("s.raw_ttl").cast("int").alias("ttl"), err.alias("error"))


APEX_TYPES = ("NS", "SOA", "A", "AAAA", "MX", "TXT", "CAA")
FALLBACK_TYPES = ("NS", "SOA", "A", "AAAA", "TXT")


def _use_fresh(rtype, fallback):
    """Whether the latest row failed and its type falls back to an unexpired positive one that there is."""
    return ~F.col("last.positive") & rtype.isin(*fallback) & F.col("fresh").isNotNull()


def apex_choice(obs: DataFrame, as_of, types=APEX_TYPES, fallback=FALLBACK_TYPES) -> DataFrame:
    """Per (rtype, name): the latest row at ``as_of``, replaced for some types by the latest unexpired positive one."""
    idx = latest_answers(obs, types=types, as_of=as_of)
    return idx.select("rtype", "name", F.when(_use_fresh(F.col("rtype"), fallback), F.col("fresh")).otherwise(F.col("last")).alias("row"))


def apex_records(domains: DataFrame, obs: DataFrame, suffixes: DataFrame, as_of="2026-12-15 00:00:00",
                 own: DataFrame | None = None) -> DataFrame:
    """One list column per apex record type with TTLs; TXT falls back to the registrable domain's.

    ``own`` may pass the ``own_answers`` of these domains at ``as_of``.
    """
    if own is None:
        d = with_registered_domain(domains.select("domain"), "domain", suffixes, out="reg", tld_out=None)
        d = d.join(_by_type(apex_choice(obs, as_of), d, APEX_TYPES).withColumnRenamed("name", "domain"), "domain", "left")
    else:
        d = with_registered_domain(own.select("domain", *[F.col(f"{t}.apex").alias(t) for t in APEX_TYPES]), "domain", suffixes, out="reg", tld_out=None)
    txt = apex_choice(obs, as_of, types=("TXT",)).select(
        F.col("name").alias("reg"), F.struct("row.answers", "row.ttl").alias("reg_txt"))
    if own is None:
        d = d.withColumn("TXT", _only("TXT", ("answers", "ttl")))
    out = d.join(txt, "reg", "left")
    own_txt_empty = F.coalesce(F.size("TXT.answers"), F.lit(0)) == 0
    txt_row = F.when(own_txt_empty & (F.coalesce(F.size("reg_txt.answers"), F.lit(0)) > 0), F.col("reg_txt")).otherwise(F.col("TXT"))
    out = out.withColumn("_txt", txt_row)
    cols = [F.col("domain")]
    for t in APEX_TYPES:
        src = "_txt" if t == "TXT" else t
        cols.append(F.coalesce(F.col(f"{src}.answers"), empty_strings()).alias(t.lower()))
    for t in ("A", "AAAA", "MX", "TXT", "CAA"):
        src = "_txt" if t == "TXT" else t
        cols.append(F.col(f"{src}.ttl").cast("int").alias(f"{t.lower()}_ttl"))
    return out.select(*cols)


# ---------------------------------------------------------------- summaries


def domain_summary(domains: DataFrame, obs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Registrable domain, sorted NS hosts joined by |, primary MX host and its domain, first IPv4 as integer."""
    d = with_registered_domain(domains.select("domain"), "domain", suffixes, out="registered_domain", tld_out=None)
    d = lookup(d, obs, "NS", "domain", "n")
    d = lookup(d, obs, "MX", "domain", "m")
    d = lookup(d, obs, "A", "domain", "a")
    d = d.select(
        "domain", "registered_domain",
        F.coalesce(F.array_join(F.array_sort(F.array_distinct("n.answers")), "|"), F.lit("")).alias("ns"),
        primary_mx("m.answers")["exchange"].alias("mx_host_norm"),
        ipv4_int(first_ipv4("a.answers")).alias("ip_int"),
    )
    hosts = d.select("mx_host_norm").filter(F.col("mx_host_norm").isNotNull()).distinct()
    regs = with_registered_domain(hosts, "mx_host_norm", suffixes, out="mx_regdom_norm", tld_out=None)
    out = join_shared_key(d, regs, "mx_host_norm")
    return out.select(
        "domain", F.coalesce("registered_domain", F.lit("")).alias("registered_domain"), "ns",
        F.coalesce("mx_host_norm", F.lit("")).alias("mx_host_norm"),
        F.coalesce("mx_regdom_norm", F.lit("")).alias("mx_regdom_norm"), "ip_int",
    )


def ip_discovery(seeds: DataFrame, obs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Seed address -> PTR -> registrable domain -> MX -> primary MX host -> its addresses."""
    s = seeds.select("ip", "asn").withColumn("rev", ipv4_reverse_name("ip"))
    s = s.join(ptr_names(obs), "rev", "left")
    names = s.select("ptr").filter(F.col("ptr").isNotNull()).distinct()
    regs = with_registered_domain(names, "ptr", suffixes, out="domain", tld_out=None)
    s = join_shared_key(s, regs, "ptr")
    mx = type_rows(obs, "MX", "domain", "m", which="last")
    s = join_shared_key(s, mx, "domain")
    hosts_list = F.transform(F.coalesce("m.answers", empty_strings()), lambda a: mx_parts(a)["exchange"])
    prim = F.when(F.col("m.positive") | (F.size(F.coalesce("m.answers", empty_strings())) > 0), primary_mx("m.answers")["exchange"])
    s = s.withColumn("mx", hosts_list).withColumn("mx_rcode", F.col("m.rcode")).withColumn("mx_host", prim)
    s = join_shared_key(s, type_rows(obs, "A", "mx_host", "ha"), "mx_host")
    s = join_shared_key(s, type_rows(obs, "AAAA", "mx_host", "hq"), "mx_host")
    return s.select(
        "ip", "asn", "ptr", "domain", "mx_rcode", "mx", "mx_host",
        F.coalesce("ha.raw_answers", empty_strings()).alias("mx_host_a"), F.coalesce("hq.raw_answers", empty_strings()).alias("mx_host_aaaa"),
    )


def name_facts(obs: DataFrame, types, which: str = "pos", as_of=None, inclusive: bool = True,
               names: DataFrame | None = None, fields=None) -> DataFrame:
    """One row per name with one row-struct column per record type (lower-case), from one scan.

    ``which`` picks the latest positive row (``pos``), the latest row
    (``last``) or the positive one falling back to the latest (``chosen``). ``names`` gives the
    domains that are wanted and ``fields`` the row fields, if not all.
    """
    idx = latest_answers(obs, types=types, as_of=as_of, inclusive=inclusive)
    row = F.coalesce(_only("pos", fields), _only("last", fields)) if which == "chosen" else _only(which, fields)
    rows = idx.select("rtype", "name", row.alias("row")).filter(F.col("row").isNotNull())
    wide = _by_type(rows, names, types)
    return wide.select("name", *[F.col(t).alias(t.lower()) for t in types])


def domain_ptr_map(addresses: DataFrame, obs: DataFrame) -> DataFrame:
    """Per domain, a map from address to PTR host over the addresses given for it.

    ``addresses`` has ``domain`` and ``ip`` (for example the apex, MX and NS
    addresses of each domain); addresses without a PTR map to "".
    """
    pairs = addresses.select("domain", "ip").distinct()
    ptrs = reverse_lookup(pairs.select("ip").distinct(), obs, which="pos").select("ip", "ptr")
    rows = join_shared_key(pairs, ptrs, "ip")
    entries = F.sort_array(F.collect_set(F.struct("ip", F.coalesce("ptr", F.lit("")).alias("ptr"))))
    return rows.groupBy("domain").agg(F.map_from_entries(entries).alias("ptr_map"))
