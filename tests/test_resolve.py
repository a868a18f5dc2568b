
from tests.conftest import obs_rows
from zonelens.operators import resolve as R

T = "2026-12-01 00:00:00"


def test_classify_status_cases(spark):
    obs = obs_rows(spark, [
        ("NS", "alive.com", "SERVFAIL", [], None, T, 1), ("A", "alive.com", "NOERROR", ["1.2.3.4"], 60, T, 2),
        ("NS", "dead.com", "NXDOMAIN", [], 0, T, 3), ("SOA", "dead.com", "NXDOMAIN", [], 0, T, 4),
        ("A", "dead.com", "NXDOMAIN", [], 0, T, 5),
        ("NS", "sf.com", "SERVFAIL", [], 0, T, 6), ("SOA", "sf.com", "SERVFAIL", [], 0, T, 7),
        ("A", "sf.com", "SERVFAIL", [], 0, T, 8),
        ("NS", "to.com", "TIMEOUT", [], 0, T, 9), ("SOA", "to.com", "TIMEOUT", [], 0, T, 10),
        ("A", "to.com", "TIMEOUT", [], 0, T, 11), ("A", "to.com", "NOERROR", [], 0, "2026-12-02 00:00:00", 12),
        ("A", "retry.com", "TIMEOUT", [], 0, T, 13), ("A", "retry.com", "NOERROR", ["1.1.1.1"], 0, "2026-11-01 00:00:00", 14),
    ])
    domains = spark.createDataFrame([(d,) for d in ["alive.com", "dead.com", "sf.com", "to.com", "none.com", "retry.com"]], "domain string")
    got = {r.domain: (r.status, r.reason, dict(r.errors)) for r in R.classify_status(domains, obs).collect()}
    assert got["alive.com"] == ("alive", None, {"ns": "SERVFAIL", "soa": "NO_ANSWER"})
    assert got["dead.com"] == ("dormant", None, {"ns": "NXDOMAIN", "soa": "NXDOMAIN", "a": "NXDOMAIN"})
    assert got["sf.com"][:2] == ("needs_retry", "all_servfail")
    assert got["to.com"][:2] == ("needs_retry", "all_failed")
    assert got["none.com"] == ("needs_retry", "all_failed", {"ns": "NO_ANSWER", "soa": "NO_ANSWER", "a": "NO_ANSWER"})
    assert got["retry.com"][0] == "alive"


def test_follow_cnames_cycles_and_limits(spark):
    obs = obs_rows(spark, [
        ("CNAME", "a.x", "NOERROR", ["b.x."], 60, T, 1), ("CNAME", "b.x", "NOERROR", ["a.x"], 60, T, 2),
        ("CNAME", "self.x", "NOERROR", ["SELF.x."], 60, T, 3),
        ("CNAME", "s.x", "NOERROR", ["t.x"], 60, T, 4), ("CNAME", "t.x", "NOERROR", ["u.x"], 60, T, 5),
    ])
    hosts = spark.createDataFrame([("a.x",), ("self.x",), ("s.x",), ("plain.x",)], "host string")
    got = {r.host: (r.final_host, r.chain, r.hops, r.has_cname) for r in R.follow_cnames(hosts, obs, 8).collect()}
    assert got["a.x"] == ("a.x", ["a.x", "b.x"] * 4 + ["a.x"], 8, True)
    assert got["self.x"] == ("self.x", ["self.x"], 0, True)
    assert got["s.x"] == ("u.x", ["s.x", "t.x", "u.x"], 2, True)
    assert got["plain.x"] == ("plain.x", ["plain.x"], 0, False)


def test_nearest_soa_walks_up(spark):
    soa = "ns.x. h.x. 1 2 3 4 5"
    obs = obs_rows(spark, [
        ("SOA", "x.com", "NOERROR", [soa], 60, T, 1), ("SOA", "a.b.x.com", "NXDOMAIN", [], 0, T, 2),
        ("SOA", "com", "NOERROR", ["root"], 60, T, 3), ("SOA", "own.org", "NOERROR", [soa], 60, T, 4),
        ("SOA", "gone.zz", "SERVFAIL", [], 0, T, 5),
    ])
    domains = spark.createDataFrame([("a.b.x.com",), ("own.org",), ("gone.zz",), ("y.com",)], "domain string")
    got = {r.domain: (r.soa_owner, r.depth, r.soa, r.rcode) for r in R.nearest_soa(domains, obs).collect()}
    assert got == {
        "a.b.x.com": ("x.com", 2, soa, "NOERROR"), "own.org": ("own.org", 0, soa, "NOERROR"),
        "gone.zz": (None, None, None, "SERVFAIL"), "y.com": ("com", 1, "root", "NOERROR"),
    }


def test_host_addresses_blank_host(spark):
    obs = obs_rows(spark, [("A", "mx.x", "NOERROR", [" 1.2.3.4 "], 30, T, 1), ("AAAA", "mx.x", "NODATA", [], 60, T, 2)])
    hosts = spark.createDataFrame([("mx.x",), ("",), ("none.x",)], "host string")
    got = {r.host: tuple(r)[1:] for r in R.host_addresses(hosts, obs).collect()}
    assert got["mx.x"] == (["1.2.3.4"], "NOERROR", 30, [], "NODATA", 60)
    assert got[""] == ([], "ERROR", 0, [], "ERROR", 0)
    assert got["none.x"] == ([], None, None, [], None, None)


def test_mx_profile_picks_lowest_preference(spark):
    rules = spark.createDataFrame([("com", False), ("net", False)], "rule string, is_private boolean")
    obs = obs_rows(spark, [
        ("MX", "d.com", "NOERROR", ["20 b.mail.net.", "10 Z.d.com.", "10 a.d.com."], 60, T, 1),
        ("A", "a.d.com", "NOERROR", ["10.0.0.9"], 60, T, 2),
        ("PTR", "9.0.0.10.in-addr.arpa", "NOERROR", ["Host.d.com."], 60, T, 3),
    ])
    domains = spark.createDataFrame([("d.com",), ("nomx.com",)], "domain string")
    rows = R.mx_profile(domains, obs, rules).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.mx_host, r.mx_priority, r.final_host, r.mx_regdom, r.mx_tld) == ("a.d.com", 10, "a.d.com", "d.com", "com")
    assert (r.mx_ips, r.ptr_hosts, r.ptr_domains, r.mx_under_customer, r.mx_ptr_missing) == (
        ["10.0.0.9"], ["host.d.com"], ["d.com"], True, False)


def test_domain_ptr_map(spark):
    obs = obs_rows(spark, [("PTR", "4.3.2.1.in-addr.arpa", "NOERROR", ["Host.X."], 60, T, 1)])
    addrs = spark.createDataFrame([("d.com", "1.2.3.4"), ("d.com", "5.6.7.8"), ("e.com", "1.2.3.4")], "domain string, ip string")
    got = {r.domain: dict(r.ptr_map) for r in R.domain_ptr_map(addrs, obs).collect()}
    assert got == {"d.com": {"1.2.3.4": "host.x", "5.6.7.8": ""}, "e.com": {"1.2.3.4": "host.x"}}


def test_apex_records_fallbacks(spark):
    rules = spark.createDataFrame([("com", False)], "rule string, is_private boolean")
    obs = obs_rows(spark, [
        # a.com: latest A failed, an older positive A is still fresh at as_of; MX negative keeps its own row.
        ("A", "a.com", "NOERROR", ["10.0.0.1"], 3600, "2026-12-14 23:30:00", 1),
        ("A", "a.com", "SERVFAIL", [], None, "2026-12-14 23:50:00", 2),
        ("MX", "a.com", "NODATA", [], 300, "2026-12-14 23:00:00", 3),
        # www.a.com has no TXT of its own and falls back to a.com's.
        ("TXT", "a.com", "NOERROR", ['"v=spf1 " "-all"'], 600, "2026-12-10 00:00:00", 4),
        # b.com: the positive A expired before as_of, so the failed row stays.
        ("A", "b.com", "NOERROR", ["10.0.0.2"], 60, "2026-12-14 00:00:00", 5),
        ("A", "b.com", "TIMEOUT", [], None, "2026-12-14 12:00:00", 6),
        # Rows after as_of are ignored.
        ("CAA", "b.com", "NOERROR", ['0 issue "x"'], 60, "2026-12-20 00:00:00", 7),
    ])
    domains = spark.createDataFrame([("a.com",), ("www.a.com",), ("b.com",)], "domain string")
    got = {r.domain: r for r in R.apex_records(domains, obs, rules, "2026-12-15 00:00:00").collect()}
    a = got["a.com"]
    assert (a.a, a.a_ttl, a.mx, a.mx_ttl, a.txt, a.txt_ttl) == (["10.0.0.1"], 3600, [], 60, ["v=spf1 -all"], 600)
    w = got["www.a.com"]
    assert (w.txt, w.txt_ttl, w.a, w.a_ttl) == (["v=spf1 -all"], 600, [], None)
    b = got["b.com"]
    assert (b.a, b.a_ttl, b.caa, b.caa_ttl) == ([], 60, [], None)


def test_service_records_new_only(spark):
    from zonelens.plans.resolution import changed_core_domains

    rules = spark.createDataFrame([("com", False)], "rule string, is_private boolean")
    obs = obs_rows(spark, [
        ("NS", "a.com", "NOERROR", ["ns1.x"], 60, "2026-11-01 00:00:00", 1),
        ("NS", "a.com", "NOERROR", ["ns2.x"], 60, "2026-12-01 00:00:00", 2),
        ("NS", "b.com", "NOERROR", ["ns1.x"], 60, "2026-11-01 00:00:00", 3),
        ("SRV", "_xmpp._tcp.a.com", "NOERROR", ["10 60 5269 chat.a.com."], 300, "2026-12-01 00:00:00", 4),
        ("SRV", "_sip._tcp.a.com", "SERVFAIL", [], None, "2026-12-01 00:00:00", 5),
    ])
    domains = spark.createDataFrame([("a.com",), ("b.com",)], "domain string")
    changed = changed_core_domains(obs, "2027-01-01 00:00:00", "2026-11-15 00:00:00")
    got = {(r.domain, r.service): (r.records, r.ttl, r.error)
           for r in R.service_records(domains, obs, rules, changed, "2027-01-01 00:00:00").collect()}
    assert got == {("a.com", "_xmpp._tcp"): (["10 60 5269 chat.a.com."], 300, None),
                   ("a.com", "_sip._tcp"): ([], None, "SERVFAIL")}
    every = R.service_records(domains, obs, rules, None, "2027-01-01 00:00:00")
    assert {(r.domain, r.error) for r in every.filter("domain = 'b.com'").collect()} == {("b.com", "NO_ANSWER")}


def test_mx_profile_follows_cnames(spark):
    rules = spark.createDataFrame([("com", False), ("net", False)], "rule string, is_private boolean")
    obs = obs_rows(spark, [
        ("MX", "d.com", "NOERROR", ["10 mx.d.com."], 60, T, 1),
        ("CNAME", "mx.d.com", "NOERROR", ["relay.mail.net."], 60, T, 2),
        ("A", "relay.mail.net", "NOERROR", ["10.0.0.7"], 60, T, 3),
        ("AAAA", "relay.mail.net", "NOERROR", ["fd00::7"], 60, T, 4),
    ])
    domains = spark.createDataFrame([("d.com",)], "domain string")
    r = R.mx_profile(domains, obs, rules).first()
    assert (r.mx_host, r.final_host, r.mx_regdom, r.mx_tld) == ("mx.d.com", "relay.mail.net", "mail.net", "net")
    assert (r.mx_ips, r.ptr_hosts, r.mx_under_customer, r.mx_ptr_missing) == (["10.0.0.7", "fd00::7"], [], False, True)


def test_ip_discovery_chain_and_broken_link(spark):
    rules = spark.createDataFrame([("com", False)], "rule string, is_private boolean")
    obs = obs_rows(spark, [
        ("PTR", "1.0.0.10.in-addr.arpa", "NOERROR", ["Web.Shop.com."], 60, T, 1),
        ("MX", "shop.com", "NOERROR", ["20 b.shop.com.", "10 A.shop.com."], 60, T, 2),
        ("A", "a.shop.com", "NOERROR", ["10.0.0.9"], 60, T, 3),
    ])
    seeds = spark.createDataFrame([("10.0.0.1", ""), ("10.0.0.2", "64512")], "ip string, asn string")
    got = {r.ip: tuple(r)[1:] for r in R.ip_discovery(seeds, obs, rules).collect()}
    assert got["10.0.0.1"] == ("", "web.shop.com", "shop.com", "NOERROR", ["b.shop.com", "a.shop.com"], "a.shop.com", ["10.0.0.9"], [])
    assert got["10.0.0.2"] == ("64512", None, None, None, [], None, [], [])


def test_domain_summary(spark):
    rules = spark.createDataFrame([("com", False), ("co.uk", False)], "rule string, is_private boolean")
    obs = obs_rows(spark, [
        ("NS", "x.co.uk", "NOERROR", ["NS2.h.com.", "ns1.h.com", "ns2.h.com"], 60, T, 1),
        ("MX", "x.co.uk", "NOERROR", ["10 mx.mail.com.", "5 mx.x.co.uk."], 60, T, 2),
        ("A", "x.co.uk", "NOERROR", ["fd00::1", "10.0.0.3", "10.0.0.2"], 60, T, 3),
    ])
    domains = spark.createDataFrame([("www.x.co.uk",), ("x.co.uk",)], "domain string")
    got = {r.domain: tuple(r)[1:] for r in R.domain_summary(domains, obs, rules).collect()}
    assert got["x.co.uk"] == ("x.co.uk", "ns1.h.com|ns2.h.com", "mx.x.co.uk", "x.co.uk", 167772163)
    assert got["www.x.co.uk"] == ("x.co.uk", "", "", "", None)


def test_facts_from_own_answers_equal_those_looked_up(spark):
    old, later = "2026-11-01 00:00:00", "2026-12-02 00:00:00"
    obs = obs_rows(spark, [
        ("NS", "a.com", "NOERROR", ["NS1.a.com."], 10_000_000, old, 1), ("NS", "a.com", "TIMEOUT", [], None, T, 2),
        ("A", "a.com", "NOERROR", ["1.2.3.4"], 60, old, 3), ("A", "a.com", "NXDOMAIN", [], 0, T, 4),
        ("MX", "a.com", "NOERROR", ["10 mx.a.com."], 60, T, 5), ("MX", "a.com", "SERVFAIL", None, None, later, 6),
        ("TXT", "a.com", "NOERROR", ["\"x\" \"y\""], 60, T, 7), ("CAA", "www.a.com", "NOERROR", ["0 issue \"ca.org\""], 60, T, 8),
        ("SOA", "b.com", "SERVFAIL", [], 0, T, 9),
    ])
    suffixes = spark.createDataFrame([("com", False)], "rule string, is_private boolean")
    domains = spark.createDataFrame([("a.com",), ("www.a.com",), ("b.com",), ("none.com",)], "domain string")
    at = "2026-12-10 00:00:00"
    own = R.own_answers(domains, obs, at)

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(R.apex_records(domains, obs, suffixes, at, own)) == rows(R.apex_records(domains, obs, suffixes, at))
    assert rows(R.classify_status(domains, obs, own=own)) == rows(R.classify_status(domains, obs))
    assert rows(R.primary_mx_of(domains, obs, own)) == rows(R.primary_mx_of(domains, obs))
