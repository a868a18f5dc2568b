
from zonelens.functions.addresses import ipv4_int, ipv4_reverse_name, is_ipv4
from zonelens.functions.answers import normalize_answer, normalized_ttl
from zonelens.functions.hosts import clean_host, tld_bucket, tld_of
from zonelens.functions.idna_names import encode_host


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_clean_host_trims_dots_and_case(spark):
    assert one(spark, clean_host("v"), "  Ex.COM.. \t") == "ex.com"
    assert one(spark, clean_host("v"), "\tA.b.Ü.de.\n") == "a.b.ü.de"
    assert one(spark, clean_host("v"), " . ") == ""
    assert one(spark, clean_host("v"), None) is None


def test_clean_host_is_idempotent(spark):
    values = ["  Ex.COM.. ", "a..b.", "ÉZO.COM", ".", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_host("v").alias("v"))
    twice = once.select(clean_host("v").alias("v"))
    assert sorted(r.v for r in once.collect()) == sorted(r.v for r in twice.collect())


def test_tld_and_bucket(spark):
    rows = spark.createDataFrame([("a.co.uk",), ("localhost",), ("x.net",), ("y.xyz",), ("z.de",)], "v string")
    out = rows.select("v", tld_bucket(tld_of("v")).alias("b")).collect()
    assert {r.v: r.b for r in out} == {"a.co.uk": "uk", "localhost": "rest", "x.net": "com", "y.xyz": "highrisk", "z.de": "de"}


def test_ipv4_validation_and_integers(spark):
    cases = {"10.0.0.1": 167772161, "255.255.255.255": 4294967295, "256.1.1.1": None, "01.2.3.4": None,
             "1.2.3": None, "fd00::1": None, " 1.2.3.4": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.i for r in df.select("v", ipv4_int("v").alias("i")).collect()}
    assert got == cases
    assert one(spark, ipv4_reverse_name("v"), "192.0.2.7") == "7.2.0.192.in-addr.arpa"
    assert one(spark, is_ipv4("v"), None) is False


def test_answer_normalization(spark):
    df = spark.createDataFrame([
        ("MX", "10 MX1.Example.NET."), ("TXT", '"v=spf1 " "-all"'), ("NS", " NS1.Example.com. "),
        ("SOA", "ns1.x. admin.x. 1 2 3 4 5"), ("TXT", "plain text"), ("MX", "junk"),
    ], "t string, a string")
    out = [r.n for r in df.select(normalize_answer("t", "a").alias("n")).collect()]
    assert out == ["10:mx1.example.net", "v=spf1 -all", "ns1.example.com", "ns1.x. admin.x. 1 2 3 4 5", "plain text", "junk"]
    again = df.select("t", normalize_answer("t", "a").alias("a")).select(normalize_answer("t", "a").alias("n")).collect()
    assert [r.n for r in again] == out


def test_ttl_rules(spark):
    df = spark.createDataFrame([("A", 0, True), ("A", None, True), ("MX", 30, True), ("A", 300, False)],
                               "t string, ttl int, p boolean")
    out = [r.x for r in df.select(normalized_ttl("t", "ttl", "p", {"MX": 60}).alias("x")).collect()]
    assert out == [5, 5, 60, 60]


def test_idna_encoding():
    assert encode_host("ßra17dwpw.io", False) == "xn--ra17dwpw-pya.io"
    assert encode_host("_dmarc.a..b", True) == "dmarc.a.b"
    assert encode_host("_dmarc.x.com", False) == "_dmarc.x.com"
    assert encode_host(encode_host("mü-x.net", True), True) == encode_host("mü-x.net", True)


def test_address_normalization_mixed_batch(spark):
    from zonelens.operators.normalize import normalize_addresses

    values = ["10.0.0.1", "2001:0db8:0:0:0:0:0:1", "junk", "10.1.2.3/24", "010.0.0.1", "FD00::A", "1.2.3.4/33"]
    df = spark.createDataFrame([(v,) for v in values], "input string").coalesce(1)
    got = {r.input: tuple(r)[1:] for r in normalize_addresses(df).collect()}
    assert got["10.0.0.1"] == (True, 4, "10.0.0.1", 167772161, "1.0.0.10.in-addr.arpa")
    assert got["2001:0db8:0:0:0:0:0:1"][:3] == (True, 6, "2001:db8::1")
    assert got["2001:0db8:0:0:0:0:0:1"][4].endswith(".8.b.d.0.1.0.0.2.ip6.arpa")
    assert got["junk"] == (False, None, None, None, None)
    assert got["10.1.2.3/24"][:4] == (True, 4, "10.1.2.0/24", 167838208)
    assert got["010.0.0.1"] == (False, None, None, None, None)
    assert got["FD00::A"][2] == "fd00::a"
    assert got["1.2.3.4/33"][0] is False


def test_record_sets_and_canonical_hosts_are_idempotent(spark):
    from zonelens.operators.normalize import canonicalize_hosts, normalize_record_sets

    ns = spark.createDataFrame([("NS2.x.com., ns1.x.com ns2.x.com",), ("",), ("a|b||A.",)], "ns string")
    once = {r.ns: (r.display, r.sorted, r.joined) for r in normalize_record_sets(ns, "ns").collect()}
    assert once["NS2.x.com., ns1.x.com ns2.x.com"] == (["ns2.x.com", "ns1.x.com"], ["ns1.x.com", "ns2.x.com"], "ns2.x.com|ns1.x.com")
    assert once[""] == ([], [], "")
    again = normalize_record_sets(spark.createDataFrame([(v[2],) for v in once.values()], "ns string"), "ns").collect()
    assert sorted(r.joined for r in again) == sorted(v[2] for v in once.values())
    hosts = spark.createDataFrame([("_dmarc.a..b",), ("mü-x.net",), ("-lead.x-",)], "domain string")
    first = {r.domain: r.host for r in canonicalize_hosts(hosts).collect()}
    assert first["_dmarc.a..b"] == "dmarc.a.b" and first["-lead.x-"] == "lead.x"
    second = canonicalize_hosts(spark.createDataFrame([(h,) for h in first.values()], "domain string")).collect()
    assert all(r.host == r.domain for r in second)


def test_names_are_cleaned_without_patterns(spark):
    # Made-up names with stray white space and dots.
    rows = spark.createDataFrame([(" \t\r\n A.b C.test.. \v\f",), ("a.test. .",), ("...",), ("",), (None,)], "name string").select(clean_host("name").alias("host"))
    assert [r.host for r in rows.collect()] == ["a.b c.test", "a.test. ", "", "", None]
    assert "regexp" not in rows._jdf.queryExecution().analyzed().toString().lower()
