import datetime as dt
import json

import pytest

from tests.conftest import obs_rows
from zonelens.operators import resolve
from zonelens.plans.profiles import  expand_domains

AS_OF = "2026-12-10 00:00:00"
DAY = "2026-12-09 12:00:00"
CAPTURES = ("host string, kind string, captured_at timestamp_ntz, banner string, ok boolean, not_after string, "
            "issuer array<struct<key:string,value:string>>, sans array<string>, path string, status int, final_url string, body string")

# Answers made up for the test: shop.com runs its own mail host, gone.com does not exist.
ANSWERS = [
    ("NS", "shop.com", ["ns1.shop.com.", "ns2.shop.com."]),
    ("SOA", "shop.com", ["ns1.shop.com. admin.shop.com. 77 3600 600 86400 300"]),
    ("A", "shop.com", ["10.0.0.1"]),
    ("AAAA", "shop.com", ["2001:db8::1"]),
    ("MX", "shop.com", ["20 backup.other.net.", "10 mx.shop.com."]),
    ("TXT", "shop.com", ["\"v=spf1 -all\""]),
    ("CAA", "shop.com", ["0 issue \"letsencrypt.org\""]),
    ("DNSKEY", "shop.com", ["257 3 13 abc"]),
    ("NAPTR", "shop.com", ["10 20 \"S\" \"SIP+D2U\" \"\" _sip._udp.shop.com."]),
    ("SRV", "_sip._tcp.shop.com", ["1 2 5060 sip.shop.com."]),
    ("TXT", "_dmarc.shop.com", ["v=DMARC1; p=none"]),
    ("TXT", "default._bimi.shop.com", ["v=BIMI1; l=x"]),
    ("TXT", "_mta-sts.shop.com", ["v=STSv1; id=42"]),
    ("TXT", "_smtp._tls.shop.com", ["v=TLSRPTv1; rua=mailto:t@shop.com"]),
    ("CNAME", "mx.shop.com", ["mail1.shop.com."]),
    ("A", "mail1.shop.com", ["10.0.0.2"]),
    ("A", "ns1.shop.com", ["10.0.0.3"]),
    ("A", "www.shop.com", ["10.0.0.1"]),
    ("A", "mail.shop.com", ["10.0.0.2"]),
    ("PTR", "1.0.0.10.in-addr.arpa", ["web.shop.com."]),
    ("PTR", "2.0.0.10.in-addr.arpa", ["mail1.shop.com."]),
    ("PTR", "3.0.0.10.in-addr.arpa", ["ns1.shop.com."]),
]


def capture(host, kind, when=DAY, **values):
    names = [c.strip().split(" ")[0] for c in
             "host, kind, captured_at, banner, ok, not_after, issuer, sans, path, status, final_url, body".split(",")]
    row = {"host": host, "kind": kind, "captured_at": dt.datetime.fromisoformat(when), **values}
    return tuple(row.get(n) for n in names)


SEEN = [
    capture("mail1.shop.com", "smtp_banner", banner="220 mail1.shop.com ESMTP Postfix"),
    capture("mx.shop.com", "tls_smtp", ok=True, not_after="Dec 20 00:00:00 2026 GMT", issuer=[("O", "CA")], sans=["mx.shop.com"]),
    capture("shop.com", "tls_https", ok=True, not_after="Dec 30 00:00:00 2026 GMT", issuer=[("O", "CA")], sans=["shop.com", "www.shop.com"]),
    capture("mta-sts.shop.com", "http", path="/.well-known/mta-sts.txt", status=200, body="version: STSv1\nmode: enforce\nmax_age: 600\n"),
    capture("shop.com", "http", path="/.well-known/security.txt", status=200, final_url="https://shop.com/s", body="Contact: a@shop.com"),
]


def profile(spark, late: bool):
    rows = [(t, n, "NOERROR", a, 3600, DAY, i) for i, (t, n, a) in enumerate(ANSWERS)]
    rows += [(t, "gone.com", "NXDOMAIN", [], 0, DAY, 100 + i) for i, t in enumerate(("NS", "SOA", "A"))]
    seen = list(SEEN)
    if late:
        rows += [(t, n, "NOERROR", ["10 late.net." if t == "MX" else "10.9.9.9" if t == "A" else "late.net."], 60, AS_OF, 200 + i)
                 for i, (t, n, _) in enumerate(ANSWERS)]
        rows += [("A", "gone.com", "NOERROR", ["10.9.9.9"], 60, "2026-12-20 00:00:00", 300)]
        seen += [capture(c[0], c[1], when=AS_OF, path=c[8], status=404, ok=False, banner="220 late.net ESMTP") for c in SEEN]
    domains = spark.createDataFrame([("shop.com", "zone_file"), ("gone.com", "zone_file")], "domain string, source string")
    suffixes = spark.createDataFrame([("com", False), ("net", False)], "rule string, is_private boolean")
    out = expand_domains(domains, obs_rows(spark, rows), suffixes, spark.createDataFrame(seen, CAPTURES), AS_OF, detail=True)
    return {r.domain: r.asDict(recursive=True) for r in out.collect()}


@pytest.fixture(scope="module")
def profiles(spark):
    return profile(spark, late=False)


def test_a_missing_domain_has_no_records(profiles):
    got = profiles["gone.com"]
    assert (got["status"], got["records_json"], got["ns"], got["a_list"], got["mx_priority"]) == ("dormant", "{}", "", [], None)
    assert json.loads(got["errors_json"]) == {"ns": "NXDOMAIN", "soa": "NXDOMAIN", "a": "NXDOMAIN"}


def test_later_answers_and_captures_change_nothing(spark, profiles):
    assert profile(spark, late=True) == profiles


def test_a_profile_looks_up_each_domains_own_name_once_per_type(spark, monkeypatch):
    asked = []

    def counted(obs, types=None, *args, whole=resolve.latest_answers, **options):
        asked.extend(types)
        return whole(obs, types, *args, **options)

    monkeypatch.setattr(resolve, "latest_answers", counted)
    assert profile(spark, late=False)["shop.com"]["ns_list"] == ["ns1.shop.com", "ns2.shop.com"]
    assert [asked.count(t) for t in ("NS", "SOA", "MX", "CAA", "NAPTR")] == [1] * 5
