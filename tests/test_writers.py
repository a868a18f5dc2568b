import os
from zonelens.operators.graph import build_graph, write_graph
from zonelens.operators.resolve import split_retries
from tests.conftest import obs_rows


def test_graph_tables_written(spark, tmp_path):
    obs = obs_rows(spark, [
        ("A", "a.com", "NOERROR", ["10.0.0.1", "10.0.0.1 "], 0, "2026-12-01 00:00:00", 1),
        ("AAAA", "a.com", "NOERROR", ["fd00::1"], 600, "2026-12-01 00:00:00", 2),
        ("A", "b.com", "NXDOMAIN", [], 0, "2026-12-01 00:00:00", 3),
    ])
    rules = spark.createDataFrame([("com", False)], "rule string, is_private boolean")
    domains = spark.createDataFrame([("a.com",), ("b.com",)], "domain string")
    dn, ipn, edges = build_graph(domains, obs, rules)
    got = {(r.ip, r.edge_type, r.attrs) for r in edges.collect()}
    assert got == {("10.0.0.1", "A", '{"ttl":300}'), ("fd00::1", "AAAA", '{"ttl":600}')}
    root = str(tmp_path / "graph")
    write_graph(dn, ipn, edges, root, 1)
    assert sorted(os.listdir(root)) == ["domain_nodes", "edges", "ip_nodes"]
    assert {r.version for r in spark.read.parquet(f"{root}/ip_nodes").collect()} == {4, 6}


def test_retries_are_split_off(spark):
    df = spark.createDataFrame([("a", "alive"), ("b", "needs_retry"), ("c", "dormant")], "domain string, status string")
    all_rows, retries = split_retries(df)
    assert all_rows.count() == 3 and [r.domain for r in retries.collect()] == ["b"]


def test_entity_ids_collapse_spellings(spark):
    from zonelens.operators.graph import canonical_entities

    rows = [("domain", " Ex.COM. "), ("domain", "ex.com"), ("domain", "Bücher.de"), ("domain", " . "),
            ("ip", "2001:0db8::0001"), ("ip", "2001:db8::1"), ("ip", "bad"), ("prefix", "10.1.2.3/24"),
            ("asn", "as64512"), ("asn", " 64512"), ("asn", "unknown"), ("certificate", "AB:CD ef")]
    got = {(r.kind, r.value): (r.canonical, r.id) for r in canonical_entities(spark.createDataFrame(rows, "kind string, value string")).collect()}
    assert got[("domain", " Ex.COM. ")] == got[("domain", "ex.com")]
    assert got[("domain", "Bücher.de")][0] == "xn--bcher-kva.de"
    assert got[("domain", " . ")][0] == "."
    assert got[("ip", "2001:0db8::0001")] == got[("ip", "2001:db8::1")]
    assert got[("ip", "bad")][0] == "bad"
    assert got[("prefix", "10.1.2.3/24")][0] == "10.1.2.0/24"
    assert got[("asn", "as64512")] == got[("asn", " 64512")] and got[("asn", "as64512")][0] == "AS64512"
    assert got[("asn", "unknown")][0] == "unknown"
    assert got[("certificate", "AB:CD ef")][0] == "abcdef"
    assert got[("domain", "ex.com")][1] != got[("asn", "as64512")][1]
