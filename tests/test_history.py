from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import obs_rows
from zonelens.operators import graph
from zonelens.operators.graph import infrastructure_clusters
from zonelens.operators.history import answer_history, entity_sightings, evidence_ledger
from zonelens.operators.resolve import dangling_targets


def test_answers_that_change_back_give_three_periods(spark):
    a = lambda answers, at, seq, rcode="NOERROR", name="x.com": ("a", name, rcode, answers, 60, at, seq)
    rows = [
        a(["10.0.0.2", "10.0.0.1", "10.0.0.1"], "2026-10-01 00:00:00", 1),
        a(["10.0.0.1", "10.0.0.2"], "2026-10-01 00:10:00", 9, name="X.com."),
        a(["10.0.0.1", "10.0.0.2"], "2026-10-03 00:00:00", 3),
        a(["10.0.0.3"], "2026-10-03 00:00:00", 4), a(["10.0.0.3"], "2026-10-03 00:00:00", 4),
        a(["10.0.0.1", "10.0.0.2"], "2026-10-05 00:00:00", 2),
        a(None, "2026-10-02 00:00:00", 6, "NXDOMAIN", "y.com"),
    ]
    got = sorted((r.name, r.period, r.rcode, r.answers, r.first_seen.day, r.last_seen.day, r.observations, r.is_current)
                 for r in answer_history(obs_rows(spark, rows)).collect())
    both = ["10.0.0.1", "10.0.0.2"]
    assert got == [("x.com", 1, "NOERROR", both, 1, 3, 3, False), ("x.com", 2, "NOERROR", ["10.0.0.3"], 3, 3, 1, False),
                   ("x.com", 3, "NOERROR", both, 5, 5, 1, True), ("y.com", 1, "NXDOMAIN", [], 2, 2, 1, True)]


def test_history_equals_a_plain_walk_through_the_rows(spark, odd_root):
    from zonelens.operators.answers import normalize_observations
    from zonelens.tables import load

    obs = load(spark, odd_root, "observations").filter(F.upper("rtype").isin("A", "A ", "MX"))
    keys = defaultdict(dict)
    for r in normalize_observations(obs).collect():
        keys[r.rtype, r.name][r.observed_at, r.seq] = (r.rcode, tuple(sorted({x for x in r.answers if x is not None})))
    want = set()
    for key, rows in keys.items():
        periods = []
        for at, value in sorted(rows.items()):
            if not periods or periods[-1][0] != value:
                periods.append([value, at[0], at[0], 0])
            periods[-1][2], periods[-1][3] = at[0], periods[-1][3] + 1
        want |= {(*key, i + 1, *p[0], *p[1:], i + 1 == len(periods)) for i, p in enumerate(periods)}
    got = answer_history(obs).collect()
    assert len(got) == len(want) and {(*r[:4], tuple(r.answers), *r[5:]) for r in got} == want


def test_sightings_merge_spellings_and_repeats(spark):
    obs = obs_rows(spark, [("A", "X.com.", "NOERROR", [], 1, "2026-10-01 00:00:00.200000", 1),
                           ("MX", "x.com", "NOERROR", [], 1, "2026-10-01 00:00:00.900000", 2)])
    captures = obs.select(F.lit("http").alias("kind"), F.lit(" x.com ").alias("host"), F.col("observed_at").alias("captured_at"))
    feeds = obs.select(F.lit("burst").alias("dataset"), F.lit(".").alias("domain"), F.col("observed_at").alias("ingested_at"))
    ledger = evidence_ledger(obs, captures, feeds)
    assert ledger.select("id").distinct().count() == ledger.count() == 2
    row = entity_sightings(ledger).collect()
    assert [(r.entity, r.sources, r.evidence, r.first_seen.microsecond, r.first_seen == r.last_seen) for r in row] == [
        ("x.com", ["dns", "http"], 2, 0, True)]


def test_clusters_follow_chains_of_shared_addresses(spark):
    links = [("b.com", "10.0.0.1"), ("c.com", "10.0.0.1"), ("c.com", "fd00::1"), ("a.com", "fd00::1"), ("z.com", "10.0.0.9"), ("z.com", "10.0.0.9")]
    got = {tuple(r) for r in infrastructure_clusters(spark.createDataFrame(links, "domain string, ip string")).collect()}
    assert got == {(d, "a.com", 3, 2) for d in ("a.com", "b.com", "c.com")} | {("z.com", "z.com", 1, 1)}


def test_targets_that_no_longer_exist(spark):
    at = "2026-10-01 00:00:00"
    obs = obs_rows(spark, [
        ("CNAME", "www.a.com", "NOERROR", ["Gone.b.com."], 1, at, 1), ("MX", "x.a.com", "NOERROR", ["10 mx.a.com.", "20 ok.a.com."], 1, at, 2),
        ("NS", "x.a.com", "NOERROR", ["unknown.b.com"], 1, at, 3), ("A", "gone.b.com", "NXDOMAIN", [], 1, at, 4),
        ("A", "mx.a.com", "NOERROR", ["10.0.0.1"], 1, at, 5), ("A", "mx.a.com", "NXDOMAIN", None, 1, "2026-10-02 00:00:00", 6),
        ("A", "ok.a.com", "NXDOMAIN", None, 1, at, 7), ("A", "ok.a.com", "NOERROR", ["10.0.0.1"], 1, "2026-10-02 00:00:00", 8)])
    domains = spark.createDataFrame([("x.a.com",)], "domain string")
    rules = spark.createDataFrame([("com", False)], "rule string, is_private boolean")
    got = {tuple(r)[:5] for r in dangling_targets(domains, obs, rules).collect()}
    assert got == {("www.a.com", "CNAME", "gone.b.com", "b.com", True), ("x.a.com", "MX", "mx.a.com", "a.com", False)}


def test_only_domains_that_share_an_address_are_searched_for_chains(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(graph, "connected_components", lambda links, find=graph.connected_components: searched.append(links.count()) or find(links))
    links = spark.createDataFrame([("b", "1"), ("a", "1"), ("c", "2"), ("c", "3")], "domain string, ip string")
    assert {tuple(r) for r in infrastructure_clusters(links).collect()} == {("a", "a", 2, 1), ("b", "a", 2, 1), ("c", "c", 1, 2)}
    assert searched == [1]
