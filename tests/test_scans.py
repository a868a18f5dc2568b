import datetime as dt

from tests.conftest import obs_rows
from zonelens.plans.changes import scan

STATE = ("domain string, sig string, is_active boolean, last_seen_ts long, ns array<string>, a array<string>, mx array<string>, "
         "cname array<string>, ptr array<string>, mx_regdom string, prev_ns array<string>, prev_a array<string>, prev_mx array<string>, "
         "ns_changed_ts long, a_changed_ts long, mx_changed_ts long, sig_only boolean")


def state_row(domain, a, active=True, sig_only=False, seen=1):
    return (domain, "s", active, seen, [], a, ["m"], [], [], "m", None, None, None, None, None, None, sig_only)


def test_each_scan_reads_the_state_of_the_one_before(spark, tmp_path):
    obs = obs_rows(spark, [("A", "a.com", "NOERROR", ["10.0.0.1"], 60, "2026-10-01 00:00:00", 1),
                           ("A", "a.com", "NOERROR", ["10.0.0.1"], 60, "2026-11-02 00:00:00", 2),
                           ("A", "a.com", "NOERROR", ["10.0.0.2"], 60, "2026-12-02 00:00:00", 3)])
    domains, rules = spark.createDataFrame([("a.com",), ("b.com",)], "domain string"), spark.createDataFrame([("com", False)], "rule string, is_private boolean")
    state, since, out = spark.createDataFrame([state_row("b.com", ["10.9.9.9"])], STATE), None, str(tmp_path)
    for at in ("2026-11-01 00:00:00", "2026-12-01 00:00:00", "2027-01-01 00:00:00"):
        for _ in range(2 if at == "2026-12-01 00:00:00" else 1):  # the second scan runs again
            after = scan(domains, obs, state, rules, out, at, since)
        state, since = after, at
    deltas = spark.read.parquet(f"{out}/deltas").collect()
    assert sorted((r.scan_time.month, r.domain, r.is_new, r.changed_records, r.a) for r in deltas) == [
        (1, "a.com", False, ["a"], ["10.0.0.2"]), (11, "a.com", True, [], ["10.0.0.1"])]
    rows = {r.domain: r for r in state.collect()}
    assert rows["a.com"].prev_a == ["10.0.0.1"] and rows["b.com"].a == ["10.9.9.9"] and rows["b.com"].mx_regdom == "m"
