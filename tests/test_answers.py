from tests.conftest import obs_rows
from zonelens.operators.answers import _aggregate_latest, answer_changes, current_answers, latest_answers, pending_lookups, share_answer_store


def rows(spark):
    return obs_rows(spark, [
        ("A", "x.com", "NOERROR", ["10.0.0.1"], 300, "2026-12-14 23:59:00", 1),
        ("a", "X.com.", "NOERROR", ["10.0.0.2"], 300, "2026-12-14 23:59:00", 2),
        ("A", "x.com", "NOERROR", ["10.0.0.2"], 300, "2026-12-14 23:59:00", 2),
        ("A", "x.com", "SERVFAIL", [], None, "2026-12-16 00:00:00", 3),
        ("NS", "x.com", "NXDOMAIN", [], 0, "2026-12-14 23:59:30", 4),
        ("MX", "y.com", "NOERROR", None, 3600, "2026-12-01 00:00:00", 5),
        ("TXT", "y.com", "NOERROR", ['"v=spf1 " "-all"'], 3600, "2026-12-14 23:30:00", 6),
    ])


def test_latest_uses_time_then_seq_and_skips_replays(spark):
    idx = latest_answers(rows(spark), as_of="2026-12-15 00:00:00").filter("rtype = 'A'").first()
    assert (idx["name"], idx["last"]["seq"], idx["pos"]["answers"]) == ("x.com", 2, ["10.0.0.2"])


def test_current_answers_expiry_and_positive(spark):
    got = {(r.rtype, r.name): r for r in current_answers(rows(spark)).collect()}
    assert set(got) == {("A", "x.com"), ("NS", "x.com"), ("TXT", "y.com")}
    assert got[("TXT", "y.com")].answers == ["v=spf1 -all"]
    assert got[("NS", "x.com")].ttl == 60
    pos = {(r.rtype, r.name) for r in current_answers(rows(spark), only_positive=True).collect()}
    assert pos == {("A", "x.com"), ("TXT", "y.com")}
    assert current_answers(rows(spark), include_expired=True).count() == 4


def test_pending_lookups_bypass_negative(spark):
    wanted = spark.createDataFrame([("A", "x.com"), ("NS", "x.com"), ("MX", "y.com"), ("SOA", "z.com")], "rtype string, name string")
    got = {(r.rtype, r.name) for r in pending_lookups(wanted, rows(spark), bypass_negative=("NS",)).collect()}
    assert got == {("NS", "x.com"), ("MX", "y.com"), ("SOA", "z.com")}


def test_answer_changes(spark):
    obs = obs_rows(spark, [
        ("A", "a.com", "NOERROR", ["2", "1"], 60, "2026-11-01 00:00:00", 1),
        ("A", "a.com", "NOERROR", ["1", "2"], 999, "2026-12-01 00:00:00", 2),
        ("A", "b.com", "NOERROR", ["1"], 60, "2026-11-01 00:00:00", 3),
        ("A", "b.com", "NOERROR", ["1", "1"], 60, "2026-12-01 00:00:00", 4),
        ("A", "c.com", "NOERROR", ["1"], 60, "2026-12-01 00:00:00", 5),
        ("NS", "d.com", "NOERROR", ["N.x"], 60, "2026-11-01 00:00:00", 6),
        ("NS", "d.com", "NOERROR", ["n.x"], 60, "2026-12-01 00:00:00", 7),
    ])
    got = {r.name: r.changed for r in answer_changes(obs).collect()}
    assert got == {"a.com": False, "b.com": True, "c.com": True, "d.com": True}


def test_stored_answers_equal_those_looked_up(spark):
    obs = rows(spark).unionByName(obs_rows(spark, [
        ("A", "z.com", "NOERROR", ["10.0.0.3"], 86400 * 30, "2026-12-01 00:00:00", 7),
        ("A", "z.com", "NOERROR", ["10.0.0.4"], 60, "2026-12-10 00:00:00", 8),
        ("A", "z.com", "TIMEOUT", None, None, "2026-12-11 00:00:00", 9),
    ]))
    for at, columns in (("2026-12-15 00:00:00", ("last", "pos", "fresh")), (None, ("last", "pos"))):
        stored, looked_up = ({(r.rtype, r.name): tuple(r[c] for c in columns) for r in _aggregate_latest(obs, as_of=at, all_picks=every).collect()}
                             for every in (True, False))
        assert stored == looked_up
        assert [p and p["seq"] for p in stored[("A", "z.com")]] == [9, 8, 7][:len(columns)]


def test_a_join_by_name_shuffles_answers_once(spark):
    names = spark.createDataFrame([("x.com",)], "name string").hint("merge")
    plan = names.join(latest_answers(rows(spark), types=["A"]), "name")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2


def test_answers_are_normalized_after_the_latest_are_picked(spark):
    plan = latest_answers(rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert "transform(" in plan and "transform(" not in plan[plan.index("SortAggregate("):]


def test_a_store_of_some_types_serves_only_these(spark):
    obs = obs_rows(spark, [("A", "a.com", "NOERROR", ["10.0.0.1"], 60, "2026-12-01 00:00:00", 1),
                           ("TXT", "a.com", "NOERROR", ["x"], 60, "2026-12-01 00:00:00", 2)])
    assert [r.rtype for r in share_answer_store(obs, types=("A", "NS")).collect()] == ["A"]
    for types in (["A"], ["TXT"], ["A", "TXT"], None):
        assert {r.rtype for r in latest_answers(obs, types).collect()} == set(types or ["A", "TXT"])
