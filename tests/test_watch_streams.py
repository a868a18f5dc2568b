from datetime import timedelta

from tests.plain_tables import clean
from zonelens.streaming.alert_evidence import alert_evidence_stream_job
from zonelens.streaming.record_changes import known_lists, record_change_stream_job, renewed_lists, watch_batch, watched_answers
from zonelens.tables import load


def names(row):
    found = [a.strip() for a in row.answers]
    return {clean(a.split()[-1]) if row.rtype.strip().upper() == "MX" else clean(a) for a in found} - {""}


def changes_one_by_one(observations, state):
    known = {(s.domain, t): None if s.sig_only else set(s[t.lower()] or []) for s in state for t in ("NS", "A", "MX")}
    taken, done, out = {}, set(), {}
    for r in sorted(observations, key=lambda r: r.seq):
        key = clean(r.name), r.rtype.strip().upper()
        if key not in known or r.rcode != "NOERROR" or not r.answers or r.seq in done or r.observed_at < taken.get(key, r.observed_at):
            continue
        done.add(r.seq)
        if known[key] is not None and known[key] != names(r):
            out[r.seq] = (*key, sorted(known[key]), sorted(names(r)), r.observed_at)
        known[key], taken[key] = names(r), r.observed_at
    return out


def test_record_changes_stay_in_the_jvm_and_a_repeated_batch_adds_none(spark, odd_root, tmp_path):
    obs, state = load(spark, odd_root, "observations"), load(spark, odd_root, "domain_state")
    plan = renewed_lists(watched_answers(obs), known_lists(state))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    out, write = str(tmp_path / "out"), watch_batch(state, str(tmp_path / "out"), str(tmp_path / "lists"))
    write(obs.where("seq % 2 = 0"), 0)
    once = sorted(r.seq for r in spark.read.parquet(out).collect())
    write(obs.where("seq % 2 = 0"), 0)
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == once and once


def evidence_one_by_one(feeds, observations):
    hits = {(r.dataset, clean(r.domain), r.ingested_at) for r in feeds if r.dataset in ("brand_hits", "platform_hits") and clean(r.domain)}
    answers = [(clean(r.name), r.rtype.strip().upper(), names(r), r.observed_at) for r in observations if r.rcode == "NOERROR" and r.answers]
    out = {}
    for hit in hits:
        met = [(t, n, at) for name, t, n, at in answers if name == hit[1] and t in ("A", "NS", "MX") and hit[2] <= at <= hit[2] + timedelta(days=7)]
        lists = [sorted(set().union(*(n for t, n, _ in met if t == rtype))) for rtype in ("A", "NS", "MX")]
        out[hit] = (*lists, min((at for *_, at in met), default=None))
    return out
