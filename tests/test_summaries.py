from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.plain_tables import clean, worklist
from zonelens.operators import reconcile as rc
from zonelens.operators.summaries import period_report, renew_summaries
from zonelens.plans.corpus import reconcile_corpora_job
from zonelens.plans.reports import period_report_job
from zonelens.tables import load


def counts(rows, first, last):
    names, answers, failures = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        name = clean(r.name)
        if name and first <= str(r.observed_at.date()) <= last:
            tld = name.split(".")[-1]
            names[tld].add(name)
            answers[tld].add(r.seq)
            if r.rcode in ("SERVFAIL", "TIMEOUT"):
                failures[tld].add(r.seq)
    return {tld: (len(answers[tld]), len(failures[tld]), len(names[tld])) for tld in names}


def check(report, want):
    got = {r.tld: r for r in report.collect()}
    assert {t: (r.answers, r.failures) for t, r in got.items()} == {t: w[:2] for t, w in want.items()}
    for tld, (_, _, names) in want.items():
        assert abs(got[tld].names_est - names) <= max(1, 0.05 * names)


def test_report_of_a_period(spark, odd_root):
    rows = load(spark, odd_root, "observations").collect()
    check(period_report_job(spark, odd_root), counts(rows, "2026-11-01", "2026-11-30"))
    check(period_report_job(spark, odd_root, "2026-10-05", "2026-10-05"), counts(rows, "2026-10-05", "2026-10-05"))


def test_only_days_with_new_answers_are_summarised_again(spark, odd_root, tmp_path):
    obs, folder = load(spark, odd_root, "observations"), str(tmp_path)
    late = (F.to_date("observed_at") == "2026-11-03") & (F.col("seq") % 2 == 0)
    first = renew_summaries(spark, obs.where(~F.coalesce(late, F.lit(False))), folder)
    assert len(first) > 50 and renew_summaries(spark, obs.where(~late), folder) == []
    assert list(map(str, renew_summaries(spark, obs, folder))) == ["2026-11-03"]
    check(period_report(spark.read.parquet(f"{folder}/summaries"), "2026-11-01", "2026-11-30"), counts(obs.collect(), "2026-11-01", "2026-11-30"))


def test_corpora_differ_as_a_full_comparison_says(spark, odd_root):
    collected = worklist(spark, odd_root) | worklist(spark, odd_root, "feed_events", "dataset in ('new_domains', 'zone_deltas')")
    stored = worklist(spark, odd_root, "domain_state")
    want = {**{d: "stored" for d in collected - stored}, **{d: "collected" for d in stored - collected}}
    assert {r.domain: r.missing_from for r in reconcile_corpora_job(spark, odd_root).collect()} == want


@pytest.mark.parametrize("gone,most", [([], 0), ([17, 4000], 40)])
def test_equal_ranges_are_not_exchanged(spark, monkeypatch, gone, most):
    monkeypatch.setattr(rc, "NAMES_IN_RANGE", 8)
    monkeypatch.setattr(rc, "LEVEL_BITS", 4)
    names = spark.range(5000).select(F.concat(F.lit("n"), "id").alias("domain"), "id")
    lone, exchanged = rc.reconcile(names, names.where(~F.col("id").isin(gone)) if gone else names, "a", "b")
    assert {(r.domain, r.missing_from) for r in lone.collect()} == {(f"n{i}", "b") for i in gone}
    assert exchanged["names"] <= most and exchanged["ranges"] < 150
    assert rc.reconcile(names.limit(0), names.limit(0), "a", "b")[0].count() == 0
