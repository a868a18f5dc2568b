"""Physical plans: range lookups never use nested-loop joins and stay in the JVM."""

import contextlib
import io

import pytest

from zonelens.plans import reports, resolution


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
                                 reports.hosting_by_cloud_job])
def test_range_lookups_have_no_nested_loops(spark, small_root, job):
    text = plan_text(job(spark, small_root))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text


@pytest.mark.parametrize("job", [resolution.current_answers_job, reports.resolver_penalties_job])
def test_jobs_without_names_to_encode_stay_in_the_jvm(spark, small_root, job):
    text = plan_text(job(spark, small_root))
    assert "EvalPython" not in text


def test_worklist_jobs_use_python_only_for_idna(spark, small_root):
    text = plan_text(resolution.worklist_status(spark, small_root))
    assert "idna_worklist" in text
    assert "describe_addresses" not in text and "idna_canonical" not in text


def test_scans_are_pruned(spark, small_root):
    text = plan_text(resolution.worklist_status(spark, small_root))
    assert "ReadSchema: struct<rtype:string,name:string,rcode:string,answers:array<string>,observed_at:timestamp_ntz,seq:bigint>" in text
    assert "ReadSchema: struct<domain:string>" in text


def test_status_aggregates_no_answer_text(spark, small_root):
    text = plan_text(resolution.worklist_status(spark, small_root))
    functions = [line for line in text.splitlines() if line.startswith("Functions") and "max_by" in line]
    assert functions and not any("answers" in line for line in functions)


def test_mail_posture_sends_no_names_to_every_task(spark, small_root):
    assert "SortMergeJoin [name#" in (text := reports.email_posture_by_tld_job(spark, small_root)._jdf.queryExecution().sparkPlan().toString())
    assert "BroadcastHashJoin [name#" not in text
