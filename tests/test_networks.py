from tests.conftest import obs_rows
from zonelens.operators import resolve

T = "2026-12-01 00:00:00"


def test_failed_answers_are_left_out_before_positive_ones_are_aggregated(spark, tmp_path):
    obs_rows(spark, [("A", "a.com", "NOERROR", ["10.0.0.1"], 60, T, 1), ("A", "a.com", "TIMEOUT", None, None, T, 2),
                     ("A", "b.com", "NXDOMAIN", [], 60, T, 3)]).write.parquet(f"{tmp_path}/observations.parquet")
    found = resolve.type_rows(spark.read.parquet(f"{tmp_path}/observations.parquet"), "A", "host", "a", fields=("raw_answers",))
    assert [(r.host, r.a.answers) for r in found.collect()] == [("a.com", ["10.0.0.1"])]
    assert "EqualTo(rcode,NOERROR)" in found._jdf.queryExecution().executedPlan().toString()
