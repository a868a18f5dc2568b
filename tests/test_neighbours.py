import datetime as dt

import numpy as np
import pytest
from zonelens.plans.corpus import entity_graph_job, risk_spread_job, threat_neighbours_job
from zonelens.operators import spread
from zonelens.operators.spread import spread_risk
from zonelens.tables import load


def test_domain_alone_on_its_address(spark):
    links = spark.createDataFrame([("a", "1"), ("a", "1"), (None, None)], "domain string, ip string").dropna()
    own = [spark.createDataFrame([(k, v)], f"{c} string, own_risk double") for c, k, v in (("domain", "a", 1.0), ("ip", "1", 0.4))]
    (row,) = spread_risk(links, *own).collect()
    assert row.risk == pytest.approx((2 * 1 + 0.4) / 3, abs=1e-6) and row.ips == 1
    assert spread_risk(links.limit(0), *own).count() == 0


def test_nodes_with_one_link_need_no_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(spread, "materialize", lambda df, name, write=spread.materialize: written.append(name) or write(df, name))
    links = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "2"), ("c", "3")], "domain string, ip string")
    domains = spark.createDataFrame([("a", 1.0)], "domain string, own_risk double")
    ips = spark.createDataFrame([("2", 0.4)], "ip string, own_risk double")
    got = {r.domain: r.risk for r in spread_risk(links, domains, ips).collect()}
    names = ["a", "b", "1", "2"]
    means = np.array([[0, 0, 1, 0], [0, 0, 0.5, 0.5], [0.5, 0.5, 0, 0], [0, 1, 0, 0]])
    want = dict(zip(names, np.linalg.solve(np.eye(4) - 0.5 * means, 0.5 * np.array([1, 0, 0, 0.4]))))
    assert got == pytest.approx({"a": want["a"], "b": want["b"], "c": 0}, abs=1e-6)
    assert written.count("domain-risk") <= 2
