"""Risk that spreads over the graph of domains and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.operators.joins import join_shared_key
from zonelens.session import materialize

TOLERANCE = 1e-7


def spread_risk(links: DataFrame, domain_risk: DataFrame, ip_risk: DataFrame, share: float = 0.5, tolerance: float = TOLERANCE) -> DataFrame:
    """Each linked domain's ``own_risk``, its final ``risk`` and its number of ``ips``.

    A node's risk is its own one, weighted ``1 - share``, and the mean risk of the nodes linked to it,
    weighted ``share`` (below 1). ``links`` are (domain, ip) pairs; ``domain_risk`` and ``ip_risk`` give
    ``own_risk`` per domain and per ip, 0 where they have no row.

    So a node's risk is ``base + weight * (sum of its neighbours' risks)``. A node with a single link is worked into
    its neighbour's ``base`` and ``weight``, exactly: first domains with one address, then addresses left with one domain.
    Over the other links, a round passes risk from the domains to the addresses and back, which
    shrinks every error by ``share`` squared. Rounds end when what can still change is below ``tolerance``.
    Sums are partly aggregated before the shuffle, so no task gathers a hub's neighbours.
    """
    if not 0 <= share < 1:
        raise ValueError("share must be at least 0 and below 1")
    links = materialize(links.select("domain", "ip").distinct(), "graph-links")
    own_risk = F.coalesce("own_risk", F.lit(0.0))
    domains, ips = (materialize(links.groupBy(key).agg(F.count("*").alias("n")).join(risk.select(key, "own_risk"), key, "left").select(
        key, "n", own_risk.alias("own_risk"), ((1 - share) * own_risk).alias("base"), (share / F.col("n")).alias("weight")), f"own-risk-{key}")
        for key, risk in (("domain", domain_risk), ("ip", ip_risk)))

    single = domains.where("n = 1")
    ips = materialize(_with_leaves(ips, links.join(single, "domain"), "ip"), "ips")
    links_left = materialize(links.join(single, "domain", "left_anti"), "links-left")
    lonely = links_left.groupBy("ip").count().where("count = 1").select("ip")
    inner = materialize(_with_leaves(domains.where("n > 1"), links_left.join(lonely, "ip").join(ips, "ip"), "domain"), "inner-domains")
    core = materialize(links_left.join(lonely, "ip", "left_anti"), "core-links")

    risk, left = inner.withColumn("risk", F.col("own_risk")), 1.0
    core_ips = materialize(ips.join(core, "ip", "left_semi"), "core-ips")
    while left > tolerance:
        told = materialize(_passed(core, risk, "domain", core_ips, "ip").select("ip", "risk"), "ip-risk")
        new = materialize(_passed(core, told, "ip", inner, "domain").select("domain", "risk"), "domain-risk")
        moved = new.join(risk.select("domain", F.col("risk").alias("before")), "domain")
        change = moved.agg(F.max(F.abs(F.col("risk") - F.col("before")))).first()[0] or 0.0
        left, risk = change * share**2 / (1 - share**2), new
    everywhere = materialize(_passed(links_left, risk, "domain", ips, "ip").select("ip", "risk"), "ip-risk")
    return _passed(links, everywhere, "ip", domains, "domain").select("domain", "own_risk", "risk", F.col("n").alias("ips"))


def _with_leaves(nodes: DataFrame, leaves: DataFrame, key: str) -> DataFrame:
    """``nodes`` with their ``leaves`` (neighbours without another link) worked into ``base`` and ``weight``."""
    sums = leaves.groupBy(key).agg(F.sum("base").alias("_base"), F.sum("weight").alias("_weight"))
    kept = 1 - F.col("weight") * F.coalesce("_weight", F.lit(0.0))
    base = F.col("base") + F.col("weight") * F.coalesce("_base", F.lit(0.0))
    return nodes.join(sums, key, "left").withColumns({"base": base / kept, "weight": F.col("weight") / kept}).drop("_base", "_weight")


def _passed(links: DataFrame, risk: DataFrame, sender: str, nodes: DataFrame, receiver: str) -> DataFrame:
    """``nodes`` with the ``risk`` that follows from that of the nodes linked to them."""
    told = join_shared_key(links, risk.select(sender, "risk"), sender, "inner", stored=True)
    sums = told.groupBy(receiver).agg(F.sum("risk").alias("_sum"))
    passed = F.col("base") + F.col("weight") * F.coalesce("_sum", F.lit(0.0))
    return nodes.join(sums, receiver, "left").withColumn("risk", passed).drop("_sum")
