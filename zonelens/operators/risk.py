"""Network attribution and risk: addresses to ranges, ASNs, cloud providers and scores.

All range lookups go through the block-wise range join; the choice of one range
per address is the smallest rank of the containing ranges under the feed's
ordering, so each address gets one whole row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.functions.addresses import ipv4_int, is_ipv4
from zonelens.functions.hosts import strip_space
from zonelens.operators.joins import broadcast_if_small
from zonelens.operators.ranges import join_ranges
from zonelens.operators.ranking import global_rank


def a_record_addresses(obs: DataFrame) -> DataFrame:
    """Distinct trimmed answers of A rows that are valid dotted IPv4: ``ip``, ``ip_int``."""
    rows = obs.filter(F.upper(strip_space("rtype")) == "A")
    ips = rows.select(F.explode("answers").alias("ip")).select(strip_space("ip").alias("ip"))
    return ips.filter(is_ipv4("ip")).distinct().withColumn("ip_int", ipv4_int("ip"))


def network_ranges(addr_ranges: DataFrame, asn_scores: DataFrame, prefix_scores: DataFrame) -> DataFrame:
    """Address ranges with their ASN scores (``core_risk``) and prefix scores (``prefix_infra``)."""
    ps = prefix_scores.select("prefix", F.col("infra_score").alias("prefix_infra"), F.col("reason_codes").alias("prefix_reasons"))
    asn = asn_scores.select("asn", "core_risk", F.col("reason_codes").alias("asn_reasons"))
    r = addr_ranges.select("start_int", "end_int", "asn", "isp", "isp_country", "asn_risk_level", "prefix")
    return r.join(broadcast_if_small(ps), "prefix", "left").join(broadcast_if_small(asn), "asn", "left")


def riskiest_order():
    """Highest prefix score, then highest ASN score (nulls as 0), narrower, smaller ASN, smaller prefix."""
    width = F.col("end_int") - F.col("start_int")
    return F.struct(
        -F.coalesce(F.col("prefix_infra"), F.lit(0.0)), -F.coalesce(F.col("core_risk"), F.lit(0.0)),
        width, F.col("asn"), F.col("prefix"),
    )


def cloud_order():
    """Class cdn first, then the narrowest range, null class last, then provider (nulls last), then class."""
    cls = F.col("class")
    return F.struct(
        F.coalesce(cls != "cdn", F.lit(True)), F.col("end_int") - F.col("start_int"), cls.isNull(),
        F.col("provider").isNull(), F.col("provider"), cls,
    )


def risk_order():
    """Highest risk score (nulls last), then narrower, then reason (nulls last)."""
    s, r = F.col("risk_score"), F.col("risk_reason")
    return F.struct(s.isNull(), -s, F.col("end_int") - F.col("start_int"), r.isNull(), r)


def longest_prefix_order():
    """Largest prefix length, ties by smaller ASN."""
    plen = F.regexp_extract("prefix", r"/(\d+)$", 1).try_cast("int")
    return F.struct(-F.coalesce(plen, F.lit(-1)), F.col("asn"))


def pick_ranges(addresses: DataFrame, feeds, keys=("ip", "ip_int")) -> DataFrame:
    """For each address, the best containing range of each feed, in one range join and one aggregation.

    ``feeds`` is a list of ``(name, ranges, order, value)``: ranges with
    ``start_int``/``end_int``, an ordering (smallest wins) and the value struct
    to keep. The preference among ranges does not depend on the address, so
    each feed's ranges are ranked once by ``order`` (a distributed sort of the
    dimension); the join then carries only the best rank per address block and the
    choice per address is a hash ``min`` over the ranks. The winning rows are
    fetched back by rank. The result has ``keys`` plus one struct column per
    feed (null when no range of that feed contains the address).
    """
    ranked, parts = {}, []
    for name, df, order, value in feeds:
        rows = df.select("start_int", "end_int", F.struct(order, F.col("start_int")).alias("_o"), value.alias("_v"))
        ranked[name] = global_rank(rows, [F.col("_o")], out="_rank").select("start_int", "end_int", "_rank", "_v")
        parts.append(ranked[name].select("start_int", "end_int", F.col("_rank").cast("bigint").alias(f"_r_{name}")))
    ranges = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    joined = join_ranges(addresses, ranges, least=[f"_r_{name}" for name, *_ in feeds])
    best = joined.groupBy(*keys).agg(*[F.min(f"_r_{name}").alias(f"_r_{name}") for name, *_ in feeds])
    for name, *_ in feeds:
        winners = ranked[name].select(F.col("_rank").cast("bigint").alias(f"_r_{name}"), F.col("_v").alias(name))
        best = best.join(broadcast_if_small(winners), f"_r_{name}", "left")
    return best.select(*keys, *[name for name, *_ in feeds])


def _network_feed(addr_ranges, asn_scores, prefix_scores):
    nets = network_ranges(addr_ranges, asn_scores, prefix_scores)
    value = F.struct("asn", "isp", "isp_country", "asn_risk_level", "prefix", "core_risk", "prefix_infra",
                     "asn_reasons", "prefix_reasons")
    return ("net", nets, riskiest_order(), value)


def _cloud_feed(range_labels):
    cloud = range_labels.filter((F.col("feed") == "cloud") & (F.col("family") == 4))
    return ("cloud", cloud, cloud_order(), F.struct(F.col("provider"), F.col("class")))


def _risk_feed(range_labels):
    risk = range_labels.filter(F.col("feed") == "risk")
    return ("risk", risk, risk_order(), F.struct("risk_score", "risk_reason"))


def infra_score(net="net"):
    return F.greatest(F.coalesce(F.col(f"{net}.prefix_infra"), F.lit(0.0)), F.coalesce(F.col(f"{net}.core_risk"), F.lit(0.0)))


def ip_network_risk(addresses: DataFrame, addr_ranges: DataFrame, asn_scores: DataFrame, prefix_scores: DataFrame) -> DataFrame:
    """Each address with its riskiest containing range: asn, prefix, core_risk, prefix_infra, infra_score."""
    best = pick_ranges(addresses, [_network_feed(addr_ranges, asn_scores, prefix_scores)])
    return best.select(
        "ip", F.col("net.asn").alias("asn"), F.col("net.prefix").alias("prefix"),
        F.col("net.core_risk").alias("core_risk"), F.col("net.prefix_infra").alias("prefix_infra"),
        infra_score().alias("infra_score"),
    )


def ip_cloud(addresses: DataFrame, range_labels: DataFrame) -> DataFrame:
    """Each address with the provider and class of its best containing IPv4 cloud range."""
    best = pick_ranges(addresses, [_cloud_feed(range_labels)])
    return best.select("ip", F.col("cloud.provider").alias("cloud_provider"), F.col("cloud.class").alias("cloud_class"))


def ip_reputation(addresses: DataFrame, range_labels: DataFrame) -> DataFrame:
    """Each address with the score and reason of its riskiest containing risk range."""
    best = pick_ranges(addresses, [_risk_feed(range_labels)])
    return best.select("ip", F.col("risk.risk_score").alias("ip_risk_score"), F.col("risk.risk_reason").alias("ip_risk_reason"))


def lookup_feeds(addr_ranges: DataFrame, asn_scores: DataFrame, prefix_scores: DataFrame, range_labels: DataFrame) -> list:
    """The three range feeds of the IP lookup, as ``pick_ranges`` takes them."""
    return [_network_feed(addr_ranges, asn_scores, prefix_scores), _cloud_feed(range_labels), _risk_feed(range_labels)]


def lookup_columns() -> list:
    """The columns of the IP lookup from what ``pick_ranges`` found."""
    return [
        *[F.col(f"net.{c}").alias(c) for c in ("asn", "isp", "isp_country", "asn_risk_level", "prefix",
                                               "core_risk", "prefix_infra")],
        infra_score().alias("infra_score"),
        F.col("net.asn_reasons").alias("asn_reasons"), F.col("net.prefix_reasons").alias("prefix_reasons"),
        F.col("cloud.provider").alias("cloud_provider"), F.col("cloud.class").alias("cloud_class"),
        F.col("risk.risk_score").alias("ip_risk_score"), F.col("risk.risk_reason").alias("ip_risk_reason"),
    ]


def ip_lookup(addresses: DataFrame, addr_ranges: DataFrame, asn_scores: DataFrame, prefix_scores: DataFrame,
              range_labels: DataFrame) -> DataFrame:
    """The fifteen-column IP lookup: network, scores, cloud label and IP risk, in one range join."""
    best = pick_ranges(addresses, lookup_feeds(addr_ranges, asn_scores, prefix_scores, range_labels))
    return best.select("ip", *lookup_columns())


def longest_prefix_asn(addresses: DataFrame, addr_ranges: DataFrame, ip_int: str = "ip_int", out: str = "asn") -> DataFrame:
    """Distinct address integers with the ASN of the longest containing prefix (ties: smaller ASN)."""
    ips = addresses.select(F.col(ip_int).alias("ip_int")).filter(F.col("ip_int").isNotNull()).distinct()
    ranges = addr_ranges.select("start_int", "end_int", "asn", "prefix")
    best = pick_ranges(ips, [("lp", ranges, longest_prefix_order(), F.col("asn"))], keys=("ip_int",))
    return best.select(F.col("ip_int").alias(ip_int), F.col("lp").alias(out))


def routing_signals(asns: DataFrame, asn_scores: DataFrame) -> DataFrame:
    """Multi-origin prefix ratio and counts, and prefix churn, per ASN with stable defaults."""
    s = asn_scores.select(
        "asn", F.col("asn_moas_ratio").alias("_ratio"), "moas_prefix_count", "asn_total_prefix_count",
        F.col("prefixes_churn_total").alias("_churn"),
    )
    joined = asns.join(broadcast_if_small(s), "asn", "left")
    return joined.withColumn("asn_moas_ratio", F.coalesce("_ratio", F.lit(0.0))) \
        .withColumn("asn_churn_total", F.coalesce("_churn", F.lit(0)).cast("bigint")).drop("_ratio", "_churn")


def reputation_signals(df: DataFrame, asn_reputation: DataFrame | None = None, tld_risk: DataFrame | None = None,
                       dnsbl: DataFrame | None = None) -> DataFrame:
    """ASN risk level and DROP listing, TLD risk points and blocklist counts; stable when a table is missing."""
    out = df
    if asn_reputation is not None:
        rep = asn_reputation.select("asn", F.col("asn_risk_level").alias("_lvl"), F.col("in_drop").alias("_drop"))
        out = out.join(broadcast_if_small(rep), "asn", "left")
    else:
        out = out.withColumn("_lvl", F.lit(None).cast("string")).withColumn("_drop", F.lit(None).cast("boolean"))
    out = out.withColumn("asn_risk_level", F.coalesce("_lvl", F.lit(""))).withColumn("in_drop", F.coalesce("_drop", F.lit(False)))
    if tld_risk is not None and "tld" in df.columns:
        t = tld_risk.select("tld", F.col("tld_risk_points").alias("_pts"))
        out = out.join(broadcast_if_small(t), "tld", "left")
    else:
        out = out.withColumn("_pts", F.lit(None).cast("double"))
    out = out.withColumn("tld_risk_points", F.coalesce("_pts", F.lit(0.0)))
    if dnsbl is not None:
        b = dnsbl.select("mx_ip_int", F.col("flagged_domains_30d").alias("_flag"))
        out = out.join(b, "mx_ip_int", "left")
    else:
        out = out.withColumn("_flag", F.lit(None).cast("bigint"))
    out = out.withColumn("flagged_domains_30d", F.coalesce("_flag", F.lit(0)).cast("bigint"))
    return out.drop("_lvl", "_drop", "_pts", "_flag")
