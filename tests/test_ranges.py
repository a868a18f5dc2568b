import random

from pyspark.sql import functions as F
from zonelens.operators.risk import ip_cloud, ip_network_risk


def test_riskiest_range_wins_over_narrower(spark):
    # /16 scored 0.9 against a /24 scored 0.1: the riskier wider range wins.
    ranges = spark.createDataFrame([
        (167772160, 167837695, 64512, "I", "DE", "high", "10.0.0.0/16"),
        (167772160, 167772415, 64513, "J", "DE", "low", "10.0.0.0/24"),
    ], "start_int bigint, end_int bigint, asn bigint, isp string, isp_country string, asn_risk_level string, prefix string")
    prefix = spark.createDataFrame([("10.0.0.0/16", 64512, 0.9, ""), ("10.0.0.0/24", 64513, 0.1, "")],
                                   "prefix string, asn bigint, infra_score double, reason_codes string")
    asn = spark.createDataFrame([(64512, None, ""), (64513, 0.2, "")], "asn bigint, core_risk double, reason_codes string")
    ips = spark.createDataFrame([("10.0.0.5", 167772165), ("10.9.0.1", 168361985)], "ip string, ip_int bigint")
    got = {r.ip: (r.asn, r.infra_score) for r in ip_network_risk(ips, ranges, asn, prefix).collect()}
    assert got == {"10.0.0.5": (64512, 0.9), "10.9.0.1": (None, 0.0)}


def test_cloud_prefers_cdn_then_narrow(spark):
    labels = spark.createDataFrame([
        ("cloud", 0, 4294967295, 4, "Wide", "cdn", None, None),
        ("cloud", 167772160, 167772415, 4, "Narrow", "compute", None, None),
        ("cloud", 167772160, 167772415, 6, "V6", "cdn", None, None),
        ("cloud", 167772416, 167772671, 4, "NoClass", None, None, None),
        ("cloud", 167772416, 167772927, 4, "Wider", "storage", None, None),
    ], "feed string, start_int bigint, end_int bigint, family int, provider string, class string, risk_score double, risk_reason string")
    ips = spark.createDataFrame([("10.0.0.1", 167772161), ("10.0.1.1", 167772417)], "ip string, ip_int bigint")
    only_v4 = labels.filter(F.col("provider") != "Wide")
    got = {r.ip: (r.cloud_provider, r.cloud_class) for r in ip_cloud(ips, labels).collect()}
    assert got == {"10.0.0.1": ("Wide", "cdn"), "10.0.1.1": ("Wide", "cdn")}
    got = {r.ip: (r.cloud_provider, r.cloud_class) for r in ip_cloud(ips, only_v4).collect()}
    assert got == {"10.0.0.1": ("Narrow", "compute"), "10.0.1.1": ("NoClass", None)}
