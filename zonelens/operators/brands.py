"""Signs of brand imitation: watched names inside new host names, and who runs the hosts that hits point to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.functions.addresses import ipv4_int, is_ipv4
from zonelens.functions.hosts import clean_host, strip_space
from zonelens.operators.corpus import DOMAIN_FEEDS, json_list
from zonelens.operators.joins import broadcast_if_small, join_shared_key
from zonelens.operators.normalize import normalize_addresses
from zonelens.operators.risk import ip_network_risk
from zonelens.session import materialize

NAME_FEEDS = ("certstream_raw", *DOMAIN_FEEDS)
# Names and watched terms meet on the first characters of the term, at most this many.
OPENING = 3


def fresh_names(feeds: DataFrame) -> DataFrame:
    """Distinct cleaned domain and certificate names of the domain feeds, with their earliest arrival."""
    every = F.concat(F.array("domain"), F.coalesce("san_domains", F.array().cast("array<string>")))
    rows = feeds.filter(F.col("dataset").isin(*NAME_FEEDS)).select(F.explode(every).alias("name"), "ingested_at")
    rows = rows.withColumn("name", clean_host("name")).filter(F.col("name") != "")
    return rows.groupBy("name").agg(F.min("ingested_at").alias("first_seen"))


def watched_terms(watch: DataFrame) -> DataFrame:
    """Distinct brands and keywords: list, term, its greatest weight and the brand's own domains."""
    rows = watch.filter(F.col("list").isin("brand", "keyword")).select(
        "list", F.lower(strip_space("name")).alias("term"), strip_space("weight_text").try_cast("bigint").alias("weight"),
        F.nullif(clean_host("domain"), F.lit("")).alias("own"))
    rows = rows.filter((F.col("term") != "") & ~F.col("term").startswith("#"))
    return rows.groupBy("list", "term").agg(F.coalesce(F.max("weight"), F.lit(0)).alias("weight"), F.collect_set("own").alias("own"))


def spot_brand_names(feeds: DataFrame, watch: DataFrame) -> DataFrame:
    """New names that contain a watched brand and are not the brand's own, with the keywords they contain."""
    name, term = F.col("name"), F.col("term")
    terms = watched_terms(watch).withColumn("opening", F.substring("term", 1, OPENING))
    openings = F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), lambda at: F.array(
        *[F.substring(name, at, F.lit(n)) for n in range(1, OPENING + 1)])))
    starts = fresh_names(feeds).withColumn("opening", F.explode(F.array_distinct(openings)))
    is_own = F.exists("own", lambda d: (name == d) | name.endswith(F.concat(F.lit("."), d)))
    found = starts.join(broadcast_if_small(terms), "opening").filter(name.contains(term) & ~((F.col("list") == "brand") & is_own))

    def of(kind):
        return F.array_sort(F.collect_set(F.when(F.col("list") == kind, term)))

    weight = F.coalesce(F.sum(F.when(F.col("list") == "keyword", F.col("weight"))), F.lit(0))
    rows = found.groupBy("name").agg(of("brand").alias("brands"), of("keyword").alias("keywords"),
                                     weight.alias("keyword_weight"), F.min("first_seen").alias("first_seen"))
    return rows.filter(F.size("brands") > 0)


CATALOGS = ("ns", "mx", "cname", "cidr")


def brand_catalog_rows(rows: DataFrame) -> DataFrame:
    """Distinct (kind, brand, value) of hand-kept catalog rows; address ranges as IPv4 networks, others of them dropped."""
    rows = rows.select(F.col("catalog").alias("kind"), clean_host("brand").alias("brand"), clean_host("value").alias("value"))
    rows = rows.filter(F.col("kind").isin(*CATALOGS) & (F.col("brand") != "") & (F.col("value") != "")).distinct()
    ranges = rows.filter(F.col("kind") == "cidr")
    networks = normalize_addresses(ranges.select("value").distinct(), "value").filter("version = 4")
    ranges = ranges.join(networks.select(F.col("input").alias("value"), "canonical"), "value")
    return rows.filter(F.col("kind") != "cidr").unionByName(ranges.select("kind", "brand", F.col("canonical").alias("value"))).distinct()


def brand_hits(feeds: DataFrame) -> DataFrame:
    """One row per brand hit and brand it names, with its hosts and addresses."""
    hits = feeds.filter(F.col("dataset") == "brand_hits").select(
        clean_host("domain").alias("domain"), F.explode(json_list("triggers")).alias("brand"), "confidence_score",
        json_list("a_records").alias("a"), json_list("ns_records").alias("ns"), json_list("mx_records").alias("mx"))
    return hits.withColumn("brand", F.lower(strip_space("brand"))).filter((F.col("domain") != "") & (F.col("brand") != ""))


def triage_brand_hits(hits: DataFrame, catalogs: DataFrame, addr_ranges: DataFrame, asn_scores: DataFrame,
                      prefix_scores: DataFrame) -> DataFrame:
    """Per domain and brand, whether its hosts and addresses are the brand's own, and the risk of its network.

    ``hits`` come from ``brand_hits`` and ``catalogs`` from ``brand_catalog_rows``, both stored.
    Hosts meet catalog names by each of their parent domains, addresses meet networks by
    prefix length and network number, so all joins are on equal values.
    """
    key = ["domain", "brand"]
    parts = [hits.select(*key, "confidence_score")]
    for kind in ("ns", "mx"):
        hosts = hits.select(*key, F.explode(kind).alias("host")).withColumn("host", clean_host("host")).distinct()
        labels = F.split("host", r"\.")
        parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
        names = broadcast_if_small(catalogs.filter(F.col("kind") == kind).select("brand", "value"))
        own = hosts.withColumn("value", F.explode(parents)).join(names, ["brand", "value"], "left_semi")
        parts.append(own.select(*key, F.lit(True).alias(f"own_{kind}")))

    ips = hits.select(*key, F.explode("a").alias("ip")).withColumn("ip", strip_space("ip")).filter(is_ipv4("ip")).distinct()
    ips = materialize(ips.withColumn("ip_int", ipv4_int("ip")), "hit-addresses")
    length = F.coalesce(F.regexp_extract("value", r"/(\d+)$", 1).try_cast("int"), F.lit(32))
    networks = catalogs.filter(F.col("kind") == "cidr").select(
        "brand", (32 - length).alias("bits"), ipv4_int(F.regexp_replace("value", "/.*", "")).alias("start"))
    networks = networks.select("brand", "bits", F.expr("shiftright(start, bits)").alias("network"))
    sized = ips.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(32)))).withColumn("network", F.expr("shiftright(ip_int, bits)"))
    own = sized.join(broadcast_if_small(networks), ["brand", "bits", "network"], "left_semi")
    parts.append(own.select(*key, F.lit(True).alias("own_ip")))

    risk = ip_network_risk(ips.select("ip", "ip_int").distinct(), addr_ranges, asn_scores, prefix_scores)
    parts.append(join_shared_key(ips, materialize(risk.select("ip", "asn", "infra_score"), "hit-risk"), "ip", stored=True)
                 .select(*key, "asn", "infra_score"))

    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    flags = [F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("own_ns", "own_mx", "own_ip")]
    return rows.groupBy(*key).agg(*flags, F.array_sort(F.collect_set("asn")).alias("asns"),
                                  F.max("infra_score").alias("infra_score"), F.max("confidence_score").alias("confidence_score"))
