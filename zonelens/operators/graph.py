"""Entity ids, the domain-to-address graph and brand catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.functions.hosts import clean_host, strip_space
from zonelens.operators.components import connected_components
from zonelens.operators.corpus import parse_asn
from zonelens.operators.joins import join_shared_key
from zonelens.operators.normalize import cleaned_worklist, normalize_addresses
from zonelens.operators.resolve import classify_status, type_rows
from zonelens.operators.suffixes import with_registered_domain
from zonelens.session import materialize


def entity_id(kind, canonical):
    """64-bit id of (kind, canonical text): equal canonical text of one kind gives equal ids."""
    return F.xxhash64(kind if not isinstance(kind, str) else F.lit(kind), canonical)


def canonical_entities(values: DataFrame) -> DataFrame:
    """(kind, value) rows with ``canonical`` text and ``id``.

    Kinds: domain (cleaned, IDNA per label), ip (canonical address text),
    prefix (network with host bits cleared), asn (AS<n>), certificate and jarm
    (fingerprints of certificates and TLS servers: no colons or spaces, lower-case). Values that do not parse keep their trimmed text.
    """
    v = values.select("kind", "value").filter(F.col("value").isNotNull()).distinct()
    trimmed = strip_space("value")
    dom = cleaned_worklist(v.filter(F.col("kind") == "domain").withColumn("canonical", F.col("value")), "canonical")
    dom_blank = v.filter(F.col("kind") == "domain").join(dom.select("kind", "value"), ["kind", "value"], "left_anti") \
        .withColumn("canonical", trimmed)
    addr = v.filter(F.col("kind").isin("ip", "prefix")).withColumn("input", trimmed)
    parsed = normalize_addresses(addr.select("input").distinct())
    addr = addr.join(parsed, "input", "left").withColumn("canonical", F.coalesce("canonical", "input")) \
        .select("kind", "value", "canonical")
    asn_num = parse_asn("value")
    asn = v.filter(F.col("kind") == "asn").withColumn(
        "canonical", F.when(asn_num.isNotNull(), F.concat(F.lit("AS"), asn_num.cast("string"))).otherwise(trimmed))
    cert = v.filter(F.col("kind").isin("certificate", "jarm")).withColumn(
        "canonical", F.lower(F.regexp_replace("value", r"[:\s]", "")))
    other = v.filter(~F.col("kind").isin("domain", "ip", "prefix", "asn", "certificate", "jarm")).withColumn("canonical", trimmed)
    out = dom.unionByName(dom_blank).unionByName(addr).unionByName(asn).unionByName(cert).unionByName(other)
    return out.withColumn("id", entity_id(F.col("kind"), F.col("canonical")))


# TTL written on edges whose answer has none.
DEFAULT_EDGE_TTL = 300


def address_links(domains: DataFrame, obs: DataFrame) -> DataFrame:
    """Each domain with the addresses of its latest positive A and AAAA rows: domain, ip, ttl, edge_type."""
    links = None
    for rtype in ("A", "AAAA"):
        rows = domains.select("domain").join(type_rows(obs, rtype, "domain", "r", fields=("raw_answers", "raw_ttl")), "domain", "inner")
        found = rows.select("domain", F.explode("r.raw_answers").alias("ip"), F.col("r.raw_ttl").alias("ttl")) \
            .withColumn("edge_type", F.lit(rtype))
        links = found if links is None else links.unionByName(found)
    return links.filter(F.col("ip") != "")


def infrastructure_clusters(links: DataFrame) -> DataFrame:
    """Domains joined by chains of shared addresses: each domain's cluster (its smallest domain) and the cluster's size.

    ``links`` are (domain, ip) pairs. The domains of an address are one cluster, so each is linked to the smallest
    of them. Only domains that share an address take part in the search for chains; the others are clusters already.
    """
    links = materialize(links.select("domain", "ip").distinct(), "address-links")
    first = materialize(links.groupBy("ip").agg(F.min("domain").alias("first")), "first-domains")
    shared = join_shared_key(links, first, "ip", "inner", stored=True).where("domain <> first").select("domain", "first")
    found = materialize(connected_components(shared), "clusters").withColumnRenamed("node", "domain")
    cluster = F.coalesce("component", "domain").alias("cluster")
    rows = materialize(links.select("domain").distinct().join(found, "domain", "left").select("domain", cluster), "cluster-domains")
    ips = first.groupBy(F.col("first").alias("domain")).agg(F.count("*").alias("ips"))
    sizes = rows.join(ips, "domain", "left").groupBy("cluster").agg(
        F.count("*").alias("domains"), F.coalesce(F.sum("ips"), F.lit(0)).alias("ips"))
    return join_shared_key(rows, sizes, "cluster", stored=True).select("domain", "cluster", "domains", "ips")


def build_graph(domains: DataFrame, obs: DataFrame, suffixes: DataFrame):
    """(domain nodes, address nodes, edges) from the latest positive A and AAAA rows of each domain."""
    d = domains.select("domain")
    edges = address_links(d, obs)
    ttl = F.when(F.coalesce(F.col("ttl"), F.lit(0)) == 0, F.lit(DEFAULT_EDGE_TTL)).otherwise(F.col("ttl"))
    edges = edges.withColumn("attrs", F.to_json(F.struct(ttl.alias("ttl"))))
    edges = edges.groupBy("domain", "ip", "edge_type").agg(F.min("attrs").alias("attrs"))
    edges = edges.withColumn("src_id", entity_id("domain", F.col("domain"))).withColumn("dst_id", entity_id("ip", F.col("ip")))
    status = classify_status(d, obs).select("domain", "status")
    nodes = with_registered_domain(d, "domain", suffixes, out="apex", tld_out="tld").join(status, "domain", "left")
    domain_nodes = nodes.select(entity_id("domain", F.col("domain")).alias("id"), "domain",
                                F.to_json(F.struct("apex", "tld", "status")).alias("attrs"))
    ips = edges.select("ip").distinct()
    ip_nodes = ips.select(entity_id("ip", F.col("ip")).alias("id"), "ip",
                          F.when(F.col("ip").contains(":"), F.lit(6)).otherwise(F.lit(4)).alias("version"))
    return domain_nodes, ip_nodes, edges.select("domain", "ip", "edge_type", "attrs", "src_id", "dst_id")


def last_two_labels(col):
    return F.substring_index(col, ".", -2)


def build_brand_catalogs(watch: DataFrame, obs: DataFrame) -> DataFrame:
    """Distinct sorted (kind, brand, value): NS hosts, MX roots and www CNAME roots of the watched brands."""
    brands = watch.filter((F.col("list") == "brand") & F.col("name").isNotNull() & ~F.col("name").startswith("#")
                          & F.col("domain").isNotNull())
    brands = brands.select(F.lower(strip_space("name")).alias("brand"), clean_host("domain").alias("domain")).distinct()
    ns = brands.join(type_rows(obs, "NS", "domain", "r"), "domain").select(
        F.lit("ns").alias("kind"), "brand", F.explode("r.answers").alias("value"))
    mx = brands.join(type_rows(obs, "MX", "domain", "r"), "domain").select(
        F.lit("mx").alias("kind"), "brand", F.explode("r.answers").alias("a"))
    mx = mx.select("kind", "brand", last_two_labels(F.regexp_extract("a", r"^(?:\d+:)?(.*)$", 1)).alias("value"))
    www = brands.withColumn("www", F.concat(F.lit("www."), "domain"))
    cn = www.join(type_rows(obs, "CNAME", "www", "r"), "www").select(
        F.lit("cname").alias("kind"), "brand", last_two_labels(F.get(F.col("r.answers"), 0)).alias("value"))
    out = ns.unionByName(mx).unionByName(cn).filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    return out.orderBy("kind", "brand", "value")


def write_graph(domain_nodes: DataFrame, ip_nodes: DataFrame, edges: DataFrame, root: str, batch_id) -> None:
    """Write the three graph tables under ``root``, each replaced as a whole for ``batch_id``."""
    from zonelens.sources.dimensions import write_dataset

    write_dataset(domain_nodes, "domain_nodes", root, batch_id)
    write_dataset(ip_nodes, "ip_nodes", root, batch_id)
    write_dataset(edges, "edges", root, batch_id)
