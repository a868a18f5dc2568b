"""Jobs over watchlists, event feeds, corpus exports, entity ids and the entity graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelens.functions.hosts import strip_space
from zonelens.operators import brands as B
from zonelens.operators import corpus as CO
from zonelens.operators import graph as G
from zonelens.operators.answers import share_answer_store
from zonelens.functions.addresses import ipv4_int, is_ipv4
from zonelens.operators.history import entity_sightings, evidence_ledger
from zonelens.operators.lookalikes import brand_lookalikes, seen_names
from zonelens.operators.neighbours import threat_neighbours
from zonelens.operators.normalize import worklist_domains
from zonelens.operators.reconcile import reconcile
from zonelens.operators.risk import ip_network_risk
from zonelens.operators.spread import spread_risk
from zonelens.session import materialize, work_dir
from zonelens.sources.dimensions import read_dimension, replace_catalogs, union_drifted, written
from zonelens.tables import loader, table_path

SINCE_TS = 1795000000

log = logging.getLogger(__name__)


def watchlists_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct brand, keyword and platform watchlists."""
    return CO.watchlists(loader(spark, root)("watch"))


def corpus_since_job(spark: SparkSession, root: str, since_ts: float = SINCE_TS) -> DataFrame:
    """Domains captured by the domain feeds after ``since_ts``, exported in files of 100,000 rows."""
    path = f"{work_dir(spark, 'corpus_since')}/export"
    CO.export_corpus(CO.corpus_since(loader(spark, root)("feed_events"), since_ts), path)
    return spark.read.parquet(path)


def corpus_full_job(spark: SparkSession, root: str) -> DataFrame:
    """The full corpus from the baseline worklist and both domain feeds, duplicates kept."""
    t = loader(spark, root)
    return CO.corpus_full(t("domains"), t("feed_events"))


def resolved_threats_job(spark: SparkSession, root: str, as_of=None, retain: str = "6 hours") -> DataFrame:
    """Resolved threat rows within the retention period, which ends with the latest of them unless ``as_of`` is given."""
    return CO.resolved_threats(loader(spark, root)("feed_events"), as_of, retain)


def split_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Brand and platform hits split into root and subdomain routes."""
    return CO.split_hits(loader(spark, root)("feed_events"))


UNION_COLUMNS = ("dataset", "domain", "root", "capture_timestamp", "ingested_at")


def feed_batches(feeds: DataFrame) -> list:
    """One DataFrame per dataset value, keeping only the columns non-null in at least one of its rows.

    The dataset names and per-column non-null counts form one small aggregate
    (one row per feed name) that is read to the driver to shape the batches.
    """
    counts = feeds.groupBy("dataset").agg(*[F.count(F.col(c)).alias(c) for c in feeds.columns if c != "dataset"])
    batches = []
    for row in counts.collect():
        keep = ["dataset"] + [c for c in feeds.columns if c != "dataset" and row[c] > 0]
        batches.append(feeds.filter(F.col("dataset") == row["dataset"]).select(*keep))
    return batches


def union_feed_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed batches with drifted schemas unioned by name back into one table."""
    feeds = loader(spark, root)("feed_events")
    merged = union_drifted(*feed_batches(feeds))
    types = dict(feeds.dtypes)
    return merged.select(*[F.col(c).cast(types[c]).alias(c) if c in merged.columns else F.lit(None).cast(types[c]).alias(c)
                           for c in UNION_COLUMNS])


DIMENSION_COLUMNS = T.StructType([
    T.StructField("asn", T.LongType()), T.StructField("core_risk", T.DoubleType()), T.StructField("reason_codes", T.StringType()),
])


def read_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """The ASN score dimension from the first existing location, projected."""
    locations = [f"{root.rstrip('/')}/missing/asn_scores.parquet", table_path(root, "asn_scores")]
    return read_dimension(spark, locations, DIMENSION_COLUMNS)


def entity_values(t) -> DataFrame:
    obs = t("observations").filter(F.upper(strip_space("rtype")) == "A")
    feeds = t("feed_events")
    parts = [
        t("domains").select(F.lit("domain").alias("kind"), F.col("domain").alias("value")),
        obs.select(F.lit("ip").alias("kind"), F.explode("answers").alias("value")),
        t("addr_ranges").select(F.lit("prefix").alias("kind"), F.col("prefix").alias("value")),
        feeds.select(F.lit("asn").alias("kind"), F.col("asn").alias("value")),
        feeds.select(F.lit("certificate").alias("kind"), F.col("fingerprint").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entity_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Stable 64-bit ids for domains, addresses, prefixes, ASNs and certificates."""
    return G.canonical_entities(entity_values(loader(spark, root))).select("kind", "value", "canonical", "id")


def entity_graph_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the domain-to-address graph as two node tables and an edge table; returns the edges."""
    t = loader(spark, root)
    obs, out = t("observations"), work_dir(spark, "entity_graph")
    share_answer_store(obs)
    G.write_graph(*G.build_graph(materialize(worklist_domains(t("domains")), "worklist"), obs, t("suffixes")), out, 0)
    return spark.read.parquet(f"{out}/edges/batch_id=0")


def infrastructure_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Worklist domains grouped by chains of shared addresses."""
    t = loader(spark, root)
    return G.infrastructure_clusters(G.address_links(materialize(worklist_domains(t("domains")), "worklist"), t("observations")))


def entity_sightings_job(spark: SparkSession, root: str) -> DataFrame:
    """When and by which sources each name was seen; the evidence is written as a ledger."""
    t = loader(spark, root)
    ledger = evidence_ledger(t("observations"), t("host_captures"), t("feed_events"))
    return entity_sightings(written(ledger, "ledger", work_dir(spark, "entity_sightings")))


def spot_brand_names_job(spark: SparkSession, root: str) -> DataFrame:
    """New names that imitate a watched brand."""
    t = loader(spark, root)
    return B.spot_brand_names(t("feed_events"), t("watch"))


def triage_brand_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Whose infrastructure each brand hit uses; the hand-kept brand catalogs are written as new versions first."""
    t = loader(spark, root)
    catalogs = materialize(B.brand_catalog_rows(t("catalog_rows")), "catalogs")
    counts = replace_catalogs(catalogs, work_dir(spark, "brand_catalogs"), "0", B.CATALOGS)
    log.info("rows per brand catalog: %s", counts)
    hits = materialize(B.brand_hits(t("feed_events")), "brand-hits")
    return B.triage_brand_hits(hits, catalogs, t("addr_ranges"), t("asn_scores"), t("prefix_scores"))


def brand_catalogs_job(spark: SparkSession, root: str, folder: str | None = None, version: str = "0") -> DataFrame:
    """Brand catalogs of NS hosts, MX roots and www CNAME roots, from the stored answers for the watched brands' domains.

    Each catalog with rows is written under ``folder`` as ``version``; one without leaves the last in place.
    """
    t = loader(spark, root)
    catalogs = materialize(G.build_brand_catalogs(t("watch"), t("brand_answers")), "catalogs")
    counts = replace_catalogs(catalogs, folder or work_dir(spark, "brand_catalogs"), version)
    log.info("rows per brand catalog: %s", counts)
    return catalogs.orderBy("kind", "brand", "value")


def threat_neighbours_job(spark: SparkSession, root: str, as_of="2027-01-01 00:00:00") -> DataFrame:
    """Names under other registrable domains that had a threat's address at the same time."""
    t = loader(spark, root)
    return threat_neighbours(t("observations"), t("feed_events"), t("suffixes"), as_of)


def brand_lookalikes_job(spark: SparkSession, root: str) -> DataFrame:
    """Names that misspell a watched brand or write it with look-alike characters."""
    t = loader(spark, root)
    return brand_lookalikes(seen_names(t("feed_events"), t("later_answers")), t("watch"))


def risk_spread_job(spark: SparkSession, root: str, share: float = 0.5) -> DataFrame:
    """The risk of each domain with an address, after the risk of reported threats and bad networks has spread over shared addresses."""
    t = loader(spark, root)
    domains = materialize(worklist_domains(t("domains")), "worklist")
    links = materialize(G.address_links(domains, t("observations")).select("domain", "ip"), "links")
    threats = worklist_domains(t("feed_events").where("dataset = 'threats'")).withColumn("own_risk", F.lit(1.0))
    ips = links.select("ip").distinct().where(is_ipv4("ip")).withColumn("ip_int", ipv4_int("ip"))
    bad = ip_network_risk(ips, t("addr_ranges"), t("asn_scores"), t("prefix_scores")).select("ip", F.col("infra_score").alias("own_risk"))
    return spread_risk(links, threats, materialize(bad, "ip-own-risk"), share)


def reconcile_corpora_job(spark: SparkSession, root: str) -> DataFrame:
    """Domains that only the collected corpus or only the stored state has; only ranges that differ are exchanged."""
    t = loader(spark, root)
    collected = worklist_domains(CO.corpus_full(t("domains"), t("feed_events")))
    missing, exchanged = reconcile(collected, worklist_domains(t("domain_state")), "collected", "stored")
    log.info("exchanged: %s", exchanged)
    return missing
