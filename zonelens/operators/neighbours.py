"""Who else had a threat's address at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelens.functions.addresses import is_ipv4
from zonelens.functions.hosts import clean_host, strip_space
from zonelens.functions.times import epoch_seconds, ts
from zonelens.functions.answers import is_positive
from zonelens.operators.suffixes import with_registered_domain
from zonelens.session import materialize

# Two periods are compared in the slice of time in which they begin to overlap.
SLICE_SECONDS = 7 * 86400


def address_sightings(obs: DataFrame, feeds: DataFrame, as_of) -> DataFrame:
    """One row per name and time up to ``as_of``, with the sorted IPv4 addresses that the name then had."""
    answers = obs.where((F.upper(strip_space("rtype")) == "A") & is_positive("rcode", "answers")).select("name", F.explode("answers").alias("ip"), F.col("observed_at").alias("at"))
    threats = feeds.where("dataset = 'threats'").select(F.col("domain").alias("name"), "ip", F.col("ingested_at").alias("at"))
    rows = answers.unionByName(threats).select(clean_host("name").alias("name"), strip_space("ip").alias("ip"), "at")
    rows = rows.where((F.col("name") != "") & is_ipv4("ip") & (F.col("at") <= ts(as_of)))
    return rows.groupBy("name", "at").agg(F.array_sort(F.collect_set("ip")).alias("ips"))


def address_periods(sightings: DataFrame, as_of) -> DataFrame:
    """``name``, ``ip``, ``since`` and ``until``: each unbroken time in which a name had an address.

    A sighting holds until the name's next one. Sightings that repeat the one before are first
    left out slice by slice, so a name that is seen very often comes down to its changes
    before these meet in one task.
    """
    slice_ = F.floor(epoch_seconds("at") / SLICE_SECONDS)
    rows = sightings.withColumn("slice", slice_)
    for key in (["name", "slice"], ["name"]):
        before = F.lag("ips").over(Window.partitionBy(*key).orderBy("at"))
        rows = rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("ips"))).drop("_before")
    until = F.coalesce(F.lead("at").over(Window.partitionBy("name").orderBy("at")), ts(as_of))
    rows = rows.withColumn("until", until).select("name", F.explode("ips").alias("ip"), F.col("at").alias("since"), "until")
    # The address may stay while others beside it change.
    in_time = Window.partitionBy("name", "ip").orderBy("since")
    starts = (~F.col("since").eqNullSafe(F.lag("until").over(in_time))).cast("int")
    runs = rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(in_time))
    return runs.groupBy("name", "ip", "_run").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_run").where("since < until")


def threat_neighbours(obs: DataFrame, feeds: DataFrame, suffixes: DataFrame, as_of="2027-01-01 00:00:00") -> DataFrame:
    """Per threat and other registrable domain's name: each address and unbroken time that both had.

    Periods are cut into slices of time, which spread a busy address over many tasks. A pair
    is reported once, from the slice in which its common time begins.
    """
    threats = feeds.where("dataset = 'threats'").select(clean_host("domain").alias("name")).where("name <> ''").distinct()
    threats = materialize(threats.withColumn("is_threat", F.lit(True)), "threat-names")
    periods = address_periods(address_sightings(obs, feeds, as_of), as_of).join(threats, "name", "left")
    periods = materialize(periods.withColumn("is_threat", F.coalesce("is_threat", F.lit(False))), "address-periods")
    bad = periods.where("is_threat").select("ip").distinct()
    names = periods.join(bad, "ip", "left_semi")
    owned = with_registered_domain(names.select("name").distinct(), "name", suffixes, out="owner", tld_out=None)
    first, last = (F.floor(epoch_seconds(c) / SLICE_SECONDS) for c in ("since", "until"))
    sliced = materialize(names.join(owned, "name").withColumn("slice", F.explode(F.sequence(first, last))), "sliced-periods")

    threat = sliced.where("is_threat").select("ip", "slice", *[F.col(c).alias(f"t_{c}") for c in ("name", "owner", "since", "until")])
    pairs = threat.join(sliced, ["ip", "slice"]).where(F.col("t_owner") != F.col("owner"))
    start, end = F.greatest("t_since", "since"), F.least("t_until", "until")
    pairs = pairs.where((start < end) & (F.floor(epoch_seconds(start) / SLICE_SECONDS) == F.col("slice")))
    return pairs.select(F.col("t_name").alias("threat"), F.col("name").alias("neighbour"), "ip", start.alias("shared_from"), end.alias("shared_to"), "is_threat")
