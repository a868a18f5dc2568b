"""A map of the IPv4 address space: disjoint intervals, each with the network, cloud provider and risk that apply there.

Overlapping ranges change which of them applies only where one starts or ends. The map
therefore looks up the first address of each stretch between two such places, in the same way
as any other address, and joins neighbours that turn out alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelens.operators.joins import join_shared_key
from zonelens.operators.ranges import join_ranges
from zonelens.operators.risk import lookup_columns, lookup_feeds, pick_ranges
from zonelens.session import materialize

LAST_ADDRESS = 2**32 - 1
# Stretches are ordered within blocks of this many addresses, of which there are 256.
BLOCK = 2**24


def _joined(rows: DataFrame, values: list[str], within: list[str]) -> DataFrame:
    """Merges touching intervals with equal ``values``, in order of their start, within each group of the columns ``within``."""
    in_order = Window.partitionBy(*within).orderBy("start_int")
    value = F.struct("end_int", *values)
    before = F.struct((F.col("start_int") - 1).alias("end_int"), *values)
    runs = rows.withColumn("_new", (~before.eqNullSafe(F.lag(value).over(in_order))).cast("int"))
    runs = runs.withColumn("_run", F.sum("_new").over(in_order))
    return runs.groupBy(*within, "_run", *values).agg(F.min("start_int").alias("start_int"), F.max("end_int").alias("end_int")).drop("_run")


def merged_map(parts: DataFrame, values: list[str]) -> DataFrame:
    """The fewest intervals that tell the same ``values`` as ``parts`` (disjoint, none across a block border)."""
    block = F.expr(f"start_int div {BLOCK}").cast("int")
    rows = materialize(_joined(parts.select("start_int", "end_int", *values).withColumn("_block", block), values, ["_block"]), "map-blocks")
    # Only the first and the last interval of a block can go on beyond it.
    edge = (F.col("start_int") % BLOCK == 0) | ((F.col("end_int") + 1) % BLOCK == 0)
    edges = _joined(rows.where(edge).withColumn("_all", F.lit(0)), values, ["_all"])
    return rows.where(~edge).select("start_int", "end_int", *values).unionByName(edges.select("start_int", "end_int", *values))


def address_map(addr_ranges: DataFrame, asn_scores: DataFrame, prefix_scores: DataFrame, range_labels: DataFrame) -> DataFrame:
    """Every address that some range holds, as disjoint intervals with all columns of the IP lookup; none crosses a block border."""
    feeds = lookup_feeds(addr_ranges, asn_scores, prefix_scores, range_labels)
    cuts = None
    for _, ranges, _, _ in feeds:
        ends = ranges.select(F.explode(F.array("start_int", F.col("end_int") + 1)).alias("ip_int"))
        cuts = ends if cuts is None else cuts.unionByName(ends)
    borders = addr_ranges.sparkSession.range(0, LAST_ADDRESS + 1, BLOCK).select(F.col("id").alias("ip_int"))
    cuts = materialize(cuts.unionByName(borders).where(F.col("ip_int").between(0, LAST_ADDRESS)).distinct(), "map-cuts")
    found = pick_ranges(cuts, feeds, keys=("ip_int",))
    found = found.withColumn("_found", F.greatest(*[F.col(name).isNotNull() for name, *_ in feeds]))
    block = F.expr(f"ip_int div {BLOCK}")
    after = F.lead("ip_int").over(Window.partitionBy(block).orderBy("ip_int"))
    rows = found.withColumn("end_int", F.coalesce(after, (block + 1) * BLOCK) - 1).where("_found")
    return rows.select(F.col("ip_int").alias("start_int"), "end_int", *lookup_columns())


def stored_map(spark: SparkSession, folder: str, *tables: DataFrame) -> DataFrame:
    """The ``address_map`` of these four tables, written under ``folder`` once for each version of their rows.

    A version is named by a hash of all rows, whatever their order and however often they are repeated.
    """
    version = 0
    for number, table in enumerate(tables):
        rows = table.select(F.xxhash64(F.lit(number), *sorted(table.columns)).alias("row")).distinct()
        version ^= rows.agg(F.coalesce(F.bit_xor("row"), F.lit(0))).first()[0]
    path = f"{folder.rstrip('/')}/version={version & (2**64 - 1):016x}"
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        address_map(*tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lookup_in_map(addresses: DataFrame, known: DataFrame) -> DataFrame:
    """The IP lookup of distinct addresses (``ip``, ``ip_int``) from a stored map, without ranking any range."""
    columns = [c for c in known.columns if c not in ("start_int", "end_int")]
    numbered = materialize(known.withColumn("_interval", F.col("start_int")), "map")
    hits = join_ranges(addresses, numbered.select("start_int", "end_int", "_interval"), how="inner").select("ip", "_interval")
    found = join_shared_key(hits, numbered.select("_interval", *columns), "_interval", "inner").drop("_interval")
    rows = addresses.select("ip").join(found, "ip", "left").select("ip", *columns)
    return rows.withColumn("infra_score", F.coalesce("infra_score", F.lit(0.0)))
