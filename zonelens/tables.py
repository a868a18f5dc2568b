"""Reading the input tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "observations", "domains", "domain_state", "host_captures", "feed_events", "probes",
    "suffixes", "addr_ranges", "range_labels", "asn_scores", "prefix_scores", "watch",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def loader(spark: SparkSession, root: str):
    """A function from table name to DataFrame for the folder ``root``."""

    def table(name: str) -> DataFrame:
        return load(spark, root, name)

    return table
