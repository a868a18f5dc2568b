"""Worklist and seed-list readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.hosts import strip_space

WORKLIST_PAD = ("ns", "ip", "country_dm")


def _pad(df: DataFrame) -> DataFrame:
    return df.select("domain", *[F.lit("").alias(c) for c in WORKLIST_PAD])


def read_domains(spark: SparkSession, path: str, fmt: str = "parquet", header: bool = True) -> DataFrame:
    """A worklist file in the four-column shape ``domain, ns, ip, country_dm``.

    Parquet: the ``domain`` column. CSV with a header: per row the first
    non-empty of ``domain``, ``url`` and the first column. CSV without a header:
    the first column. Text: non-blank lines. Other columns are padded with "".
    Values are kept as stored; cleaning is a later step.
    """
    if fmt == "parquet":
        return _pad(spark.read.parquet(path).select(F.col("domain").cast("string")))
    if fmt == "csv":
        raw = spark.read.option("header", header).option("inferSchema", False).csv(path)
        first = F.col(f"`{raw.columns[0]}`")
        if not header:
            return _pad(raw.select(first.alias("domain")))
        picks = [F.nullif(F.col(c), F.lit("")) for c in ("domain", "url") if c in raw.columns]
        return _pad(raw.select(F.coalesce(*picks, first).alias("domain")))
    if fmt == "text":
        lines = spark.read.text(path).select(F.col("value").alias("domain"))
        return _pad(lines.filter(strip_space("domain") != ""))
    raise ValueError(f"unknown worklist format: {fmt}")


def with_source_file(df: DataFrame, out: str = "batch_file") -> DataFrame:
    """Adds the name of the file each row was read from (file-based DataFrames only)."""
    return df.withColumn(out, F.col("_metadata.file_name"))


def read_seeds(spark: SparkSession, path: str, kind: str = "ip") -> DataFrame:
    """Host or address seed lists, one entry per line.

    ``kind="host"`` gives one ``host`` column of non-blank lines. ``kind="ip"``
    gives ``ip, asn``: a line is split on a tab if it has one, else on a comma;
    a missing ASN is "" and blank addresses are dropped.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    if kind == "host":
        return lines.select(strip_space("line").alias("host")).filter(F.col("host") != "")
    sep = F.when(F.col("line").contains("\t"), F.lit("\t")).otherwise(F.lit(","))
    parts = F.split(F.col("line"), sep, 2)
    out = lines.select(strip_space(F.get(parts, 0)).alias("ip"), F.coalesce(strip_space(F.get(parts, 1)), F.lit("")).alias("asn"))
    return out.filter(F.col("ip").isNotNull() & (F.col("ip") != ""))
