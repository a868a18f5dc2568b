"""Reference dimensions, drifted feed batches and named datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_dimension(spark: SparkSession, locations, columns: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The first existing location, projected to ``columns``; a typed empty table when none exists.

    Only a missing path moves on to the next location; any other read error is raised.
    """
    for path in locations:
        try:
            df = spark.read.format(fmt).load(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
                continue
            raise
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in columns.fields])
    return spark.createDataFrame([], columns)


def stored_rows(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table at ``folder``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def union_drifted(*dfs: DataFrame) -> DataFrame:
    """Union batches whose schemas drifted: columns matched by name, missing ones null, types widened."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


# Parquet codecs per kind of dataset: staging favours size, deltas favour speed.
CODECS = {"staging": "zstd", "delta": "snappy"}


def write_dataset(df: DataFrame, name: str, root: str, batch_id: str | int, kind: str = "staging",
                  partition_by=None, skip_empty: bool = False) -> str | None:
    """Write one batch of a named dataset under ``root/name/batch_id=<id>``.

    The batch folder is replaced as a whole, so a rerun of the same batch writes
    nothing twice. With ``skip_empty`` an empty batch writes nothing.
    Returns the folder written, or None.
    """
    if skip_empty and df.isEmpty():
        return None
    path = f"{root.rstrip('/')}/{name}/batch_id={batch_id}"
    writer = df.write.mode("overwrite").option("compression", CODECS.get(kind, "snappy"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


CATALOG_SCHEMAS = {
    "ns": "brand string, ns_root string",
    "mx": "brand string, mx_root string",
    "cname": "brand string, cname_root string",
    "cidr": "brand string, cidr string",
}


def load_catalogs(spark: SparkSession, sources: dict, root: str, version: str) -> dict:
    """Load each brand catalog CSV into ``root/<kind>/version=<version>`` and report row counts.

    A missing source file leaves that catalog's earlier versions as they are
    (its count is None).
    """
    counts = {}
    for kind, schema in CATALOG_SCHEMAS.items():
        path = sources.get(kind)
        try:
            df = spark.read.schema(schema).option("header", True).csv(path) if path else None
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            df = None
        if df is None:
            counts[kind] = None
            continue
        n = df.count()
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{kind}/version={version}")
        counts[kind] = n
    return counts


def written(df: DataFrame, name: str, root: str, batch_id: str | int = 0, skip_empty: bool = False) -> DataFrame:
    """Writes ``df`` as ``write_dataset`` does and returns the rows as stored (``df`` itself if nothing was written)."""
    path = write_dataset(df, name, root, batch_id, skip_empty=skip_empty)
    return df.sparkSession.read.parquet(path) if path else df


def replace_catalogs(catalogs: DataFrame, root: str, version: str, kinds=("ns", "mx", "cname")) -> dict:
    """Write each kind of ``(kind, brand, value)`` catalog rows as a new version and report row counts.

    A kind with no rows writes nothing, so its previous version stays the current one.
    """
    counts = {}
    for kind in kinds:
        rows = catalogs.filter(F.col("kind") == kind).select("brand", "value")
        n = rows.count()
        if n:
            rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{kind}/version={version}")
        counts[kind] = n
    return counts
