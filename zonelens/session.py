"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution with skew splitting,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Driver memory of a local-mode session, where the driver also runs the tasks.
LOCAL_DRIVER_MEMORY = "16g"


def build_session(app: str = "zonelens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# Fallback folders of local-mode sessions that name no checkpoint folder, per Spark context.
_LOCAL_ROOTS: dict = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local-mode session
    without the setting gets a folder of its own, created here once per Spark
    context (the setting itself cannot be changed at run time).
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="zonelens-")
    return _LOCAL_ROOTS[key]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


# Folders that `materialize` wrote inside the current `temporary_tables` block; None outside one.
_WRITTEN: ContextVar = ContextVar("written", default=None)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Remove the intermediate tables written inside the block when it ends.

    Results that read them must be written or collected within the block.
    """
    written = []
    token = _WRITTEN.set(written)
    try:
        yield
    finally:
        _WRITTEN.reset(token)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint, but computes ``df`` a single
    time and keeps a columnar copy that later scans can prune. Jobs that run again
    and again wrap each run in ``temporary_tables``.
    """
    path = work_dir(df.sparkSession, name)
    if _WRITTEN.get() is not None:
        _WRITTEN.get().append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
