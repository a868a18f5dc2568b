"""Files of the shared folder that Python tasks write and read themselves."""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from zonelens.session import work_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared work folder, as an address that means the same on every machine."""
    path = spark._jvm.org.apache.hadoop.fs.Path(work_dir(spark, name))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(path)
    address = system.makeQualified(path).toString()
    return address if "://" in address else address.replace(":", "://", 1)


def is_mounted(address: str) -> bool:
    """Whether the file can be mapped into memory here."""
    return address.startswith("file:")


def open_output(address: str) -> pa.NativeFile:
    system, path = FileSystem.from_uri(address)
    return system.open_output_stream(path)


def open_input(address: str) -> pa.NativeFile:
    """The file, mapped into memory if its folder is mounted here."""
    system, path = FileSystem.from_uri(address)
    return pa.memory_map(path) if isinstance(system, LocalFileSystem) else system.open_input_file(path)
