"""Intermediate tables in the cluster's shared folder.

``spark.checkpoint.dir`` names a folder that the driver and all executors see.
Tables written there survive the loss of executors and cut the lineage of what
is built on them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder; a local session without one gets a new temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = "file://" + tempfile.mkdtemp(prefix="tidecast-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


class Workspace:
    """A new sub-folder of the shared folder for one operator's tables.

    ``discard`` removes a table as soon as nothing reads it any more. Tables
    behind a returned DataFrame stay, because that DataFrame is lazy.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return a DataFrame that reads the written table."""
        self._count += 1
        path = f"{self.root}/{self._count}"
        df.write.option("compression", "zstd").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def discard(self, stored: DataFrame) -> None:
        """Remove a table that :meth:`store` of this workspace wrote."""
        path = self._paths.pop(id(stored))
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
