"""Session helpers: a local session for development and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tidecast") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame
    that reads it back, so a lost executor does not replay the whole plan.

    Without a configured checkpoint folder the frame is persisted (and
    materialised now) instead, which Spark can still recompute from lineage.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if folder is None:
        kept = df.persist()
        kept.count()
        return kept
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a run's written outputs.

    The folder lies under the session setting ``tidecast.output.dir``, else
    under the shared ``spark.checkpoint.dir``.  Only a local session may
    fall back to a new temporary folder.
    """
    return os.path.join(output_base(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def output_base(spark: SparkSession) -> str:
    """The folder under which all outputs of a session lie; see :func:`output_root`."""
    base = spark.conf.get("tidecast.output.dir", None) or shared_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set tidecast.output.dir or spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("tidecast.output.dir", base)
    return base


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table and return a frame that reads it.

    The table lies where :func:`output_root` puts outputs, so it outlives executors.
    """
    path = output_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
