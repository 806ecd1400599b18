"""Count tokens per document in flat token files that have no index.

A file is a sequence of fixed-width ids in which an end-of-document id follows each
document. Files are read in blocks. Each block is searched as one vector, and a
prefix scan over the blocks' last separators closes the documents that run across.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.storage import Workspace

#: Ids that a task reads at a time.
BLOCK = 1 << 22


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system and path behind a URI as Spark writes it."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _find_separators(separator: int, width: int):
    kind = np.dtype(f"<u{width}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, block in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = open_file_system(path)
                start, total = block * BLOCK, length // width
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(BLOCK, total - start) * width, start * width), kind)
                ends = np.flatnonzero(ids == separator)
                last_block = start + len(ids) == total
                if last_block and len(ids) and ids[-1] != separator:
                    ends = np.append(ends, len(ids))
                counts = np.diff(ends, prepend=0) - 1
                n = len(ends)
                yield pa.record_batch({
                    "path": pa.repeat(path, n), "block": pa.repeat(block, n),
                    "place": pa.array(np.arange(n)), "end": pa.array(ends + start),
                    # The first document may have begun in an earlier block.
                    "n_tokens": pa.array(counts, mask=np.arange(n) == 0),
                })

    return run


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2) -> DataFrame:
    """Token counts of all documents in the ``.bin`` files of ``folder``.

    Ids are little-endian, ``width`` bytes each. Returns ``path``, ``document`` (its
    place in the file, from 0), ``start`` (ids before it) and ``n_tokens`` (without the
    separator). Two separators in a row enclose a document of no tokens. Ids after the
    last separator are a document as well. An empty file has none.
    """
    workspace = Workspace(spark, "token-counts")
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder)
        .select("path", "length").where(F.col("length") >= width)
    )
    last = F.floor((F.col("length") / width - 1) / BLOCK)
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    found = workspace.store(
        blocks.repartition("path", "block").mapInArrow(
            _find_separators(separator, width), "path string, block long, place long, end long, n_tokens long"
        )
    )
    # One row per block that holds a separator: this is all that the scan orders by file.
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("path", "block").agg(F.count("*").alias("n"), F.max("end").alias("last")).select(
        "path", "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_since"),
    )
    tokens = F.coalesce("n_tokens", F.col("end") - F.col("open_since"))
    return found.join(carried, ["path", "block"]).select(
        "path", (F.col("documents_before") + F.col("place")).alias("document"),
        (F.col("end") - tokens).alias("start"), tokens.alias("n_tokens"),
    )
