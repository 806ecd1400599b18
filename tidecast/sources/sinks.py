"""Writers of run outputs: tagged CSV tables and JSON documents.

Tables are written by the executors (no collect).  A JSON document that
must be one array (the submission payload) is written as ordered text
parts whose concatenation is the array, so it also never passes through
the driver.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_of(day: dt.date) -> str:
    """The ``yyyyMMdd`` tag of a run's last observed day."""
    return day.strftime("%Y%m%d")


def is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def write_csv(df: DataFrame, out_dir: str, name: str, tag: str) -> str | None:
    """Write ``df`` as CSV with a header to ``<out_dir>/<name>_<tag>``;
    an empty table is skipped (returns None)."""
    if is_empty(df):
        return None
    path = os.path.join(out_dir, f"{name}_{tag}")
    # Ids are space-sensitive, so no text is trimmed.
    df.write.mode("overwrite").options(
        header=True, dateFormat="yyyy-MM-dd", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
    return path


def write_json_document(doc: Column, source: DataFrame, path: str) -> str:
    """Write the single JSON value ``doc`` (an aggregate over ``source``) as text."""
    source.agg(doc.alias("value")).coalesce(1).write.mode("overwrite").text(path)
    return path


def weights_document(weights: DataFrame, models) -> Column:
    """``{model: weight}`` of a one-row ``w_<model>`` table (weights in tenths)."""
    entries = [F.struct(F.lit(m).alias("key"), (F.first(f"w_{m}") / 10.0).alias("value")) for m in models]
    return F.to_json(F.map_from_entries(F.array(*entries)))


def bucket_weights_document(weights: DataFrame, models) -> Column:
    """``{bucket: {model: weight}}`` of a per-bucket ``w_<model>`` table."""
    inner = F.map_from_entries(F.array(*[F.struct(F.lit(m).alias("key"), (F.col(f"w_{m}") / 10.0).alias("value")) for m in models]))
    return F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col("bucket").alias("key"), inner.alias("value")))))


def bias_document(factors: DataFrame) -> Column:
    """``{global: f, horizon_bucket: {...}, item: {...}}`` of a bias factor table."""
    def level_map(level: str) -> Column:
        entry = F.when(F.col("level") == level, F.struct(F.col("key").alias("key"), F.col("factor").alias("value")))
        return F.map_from_entries(F.collect_list(entry))

    glob = F.max(F.when(F.col("level") == "global", F.col("factor")))
    return F.to_json(
        F.struct(
            F.coalesce(glob, F.lit(1.0)).alias("global"),
            level_map("horizon_bucket").alias("horizon_bucket"),
            level_map("item").alias("item"),
        )
    )


def write_payload(payload: DataFrame, path: str) -> str:
    """Write ``position, option_id, forecast`` rows as one JSON array of
    ``{option_id, forecast}`` in position order.

    Rows are range-partitioned by position and each line carries its own
    separator, so the part files, concatenated in name order, form the
    array.  An empty payload writes ``[]``.
    """
    bounds = payload.agg(F.min("position").alias("lo"), F.max("position").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        payload.sparkSession.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("overwrite").text(path)
        return path
    body = F.to_json(F.struct("option_id", "forecast"))
    lines = payload.select(
        "position",
        F.concat(
            F.when(F.col("position") == F.lit(bounds["lo"]), F.lit("[")).otherwise(F.lit(",")),
            body,
            F.when(F.col("position") == F.lit(bounds["hi"]), F.lit("]")).otherwise(F.lit("")),
        ).alias("value"),
    )
    lines.orderBy("position").select("value").write.mode("overwrite").text(path)
    return path


def write_rows_json(record: DataFrame, path: str) -> str:
    """Write each row of a small result (one row: a record) as a JSON object line."""
    record.select(F.to_json(F.struct(*record.columns)).alias("value")).coalesce(1).write.mode("overwrite").text(path)
    return path


def write_weights(weights: DataFrame, models, path: str) -> str:
    """``{model: weight}`` of a one-row ``w_<model>`` table (weights in tenths)."""
    return write_json_document(weights_document(weights, models), weights, path)


def write_bucket_weights(weights: DataFrame, models, path: str) -> str:
    """``{bucket: {model: weight}}`` of a per-bucket ``w_<model>`` table."""
    return write_json_document(bucket_weights_document(weights, models), weights, path)


def write_bias(factors: DataFrame, path: str) -> str:
    """``{global, horizon_bucket: {...}, item: {...}}`` of a bias factor table."""
    return write_json_document(bias_document(factors), factors, path)


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Parquet table."""
    df.write.mode("overwrite").parquet(path)
    return path
