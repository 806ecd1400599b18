"""Uploaded CSV history files, stored one text line per row.

Every ``upload_id`` is one file; its line 0 is the header.  The header
decides, per file, where ``option_id``, ``date`` and the measure sit (the
measure is the first known measure name present).  Data lines are split on
commas and read by those positions.  A file is rejected whole if its header
lacks a needed column or if any of its dates fails to parse.

The per-file header is a one-row-per-file table joined to the lines, and
the per-file date check is an aggregate joined back, so no file is ever
gathered into one task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.config import MEASURE_COLUMNS
from tidecast.functions.exprs import day_in_text
from tidecast.sources.responses import Parsed, to_number


def _position(header: Column, name: str) -> Column:
    """0-based index of ``name`` among the header fields, null if absent."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, (pos - 1).cast("int"))


def _measure_name(header: Column, measures=MEASURE_COLUMNS) -> Column:
    expr = None
    for m in measures:
        cond = F.array_contains(header, F.lit(m))
        expr = F.when(cond, F.lit(m)) if expr is None else expr.when(cond, F.lit(m))
    return expr


def upload_headers(lines: DataFrame) -> DataFrame:
    """One row per file: positions of option_id, date and the measure, or a reason."""
    header = F.transform(F.split(F.col("line"), ","), lambda s: F.trim(s))
    heads = lines.filter(F.col("line_no") == 0).select("upload_id", header.alias("fields"))
    measure = _measure_name(F.col("fields"))
    staged = heads.select(
        "upload_id",
        _position(F.col("fields"), "option_id").alias("option_pos"),
        _position(F.col("fields"), "date").alias("date_pos"),
        measure.alias("measure"),
        F.when(measure.isNotNull(), F.array_position(F.col("fields"), measure) - 1).cast("int").alias("measure_pos"),
    )
    reason = (
        F.when(F.col("option_pos").isNull(), F.lit("header lacks option_id"))
        .when(F.col("date_pos").isNull(), F.lit("header lacks date"))
        .when(F.col("measure").isNull(), F.lit("header names no measure column"))
    )
    return staged.withColumn("reason", reason)


def parse_history_uploads(lines: DataFrame) -> Parsed:
    """Data lines of accepted files as ``upload_id, line_no, option_id, date, target``.

    ``date`` is the field's day (a trailing time dropped); ``target`` the
    measure field as a double after trimming, blank or unparseable text
    counting 0.  Repeated lines stay separate rows.
    """
    heads = upload_headers(lines)
    good_heads = heads.filter(F.col("reason").isNull()).drop("reason", "measure")
    data = lines.filter(F.col("line_no") > 0).select("upload_id", "line_no", F.split(F.col("line"), ",", -1).alias("f"))
    joined = data.join(good_heads, "upload_id")

    def field(pos: Column) -> Column:
        return F.try_element_at(F.col("f"), pos + 1)

    day = day_in_text(field(F.col("date_pos")))
    rows = joined.select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("line_no").cast("int").alias("line_no"),
        field(F.col("option_pos")).alias("option_id"),
        day.alias("date"),
        F.coalesce(to_number(field(F.col("measure_pos"))), F.lit(0.0)).alias("target"),
    )
    bad_files = rows.filter(F.col("date").isNull()).groupBy("upload_id").agg(F.count(F.lit(1)).alias("bad_dates"))
    records = rows.join(bad_files, "upload_id", "left_anti")
    rejected = heads.filter(F.col("reason").isNotNull()).select(
        F.col("upload_id").cast("bigint").alias("upload_id"), "reason"
    ).unionByName(
        bad_files.select("upload_id", F.concat(F.col("bad_dates").cast("string"), F.lit(" unparseable dates")).alias("reason"))
    )
    return Parsed(records, rejected)
