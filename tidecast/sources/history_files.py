"""Sales histories in CSV files, read by path.

Columns are found by their names in the header, so their order doesn't matter. Fields may be
quoted; ids stay exactly as they are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.config import MEASURE_COLUMNS
from tidecast.functions.exprs import day_in_text
from tidecast.operators import panel
from tidecast.sources.responses import to_number

#: A quote inside a quoted field is doubled. White space belongs to the field.
FORMAT = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def measure_column(columns: Sequence[str]) -> str:
    """The first known measure among the columns of a table; an error if there is none."""
    for name in MEASURE_COLUMNS:
        if name in columns:
            return name
    raise ValueError(f"no measure column; one of {', '.join(MEASURE_COLUMNS)} is needed")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a CSV file, or of a folder of files with the same header, as ``option_id,
    date, target``.

    ``date`` is the day of the date column, null if it names none. ``target`` is the measure;
    empty, unparseable and NaN fields count 0. A file without ``option_id``, ``date`` or any
    measure is an error, and so are files of a folder whose headers differ.
    """
    lines = spark.read.options(enforceSchema=False, **FORMAT).csv(path)
    lines = lines.toDF(*[name.strip() for name in lines.columns])
    missing = [name for name in ("option_id", "date") if name not in lines.columns]
    if missing:
        raise ValueError(f"{path}: no column {' and '.join(missing)}")
    value = to_number(F.col(measure_column(lines.columns)))
    return lines.select(
        "option_id", day_in_text(F.col("date")).alias("date"), F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0)).alias("target")
    )


def import_history(spark: SparkSession, path: str) -> DataFrame:
    """The dense daily history in a CSV file: ``option_id, date, target`` for each option and
    each day from the file's first to its last. A date that can't be parsed is an error."""
    lines = read_history(spark, path)
    first, last, bad = lines.agg(
        F.min("date"), F.max("date"), F.count_if(F.col("date").isNull())
    ).first()
    if bad:
        raise ValueError(f"{path}: {bad} lines have a date that can't be parsed")
    if first is None:
        return lines
    options = lines.select("option_id").distinct()
    return panel.densify_daily(panel.sales_lines(lines), options, (first, last)).frame.select("option_id", "date", "target")
