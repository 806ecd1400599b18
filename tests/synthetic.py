"""Small synthetic inputs built inside the tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import panel
from tidecast.plans.inputs import Inputs

START = dt.date(2022, 1, 3)
OPTIONS = ("A", "B", "C")


def daily_records(spark: SparkSession, days: int = 35, options=OPTIONS, drop: tuple | None = None) -> DataFrame:
    """``option_id, date, target`` with a weekly pattern per option; ``drop``
    names one (option, day index) to leave out."""
    rows = []
    for k, opt in enumerate(options):
        for i in range(days):
            if drop is not None and (opt, i) == drop:
                continue
            day = START + dt.timedelta(days=i)
            rows.append((opt, day, float((k + 1) * (1 + (day.weekday() >= 5)) + (i % 3))))
    return spark.createDataFrame(rows, "option_id string, date date, target double")


def inputs(spark: SparkSession, records: DataFrame, template: DataFrame | None = None) -> Inputs:
    lines = panel.sales_lines(records)
    dims = panel.default_dimensions(lines)
    events = spark.createDataFrame([], "date date, name string, type string")
    return Inputs.from_frames(
        lines,
        dims.select("option_id", "item_id", "label_price"),
        dims.select("item_id", "cate1_id", "cate2_id"),
        events,
        template,
    )
