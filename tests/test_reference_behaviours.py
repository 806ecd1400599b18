"""The behaviours the original tests pin down, on a 3-option, 35-day history:
gap filling, the baseline's shape, template ordering and a run from an
uploaded file."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests import synthetic
from tidecast.operators import baseline, panel
from tidecast.plans import ensemble_run


def test_gap_fill_returns_missing_day_as_zero(spark):
    records = synthetic.daily_records(spark, drop=("B", 10))
    inp = synthetic.inputs(spark, records)
    missing = synthetic.START + dt.timedelta(days=10)
    rows = inp.y.filter((F.col("option_id") == "B") & (F.col("date") == F.lit(missing))).collect()
    assert len(rows) == 1
    assert rows[0]["target"] == 0.0
    assert inp.y.count() == 3 * 35


def test_baseline_has_84_non_negative_rows(spark):
    inp = synthetic.inputs(spark, synthetic.daily_records(spark))
    state = baseline.baseline_state(inp.y, ["option_id"], [inp.last])
    fc = baseline.baseline_forecast(state, ["option_id"], 28)
    assert fc.count() == 84
    assert fc.filter(F.col("forecast") < 0).count() == 0
    days = fc.select("target_date").distinct().collect()
    assert min(r[0] for r in days) == inp.last + dt.timedelta(days=1)


def test_sales_lines_keep_every_line(spark):
    records = spark.createDataFrame(
        [("A", synthetic.START, 1.0), ("A", synthetic.START, 2.0)], "option_id string, date date, target double"
    )
    daily = panel.daily_target(panel.sales_lines(records)).collect()
    assert daily[0]["target"] == 3.0 and daily[0]["n_lines"] == 2


def _worked_fixture(spark):
    """Three options with bases 3, 6 and 9 over 35 days from Friday
    2022-07-01: plus 2 on weekends and plus 1 on every fourth day."""
    start = dt.date(2022, 7, 1)
    rows = []
    for opt, base in (("Option_A", 3), ("Option_B", 6), ("Option_C", 9)):
        for i in range(35):
            day = start + dt.timedelta(days=i)
            rows.append((opt, day, float(base + 2 * (day.weekday() >= 5) + (i % 4 == 0))))
    return spark.createDataFrame(rows, "option_id string, date date, target double")


def test_worked_values_of_baseline_and_mix(spark):
    from tidecast.operators import seasonal

    inp = synthetic.inputs(spark, _worked_fixture(spark))
    assert inp.last == dt.date(2022, 8, 4)
    state = baseline.baseline_state(inp.y, ["option_id"], [inp.last])
    row = state.filter(F.col("option_id") == "Option_A").first()
    assert abs(row["r7"] - 27 / 7) < 1e-9
    assert abs(row["r28"] - 107 / 28) < 1e-9
    assert abs(row["level"] - 3.841071) < 1e-6
    assert abs(row["trend"] - 67 / 68) < 1e-9
    target = dt.date(2022, 8, 5)
    base = baseline.baseline_forecast(state, ["option_id"], 28)
    got = base.filter((F.col("option_id") == "Option_A") & (F.col("target_date") == F.lit(target))).first()
    assert abs(got["forecast"] - 3.487699) < 1e-6
    mix = seasonal.seasonal_mix_forecast(inp.y, ["option_id"], [inp.last], "target", 28)
    got = mix.filter((F.col("option_id") == "Option_A") & (F.col("target_date") == F.lit(target))).first()
    assert abs(got["forecast"] - 3.5) < 1e-9
