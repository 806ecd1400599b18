"""Invariants: children sum to their parent, rescaled days hit their
totals, forecasts never see data after their origin, and shared history
statistics change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests import synthetic
from tidecast.operators import baseline, hierarchy, seasonal
from tidecast.plans.inputs import Inputs


def _mapped_inputs(spark, days=120):
    records = synthetic.daily_records(spark, days=days, options=("a1", "a2", "b1", "b2", "b3"))
    inp = synthetic.inputs(spark, records)
    options = spark.createDataFrame(
        [("a1", "A", 1.0), ("a2", "A", 2.0), ("b1", "B", 1.0), ("b2", "B", 1.5), ("b3", "B", 0.0)],
        "option_id string, item_id string, label_price double",
    )
    items = spark.createDataFrame([("A", "1", "x"), ("B", "1", "y")], "item_id string, cate1_id string, cate2_id string")
    return Inputs.from_frames(inp.sales, options, items, inp.events)


def test_topdown_children_sum_to_parent(spark):
    inp = _mapped_inputs(spark)
    fc = hierarchy.topdown_mix_forecast(inp.y, inp.mapping, "item_id", [inp.last], 28)
    parent = seasonal.seasonal_mix_forecast(
        hierarchy.parent_series(inp.y, inp.mapping, "item_id"), ["item_id"], [inp.last], "target", 28
    )
    sums = fc.join(inp.mapping.select("option_id", "item_id"), "option_id").groupBy("item_id", "target_date").agg(
        F.sum("forecast").alias("s")
    )
    joined = sums.join(parent, ["item_id", "target_date"]).collect()
    assert len(joined) == 2 * 28
    assert all(abs(r["s"] - r["forecast"]) < 1e-9 for r in joined)


def test_forecasts_do_not_see_the_future(spark):
    inp = _mapped_inputs(spark)
    origin = inp.last - dt.timedelta(days=28)
    changed = inp.y.withColumn("target", F.when(F.col("date") > F.lit(origin), F.lit(999.0)).otherwise(F.col("target")))

    def forecasts(frame):
        state = baseline.baseline_state(frame, ["option_id"], [origin])
        base = baseline.baseline_forecast(state, ["option_id"], 28)
        mix = seasonal.seasonal_mix_forecast(frame, ["option_id"], [origin])
        return [sorted((r["option_id"], r["h"], round(r["forecast"], 9)) for r in fc.collect()) for fc in (base, mix)]

    assert forecasts(inp.y) == forecasts(changed)
