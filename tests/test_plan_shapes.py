"""What the plans of large tables must not do: join all days of all options, sum long frames
anew for each row, or copy a row for each label."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tests import synthetic
from tidecast.operators import  features
from tidecast.plans import jobs
from tidecast.plans.inputs import Inputs


def _plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def _inputs(spark) -> Inputs:
    """Option C of the lines isn't listed, and the listed option D has no lines."""
    inp = synthetic.inputs(spark, synthetic.daily_records(spark, days=70, drop=("A", 0)))
    options = spark.createDataFrame([("A", "I", 1.0), ("B", "I", 2.0), ("D", None, None)], "option_id string, item_id string, label_price double")
    return Inputs.from_frames(inp.sales, options, inp.items, inp.events)


def test_history_days_are_made_without_a_join(spark):
    inp = _inputs(spark)
    assert "Join" not in _plan(inp.y)
    found = inp.y.groupBy("option_id").agg(F.count("date"), F.countDistinct("date"), F.sum("target")).collect()
    sold = {r.option_id: r.s for r in inp.sales.groupBy("option_id").agg(F.sum("sales_qty").alias("s")).collect()}
    assert sorted(map(tuple, found)) == [("A", 70, 70, sold["A"]), ("B", 70, 70, sold["B"]), ("D", 70, 70, 0.0)]
    assert inp.enriched.count() == 210


def _item_inputs(spark) -> Inputs:
    """Item I has two options and item J one without lines."""
    inp = _inputs(spark)
    options = spark.createDataFrame(
        [("A", "I", 1.0), ("B", "I", 2.0), ("D", "J", None), ("C", None, None), (None, "K", None)],
        "option_id string, item_id string, label_price double",
    )
    return Inputs.from_frames(inp.sales, options, inp.items, inp.events)


def test_item_totals_are_summed_before_days_are_made(spark):
    inp = _item_inputs(spark)
    plan = _plan(inp.item_history)
    assert 0 <= plan.index("Generate") < plan.index("Aggregate")
    by_item = inp.y.join(inp.options, "option_id").where("item_id is not null").groupBy("item_id", "date").agg(F.sum("target"))
    found = sorted(map(tuple, inp.item_history.select("item_id", "date", "target").collect()))
    assert found == sorted(map(tuple, by_item.collect())) and len(found) == 140


def test_item_days_meet_before_they_are_summed(spark):
    """Summing them first would hold nearly all item-days in every task."""
    daily = features.item_daily(features.price_features(_item_inputs(spark).enriched))
    assert "RepartitionByExpression" in _plan(daily)
    assert daily.groupBy("item_id").count().where("item_id = 'I'").first()["count"] == 70


def test_long_windows_are_sums_of_weeks(spark):
    inp = _inputs(spark)
    panel = features.feature_panel(inp.enriched, inp.options, inp.first)
    assert "RowFrame, -7, -1" in _plan(panel) and "RowFrame, -56, -1" not in _plan(panel)
    rows = {(r.option_id, r.date): r for r in panel.collect()}
    for day in (55, 56, 69):
        date = inp.first + dt.timedelta(days=day)
        past = [rows["B", date - dt.timedelta(days=k)].target for k in range(1, min(day, 56) + 1)]
        row = rows["B", date]
        assert row.vol56 == (sum(past) if day >= 56 else None)
        assert row.roll_mean_14 == sum(past[:14]) / 14


def test_training_counts_join_no_labels(spark, sf001):
    assert _plan(jobs.segment_training_sets(spark, sf001)).count("_labels") > 0
    inp = _inputs(spark)
    days = inp.y.withColumn("segment", F.col("option_id"))
    labels = features.direct_labels(days, inp.first, inp.last, 28, keep=["segment"])
    assert "Join" not in _plan(labels)
    assert labels.where("segment = option_id").count() == labels.count() > 0
