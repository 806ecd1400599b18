"""Jobs that look back on forecasts: last week's review, the cost of late data, and a forecast
that takes the best model of each horizon step."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast import session
from tidecast.config import HORIZON
from tidecast.functions.exprs import weighted_accuracy
from tidecast.operators import backtest, baseline, hierarchy, seasonal
from tidecast.plans.inputs import Inputs
from tidecast.sources import sinks

OPTION = ["option_id"]
KEYS = ["option_id", "origin", "target_date"]


def _baseline(history: DataFrame, origins: Sequence[dt.date]) -> DataFrame:
    return baseline.baseline_forecast(baseline.baseline_state(history, OPTION, origins), OPTION, HORIZON)


def weekly_forecast_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option, how last week's baseline forecast did on the seven days since, and how this
    week's forecast changes the outlook for the 21 days that both cover."""
    inp = Inputs(spark, data_dir)
    last, before = F.lit(inp.last), F.lit(inp.last - dt.timedelta(days=7))
    day, old = F.col("target_date"), F.col("origin") == before
    actuals = inp.y.where(F.col("date") > before).select("option_id", F.col("date").alias("target_date"), F.col("target").alias("actual"))
    # Each option has a forecast for every day, so days without sales data are the future ones.
    rows = _baseline(inp.y, [inp.last - dt.timedelta(days=7), inp.last]).join(actuals, ["option_id", "target_date"], "left")
    past, shared = old & (day <= last), (day > last) & (day <= F.date_add(last, 21))
    forecast, actual = F.when(past, F.col("forecast")), F.when(past, F.col("actual"))
    found = rows.groupBy("option_id").agg(
        F.sum(forecast).alias("forecast_sum"), F.sum(actual).alias("actual_sum"),
        F.sum(F.abs(forecast - actual)).alias("abs_error_sum"), F.sum(forecast - actual).alias("signed_error_sum"),
        weighted_accuracy(actual, forecast).alias("score"),
        F.sum(F.when(shared & old, F.col("forecast"))).alias("old_outlook"),
        F.sum(F.when(shared & ~old, F.col("forecast"))).alias("new_outlook"),
    )
    return found.withColumn("revision", F.col("new_outlook") - F.col("old_outlook"))


def known_histories(inp: Inputs, origins: Sequence[dt.date]) -> DataFrame:
    """The dense history with a column ``known_<i>`` per origin: the sales of the lines that had
    arrived by the end of that day. One aggregation reads the lines once for all origins."""
    quantity = F.coalesce("sales_qty", F.lit(0.0))
    arrived = [
        F.sum(F.when(F.col("ingested_at") < F.lit(o + dt.timedelta(days=1)).cast("timestamp"), quantity)).alias(f"known_{i}")
        for i, o in enumerate(origins)
    ]
    daily = inp.sales.groupBy("option_id", "date").agg(*arrived)
    return inp.y.join(daily, ["option_id", "date"], "left").fillna(0.0)


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per backtest origin, the baseline's accuracy from the lines that had arrived by then
    beside that from the complete history."""
    inp = Inputs(spark, data_dir)
    origins = backtest.backtest_origins(inp.first, inp.last, HORIZON)
    histories = session.store_table(known_histories(inp, origins), "known-histories")
    actuals = backtest.horizon_actuals(histories, origins, HORIZON)
    known = quantities = None
    for i, origin in enumerate(origins):
        mine = histories.where(F.col("date") <= F.lit(origin)).select("option_id", "date", F.col(f"known_{i}").alias("target"), F.col("target").alias("full"))
        forecast = _baseline(mine, [origin])
        recent = mine.where(F.col("date") > F.lit(origin - dt.timedelta(days=56))).agg(
            F.sum("target").alias("known_qty"), F.sum("full").alias("full_qty")
        ).select(F.lit(origin).alias("origin"), "*")
        known = forecast if known is None else known.unionByName(forecast)
        quantities = recent if quantities is None else quantities.unionByName(recent)
    full = _baseline(histories, origins).select(*KEYS, F.col("forecast").alias("full"))
    rows = actuals.join(full, KEYS, "left").join(known.select(*KEYS, F.col("forecast").alias("known")), KEYS, "left")
    scores = rows.groupBy("origin").agg(
        F.sum("known").alias("known_forecast"), F.sum("full").alias("full_forecast"), F.sum("actual").alias("actual_sum"),
        weighted_accuracy(F.col("actual"), F.col("known")).alias("known_score"),
        weighted_accuracy(F.col("actual"), F.col("full")).alias("full_score"),
    )
    return quantities.join(scores, "origin")


GATED_MODELS = ("baseline", "bottomup_mix", "cate2_mix", "item_mix")


def gated_candidates(inp: Inputs, origins: Sequence[dt.date]) -> DataFrame:
    """``option_id, origin, target_date, h, model, forecast`` of four quick models. Options that
    a top-down model can't forecast take the baseline's value."""
    parts = {
        "baseline": _baseline(inp.y, origins),
        "bottomup_mix": seasonal.seasonal_mix_forecast(inp.y, OPTION, origins, "target", HORIZON),
        "cate2_mix": hierarchy.topdown_mix_forecast(inp.y, inp.mapping, "cate2_id", origins, HORIZON),
        "item_mix": hierarchy.topdown_mix_forecast(inp.y, inp.mapping, "item_id", origins, HORIZON),
    }
    long = None
    for model, part in parts.items():
        part = part.select(*KEYS, F.lit(model).alias("model"), "forecast")
        long = part if long is None else long.unionByName(part)
    wide = long.groupBy(*KEYS).pivot("model", list(GATED_MODELS)).agg(F.first("forecast"))
    filled = wide.select(*KEYS, *[F.coalesce(m, "baseline").alias(m) for m in GATED_MODELS])
    return filled.unpivot(KEYS, list(GATED_MODELS), "model", "forecast").withColumn("h", F.datediff("target_date", "origin"))


def horizon_gated_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each horizon step with the model that did best at it in the selection origins
    of a backtest; writes the scores of all models, steps and splits."""
    inp = Inputs(spark, data_dir)
    origins = backtest.backtest_origins(inp.first, inp.last, HORIZON)
    splits = backtest.split_origins(origins)
    actuals = backtest.horizon_actuals(inp.y, origins, HORIZON).withColumn("split", backtest.split_column(splits))
    scores = session.store_table(
        gated_candidates(inp, origins).join(actuals, KEYS).groupBy("split", "h", "model").agg(
            weighted_accuracy(F.col("actual"), F.col("forecast")).alias("score")
        ), "step-scores",
    )
    sinks.write_csv(scores, session.output_root(spark, "gated_forecast"), "scores_by_step", sinks.tag_of(inp.last))
    order = Window.partitionBy("h").orderBy(F.round("score", 9).desc(), "model")
    chosen = scores.where("split = 'selection'").withColumn("place", F.row_number().over(order)).where("place = 1")
    # One model is chosen for each of the 28 steps.
    chosen = F.broadcast(chosen.select("h", "model", F.col("score").alias("selection_score")))
    return gated_candidates(inp, [inp.last]).join(chosen, ["h", "model"]).select(
        "option_id", "target_date", "model", "selection_score", "forecast"
    )
