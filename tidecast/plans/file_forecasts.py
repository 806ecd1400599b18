"""Forecasts of many uploaded history files in one plan.

Each file has its own options, measure and last day. To serve them all together, a file's
days are moved by whole weeks until its last day lies in one common week: weekdays stay, and
at most seven origins remain, however many files there are. The files also share one forest,
which sees each file's sales relative to the file's mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import session
from tidecast.config import RunOptions
from tidecast.operators import baseline, direct_trees, features, panel

#: Monday of the week into which the last days of all files are moved.
COMMON_WEEK = dt.date(2001, 1, 1)
#: Days of history that the forest's inputs look back on.
WARMUP = 56
SERIES = ["upload_id", "option_id"]


def dense_histories(records: DataFrame) -> DataFrame:
    """Every option of a file on every day of the file: ``upload_id, option_id, date, target``
    with ``first`` (the file's first day), ``moved`` (days by which all dates are moved) and
    ``origin`` (its moved last day). ``first`` and ``date`` are moved as well."""
    daily = records.where("option_id is not null").groupBy(*SERIES, "date").agg(F.sum("target").alias("target"))
    files = daily.groupBy("upload_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    origin = F.date_add(F.lit(COMMON_WEEK), F.weekday("hi"))
    files = files.select("upload_id", "lo", "hi", origin.alias("origin"), F.datediff(origin, "hi").alias("moved"))
    spine = daily.select(*SERIES).distinct().join(files, "upload_id").withColumn("date", F.explode(F.sequence("lo", "hi")))
    return spine.join(daily, [*SERIES, "date"], "left").select(
        *SERIES, F.date_add("date", F.col("moved")).alias("date"), F.coalesce("target", F.lit(0.0)).alias("target"),
        F.date_add("lo", F.col("moved")).alias("first"), "moved", "origin",
    )


def _feature_days(histories: DataFrame) -> DataFrame:
    """The forest's inputs for each day after the warm-up, of files that are long enough."""
    mean = histories.groupBy("upload_id").agg(F.avg("target").alias("mean")).where("mean > 0")
    series = F.concat_ws("/", F.col("upload_id").cast("string"), "option_id")
    rows = histories.where(F.datediff("origin", "first") > WARMUP + 1).join(mean, "upload_id").select(
        series.alias("option_id"), "date", (F.col("target") / F.col("mean")).alias("target"), series.alias("item_id"),
        F.lit(0.0).alias("label_price"), F.lit("unknown").alias("cate1_id"), F.lit("unknown").alias("cate2_id"),
        *[F.lit(0.0).alias(c) for c in ("sales_amount", "label_amount")],
        *[F.lit(0).alias(c) for c in ("is_online_begin", "is_online_end")],
        F.lit("unknown").alias("player_group_id"), F.lit("none").alias("event_name"), F.lit("none").alias("event_type"),
        "first", "moved",
    )
    options = rows.select("option_id", "item_id", "label_price").distinct()
    found = features.feature_panel(rows, options, COMMON_WEEK - dt.timedelta(days=36_500))
    # Windows reach back WARMUP days at most, so from here on they lie within the file.
    found = found.where(F.datediff("date", "first") >= WARMUP)
    calendar = ["dow", "dom", "month_num", "weekofyear", "is_weekend", "trend_idx"]
    found = found.drop("segment", *calendar).withColumnRenamed("date", "day")
    found = found.withColumn("date", F.date_sub("day", F.col("moved")))
    found = panel.calendar_columns(found, F.date_sub("first", F.col("moved")))
    return features.demand_segments(found.drop("date").withColumnRenamed("day", "date"))


def _forest(histories: DataFrame, origins: list[dt.date], opts: RunOptions) -> DataFrame | None:
    data = direct_trees.training_data(_feature_days(histories), COMMON_WEEK - dt.timedelta(days=36_500), origins)
    if data is None:
        return None
    mean = histories.groupBy("upload_id").agg(F.avg("target").alias("mean"))
    parts = F.split("option_id", "/", 2)
    return direct_trees.forest_forecast(data, opts.forest_trees).select(
        parts[0].cast("bigint").alias("upload_id"), parts[1].alias("option_id"), "origin", "h", "forecast"
    ).join(mean, "upload_id").select(*SERIES, "origin", "h", (F.col("forecast") * F.col("mean")).alias("forest"))


def forecast_files(records: DataFrame, opts: RunOptions = RunOptions()) -> DataFrame:
    """Forecast every option of every file for the days after the file's last one.

    ``records`` has ``upload_id, option_id, date, target``; repeated days add up, and rows
    without an option are left out. Returns ``upload_id, option_id, target_date, forecast``:
    the default blend of baseline and forest, or the baseline alone for a file of fewer than
    58 days or without sales. No records give no rows.
    """
    histories = session.store_table(dense_histories(records), "file-histories")
    origins = sorted(r.origin for r in histories.select("origin").distinct().collect())
    if not origins:
        return records.sparkSession.createDataFrame(
            [], "upload_id bigint, option_id string, target_date date, forecast double"
        )
    own = histories.select("upload_id", "origin", "moved").distinct()
    state = baseline.baseline_state(histories, SERIES, origins).join(own, ["upload_id", "origin"])
    found = baseline.baseline_forecast(state, [*SERIES, "moved"], opts.horizon)
    forest = _forest(histories, origins, opts)
    value = F.col("forecast")
    if forest is not None:
        found = found.join(forest, [*SERIES, "origin", "h"], "left")
        weights = opts.blend["baseline"], opts.blend["forest"]
        blend = (weights[0] * value + weights[1] * F.col("forest")) / sum(weights)
        value = F.coalesce(blend, value)
    return found.select(*SERIES, F.date_sub("target_date", F.col("moved")).alias("target_date"), value.alias("forecast"))


def write_submissions(forecast: DataFrame, folder: str) -> None:
    """Each file's submission as JSON lines in ``folder/upload_id=…``: an option a line, in the
    order of their ids, with its forecasts by day."""
    days = F.array_sort(F.collect_list(F.struct("target_date", "forecast")))
    rows = forecast.groupBy(*SERIES).agg(F.transform(days, lambda d: d["forecast"]).alias("forecast"))
    rows.repartitionByRange(*SERIES).sortWithinPartitions(*SERIES).write.partitionBy("upload_id").json(folder)
