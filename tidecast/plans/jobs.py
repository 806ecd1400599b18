"""Named jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads the landed tables in that
folder and returns the job's result as a lazy DataFrame.  Parameters that
depend on the data (the last sales day ``L``, the origin ``L - 28``) are
derived from the tables themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.functions import vector_to_array

from tidecast.config import HORIZON, RunOptions
from tidecast.functions.exprs import weighted_accuracy
from tidecast.operators import (
    backtest,
    baseline,
    corrections,
    encoding,
    ensemble,
    features,
    hierarchy,
    panel,
    reports,
    seasonal,
    series_models,
    training_sets,
)
from tidecast import session
from tidecast.plans import ensemble_run, file_forecasts, hierarchical_run, runs, service_inputs
from tidecast.plans.inputs import Inputs
from tidecast.sources import responses, sinks, tables, uploads
from tidecast.sources.run_tables import RunTables

OPTION = ["option_id"]


def _days(n: int) -> dt.timedelta:
    return dt.timedelta(days=n)


# ---------------------------------------------------------------- panel jobs


def daily_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum raw sales lines to one target and line count per option and day."""
    return panel.daily_target(Inputs(spark, data_dir).sales)


def daily_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option and day: quantity, amounts, online flags, last customer group."""
    return panel.daily_attributes(Inputs(spark, data_dir).sales)


def densify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense history: every catalogue option on every day of the sales span."""
    return Inputs(spark, data_dir).y


def hierarchy_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue option with its item and the item's categories."""
    return Inputs(spark, data_dir).mapping


def default_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in dimensions: each sold option is its own item."""
    return panel.default_dimensions(Inputs(spark, data_dir).sales)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dated events with 'none' for missing names and types."""
    return panel.clean_events(Inputs(spark, data_dir).events)


def holiday_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday windows from three days before to two days after each event day."""
    return panel.holiday_windows(Inputs(spark, data_dir).events)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of every day of the sales span."""
    inp = Inputs(spark, data_dir)
    return panel.calendar_features(inp.first, inp.last, spark)


def enrich_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense history with list price, hierarchy, attributes and the day's event."""
    return Inputs(spark, data_dir).enriched


def as_of_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense history as known 28 days before its last day."""
    inp = Inputs(spark, data_dir)
    return panel.as_of_cutoff(inp.y, inp.last - _days(HORIZON))


def horizon_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals of the 28 days after the origin ``L - 28``."""
    inp = Inputs(spark, data_dir)
    return panel.horizon_actuals(inp.y, inp.last - _days(HORIZON), HORIZON)


# ---------------------------------------------------------- forecast jobs


def trailing_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means, blended level, clipped trend and share of selling days
    per option at the last day."""
    inp = Inputs(spark, data_dir)
    state = baseline.baseline_state(inp.y, OPTION, [inp.last])
    return state.select("option_id", *baseline.TRAILING_COLUMNS)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option and weekday, the shrunk mean of its last 8 values."""
    inp = Inputs(spark, data_dir)
    state = baseline.baseline_state(inp.y, OPTION, [inp.last])
    return baseline.weekday_profile(state, OPTION).select("option_id", "dow", "profile")


def baseline_option_forecast(inp: Inputs, origin: dt.date | None = None) -> DataFrame:
    origin = origin or inp.last
    state = baseline.baseline_state(inp.y, OPTION, [origin])
    return baseline.baseline_forecast(state, OPTION, HORIZON)


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """28-day weekday-aware baseline forecast of every catalogue option."""
    fc = baseline_option_forecast(Inputs(spark, data_dir))
    return fc.select("option_id", "target_date", "forecast")


def mix_option_forecast(inp: Inputs, origin: dt.date | None = None) -> DataFrame:
    origin = origin or inp.last
    return seasonal.seasonal_mix_forecast(inp.y, OPTION, [origin], "target", HORIZON)


def seasonal_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive 7/14/28-day lag mix forecast per option (bottom-up model)."""
    fc = mix_option_forecast(Inputs(spark, data_dir))
    return fc.select("option_id", "target_date", "forecast")


def daily_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total seasonal-mix forecast per target day over all options."""
    fc = mix_option_forecast(Inputs(spark, data_dir))
    return fc.groupBy("target_date").agg(F.sum("forecast").alias("total"))


# ------------------------------------------------------- hierarchy jobs


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales totals per item, per cate2 and overall."""
    inp = Inputs(spark, data_dir)
    return hierarchy.hierarchy_rollup(inp.y, inp.mapping)


def recent_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option-in-item and item-in-cate2 shares over the last 28 days."""
    inp = Inputs(spark, data_dir)
    return hierarchy.recent_shares(inp.y, inp.mapping, inp.last)


def blended_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option share of its item from blended 28- and 84-day sales."""
    inp = Inputs(spark, data_dir)
    return hierarchy.blended_shares(inp.y, inp.options, inp.last)


def topdown_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mix forecasts of item and cate2 totals split to their options."""
    inp = Inputs(spark, data_dir)
    parts = []
    for level, col in (("item", "item_id"), ("cate2", "cate2_id")):
        fc = hierarchy.topdown_mix_forecast(inp.y, inp.mapping, col, [inp.last], HORIZON)
        parts.append(fc.select(F.lit(level).alias("parent_level"), "option_id", "target_date", "forecast"))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------ correction jobs


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles and mean of the last 56 daily sales totals."""
    inp = Inputs(spark, data_dir)
    totals = corrections.series_totals(inp.y)
    return corrections.quantile_bounds(totals, [], [inp.last]).select("q05", "q10", "q95", "q97", "q98", "mean56")


def smoothed_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total sales minus a blend of its trailing 7- and 14-day means."""
    inp = Inputs(spark, data_dir)
    return corrections.smoothed_residuals(corrections.series_totals(inp.y))


def shape_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped day-to-recent-mean ratios per option and for the total."""
    inp = Inputs(spark, data_dir)
    per_option = corrections.shape_ratios(inp.y, ["option_id"], "target", 0.35, 2.25).select(
        F.lit("option").alias("level"), F.col("option_id").alias("key"), "date", "ratio"
    )
    total = corrections.shape_ratios(corrections.series_totals(inp.y), [], "total", 0.55, 1.75).select(
        F.lit("total").alias("level"), F.lit("total").alias("key"), "date", "ratio"
    )
    return per_option.unionByName(total)


def weighted_lag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-weighted mean of observed values for each day after the origin ``L - 28``."""
    inp = Inputs(spark, data_dir)
    origin = inp.last - _days(HORIZON)
    cut = panel.as_of_cutoff(inp.y, origin)
    out = corrections.weighted_lag_lookup(cut, OPTION, [origin], HORIZON)
    return out.select("option_id", "target_date", "value", "n_lags")


def rescale_to_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mix forecasts scaled so each day sums to the baseline total."""
    inp = Inputs(spark, data_dir)
    children = mix_option_forecast(inp)
    targets = corrections.forecast_totals(baseline_option_forecast(inp))
    return corrections.rescale_to_total(children, targets, []).select("option_id", "target_date", "forecast")


def residual_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mix forecasts after the residual correction of the daily total."""
    inp = Inputs(spark, data_dir)
    fc = corrections.residual_correction(mix_option_forecast(inp), inp.y, [inp.last], beta=0.5, horizon=HORIZON)
    return fc.select("option_id", "target_date", "forecast")


def far_horizon_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily seasonal mix totals lifted toward a recent anchor from day 15."""
    inp = Inputs(spark, data_dir)
    totals = corrections.forecast_totals(mix_option_forecast(inp))
    hist = corrections.series_totals(inp.y)
    return corrections.lift_far_horizon(totals, hist, [], [inp.last], "medium").select("target_date", "total")


def group_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mix forecasts reconciled within each cate2 group."""
    inp = Inputs(spark, data_dir)
    fc = corrections.group_reconciliation(mix_option_forecast(inp), inp.y, inp.mapping, "cate2_id", [inp.last])
    return fc.select("option_id", "target_date", "forecast")


def option_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mix forecasts times each option's recent weekday shape."""
    inp = Inputs(spark, data_dir)
    fc = corrections.option_shape(mix_option_forecast(inp), inp.y, [inp.last], strength=0.45)
    return fc.select("option_id", "target_date", "forecast")


def horizon_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual forecast for week one, a mix with the item top-down in week
    two and the shape forecast after."""
    inp = Inputs(spark, data_dir)
    mix = mix_option_forecast(inp)
    r = corrections.residual_correction(mix, inp.y, [inp.last], beta=0.5, horizon=HORIZON)
    t = hierarchy.topdown_mix_forecast(inp.y, inp.mapping, "item_id", [inp.last], HORIZON)
    s = corrections.option_shape(mix, inp.y, [inp.last], strength=0.45)
    return corrections.horizon_hybrid(r, t, s).select("option_id", "target_date", "forecast")


def shape_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mix forecasts after the full shape correction (strength 0.45,
    medium lift)."""
    inp = Inputs(spark, data_dir)
    # The dense history feeds about ten statistics of the correction; it is
    # stored once so each reads the stored panel, not the raw sales lines.
    y = session.cut_lineage(inp.y)
    mix = seasonal.seasonal_mix_forecast(y, OPTION, [inp.last], "target", HORIZON)
    with corrections.shared_statistics():
        fc = corrections.shape_correction(mix, y, inp.mapping, [inp.last], 0.45, "medium")
        return session.cut_lineage(fc.select("option_id", "target_date", "forecast"))


# --------------------------------------------------------- feature jobs


def _priced(inp: Inputs) -> DataFrame:
    return features.price_features(inp.enriched)


def _item_panel(inp: Inputs) -> DataFrame:
    priced = _priced(inp)
    items = features.item_features(features.item_daily(priced), inp.first)
    return features.with_item_share(priced, items)


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit prices, discount ratio and depth and gap to list price per option-day."""
    return _priced(Inputs(spark, data_dir)).select(
        "option_id", "date", "unit_sales_price", "unit_label_price", "discount_ratio", "discount_depth", "price_gap_to_label"
    )


def relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price relative to the median list price of the option's item."""
    return features.relative_price(Inputs(spark, data_dir).options)


def price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of the list price within the item, ties averaged."""
    return features.price_rank(Inputs(spark, data_dir).options)


def online_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running online state per option and whether it changed."""
    return features.online_columns(Inputs(spark, data_dir).enriched).select(
        "option_id", "date", "online_state", "online_state_change"
    )


def days_since_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the option last started selling online, capped at 999."""
    return features.online_columns(Inputs(spark, data_dir).enriched).select("option_id", "date", "days_since_online_begin")


def item_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item daily total and the option's share of it."""
    inp = Inputs(spark, data_dir)
    daily = inp.y.join(inp.options.select("option_id", "item_id"), "option_id", "left")
    totals = inp.item_history.withColumnRenamed("target", "item_target")
    joined = daily.join(totals, ["item_id", "date"], "left")
    share = F.when(F.col("item_target") > 0, F.col("target") / F.col("item_target")).otherwise(F.lit(0.0))
    return joined.select("option_id", "date", "item_target", share.alias("share"))


def item_promo_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean discount depth over the item's options per day."""
    inp = Inputs(spark, data_dir)
    priced = _priced(inp)
    daily = features.item_daily(priced).select("item_id", "date", "item_promo_intensity")
    return priced.join(daily, ["item_id", "date"], "left").select("option_id", "date", "item_promo_intensity")


def target_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The option's target 1 to 56 days earlier."""
    inp = Inputs(spark, data_dir)
    cols = [features._lag("target", k, inp.first).alias(f"lag_{k}") for k in features.TARGET_LAGS]
    return inp.y.select("option_id", "date", *cols)


def target_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and share of zero days of the target over the days before each day."""
    inp = Inputs(spark, data_dir)
    cols = []
    for k in features.ROLLING_WINDOWS:
        cols.append(features._trailing_mean("target", k, inp.first).alias(f"roll_mean_{k}"))
        cols.append(features._trailing_mean("zero", k, inp.first).alias(f"roll_zero_{k}"))
    values = {"target": F.col("target"), "zero": features._share_of(F.col("target") == 0)}
    return features.weekly_sums(inp.y, values).select("option_id", "date", *cols)


def price_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean discount depth and unit sales price over the days before each day."""
    inp = Inputs(spark, data_dir)
    cols = []
    for k in features.ROLLING_WINDOWS:
        cols.append(features._trailing_mean("discount_depth", k, inp.first).alias(f"discount_depth_mean_{k}"))
        cols.append(features._trailing_mean("unit_sales_price", k, inp.first).alias(f"unit_sales_price_mean_{k}"))
    values = {name: F.col(name) for name in ("discount_depth", "unit_sales_price")}
    return features.weekly_sums(_priced(inp), values).select("option_id", "date", *cols)


def price_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount depth and unit sales price 1, 7, 14 and 28 days earlier."""
    inp = Inputs(spark, data_dir)
    cols = []
    for k in features.PRICE_LAGS:
        cols.append(features._lag("discount_depth", k, inp.first).alias(f"discount_depth_lag_{k}"))
        cols.append(features._lag("unit_sales_price", k, inp.first).alias(f"unit_sales_price_lag_{k}"))
    return _priced(inp).select("option_id", "date", *cols)


def online_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online state changes over the 7, 14, 28 and 56 days before each day."""
    inp = Inputs(spark, data_dir)
    panel = features.weekly_sums(features.online_columns(inp.enriched), {"online_change": F.col("online_state_change")})
    cols = [
        features._trailing("online_change", k, inp.first).cast("int").alias(f"online_change_count_{k}")
        for k in features.ROLLING_WINDOWS
    ]
    return panel.select("option_id", "date", *cols)


def item_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item daily totals 1, 7, 14 and 28 days earlier, at item-day grain."""
    inp = Inputs(spark, data_dir)
    daily = inp.item_history.withColumnRenamed("target", "item_target")
    cols = [features._lag("item_target", k, inp.first, features.item_window()).alias(f"item_lag_{k}") for k in features.ITEM_LAGS]
    return daily.select("item_id", "date", "item_target", *cols)


def item_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 28-day means of item total, option share and item
    promotion intensity."""
    inp = Inputs(spark, data_dir)
    panel = features.weekly_sums(_item_panel(inp), {"share": F.col("share")})
    cols = []
    for k in features.ITEM_ROLLING_WINDOWS:
        cols += [
            F.col(f"item_roll_mean_{k}"),
            features._trailing_mean("share", k, inp.first).alias(f"share_roll_mean_{k}"),
            F.col(f"item_promo_intensity_mean_{k}"),
        ]
    return panel.select("option_id", "date", *cols)


def volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and share of selling days over the 56 days before each day."""
    inp = Inputs(spark, data_dir)
    return _volume(inp).select("option_id", "date", "vol56", "nz56")


def _volume(inp: Inputs) -> DataFrame:
    return features.volume_stats(inp.y, inp.first)


def demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """high_volume / mid / sparse label per option-day."""
    inp = Inputs(spark, data_dir)
    return features.demand_segments(_volume(inp)).select("option_id", "date", "segment")


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input table: keys, target, categorical and numeric inputs."""
    inp = Inputs(spark, data_dir)
    panel = features.feature_panel(inp.enriched, inp.options, inp.first)
    return panel.select("option_id", "date", "target", *features.CATEGORICAL[1:], *features.NUMERIC)


def direct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct multi-step training labels cut at the origin ``L - 28``."""
    inp = Inputs(spark, data_dir)
    return features.direct_labels(inp.y, inp.first, inp.last - _days(HORIZON), HORIZON)


def segment_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring row counts per horizon step and demand segment."""
    inp = Inputs(spark, data_dir)
    origin = inp.last - _days(HORIZON)
    segs = features.demand_segments(_volume(inp)).select("option_id", "date", "target", "segment")
    labels = features.direct_labels(segs, inp.first, origin, HORIZON, keep=["segment"])
    return training_sets.segment_counts(labels, segs.filter(F.col("date") == F.lit(origin)), HORIZON)


# ------------------------------------------------------- backtest jobs


def backtest_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly backtest origins: 'capped' (up to 10, 56 days of history) and 'fixed' (6)."""
    inp = Inputs(spark, data_dir)
    capped = backtest.backtest_origins(inp.first, inp.last, HORIZON, 10, 56)
    fixed = backtest.backtest_origins(inp.first, inp.last, HORIZON, 6, None)
    rows = [("capped", k, o) for k, o in enumerate(capped)] + [("fixed", k, o) for k, o in enumerate(fixed)]
    return spark.createDataFrame(rows, "style string, k int, origin date")


def split_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout (latest two) and selection origins for each origin style."""
    inp = Inputs(spark, data_dir)
    capped = backtest.split_origins(backtest.backtest_origins(inp.first, inp.last, HORIZON, 10, 56), 2, True)
    fixed = backtest.split_origins(backtest.backtest_origins(inp.first, inp.last, HORIZON, 6, None), 2, False)
    rows = [("capped", o, s) for o, s in capped.items()] + [("fixed", o, s) for o, s in fixed.items()]
    return spark.createDataFrame(rows, "style string, origin date, split string")


def horizon_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon step and weekly bucket of the 28 days after ``L - 28``."""
    inp = Inputs(spark, data_dir)
    origin = inp.last - _days(HORIZON)
    rows = panel.horizon_actuals(inp.y, origin, HORIZON).withColumn("origin", F.lit(origin))
    return backtest.add_horizon_columns(rows).select("option_id", "target_date", "horizon", "bucket")


# --------------------------------------------------------- report jobs


def submission_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template-ordered 28-value baseline forecast arrays, also written as
    one JSON array of ``{option_id, forecast}`` in position order."""
    inp = Inputs(spark, data_dir)
    payload = session.cut_lineage(reports.submission_payload(baseline_option_forecast(inp), inp.template, HORIZON))
    sinks.write_payload(payload, f"{session.output_root(spark, 'submission')}/submission_{sinks.tag_of(inp.last)}.json")
    return payload


def top_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten options with the largest total baseline forecast."""
    return reports.top_options(baseline_option_forecast(Inputs(spark, data_dir)), 10)


# ------------------------------------------------------- ingestion jobs


def _land(spark: SparkSession, name: str, parsed, table: str | None = None) -> DataFrame:
    """Write accepted records (as ``table``, when given) and the rejected
    responses with their reason (the quarantine) under the session's output
    folder; return the accepted records."""
    out = session.output_root(spark, name)
    records = session.cut_lineage(parsed.records)
    if table is not None:
        sinks.write_table(records, f"{out}/{table}")
    sinks.write_table(parsed.rejected, f"{out}/quarantine")
    return records


def ingest_sales_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales records of the landed daily-sales responses; writes them
    as a sales table and quarantines rejected responses and records."""
    return _land(spark, "ingest_sales", responses.sales_records(tables.api_responses(spark, data_dir)), "sales")


def ingest_option_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed option records of the landed option-dimension responses;
    writes them as an options table and quarantines rejected responses."""
    return _land(spark, "ingest_options", responses.option_records(tables.api_responses(spark, data_dir)), "options")


def ingest_item_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed item records (text category ids) of the landed item responses;
    writes them as an items table and quarantines rejected responses."""
    return _land(spark, "ingest_items", responses.item_records(tables.api_responses(spark, data_dir)), "items")


def ingest_event_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event records of the landed event responses; quarantines
    rejected responses."""
    return _land(spark, "ingest_events", responses.event_records(tables.api_responses(spark, data_dir)))


def ingest_template_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered submission-template rows of the landed template responses;
    quarantines rejected responses."""
    return _land(spark, "ingest_template", responses.template_records(tables.api_responses(spark, data_dir)))


def response_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed responses and account for each: how many elements were loaded and how
    many quarantined. Writes a table of records per endpoint, the responses that weren't
    loaded, and the elements that were left out of loaded ones."""
    landed, out = tables.api_responses(spark, data_dir), session.output_root(spark, "response_intake")
    loaded = left_out = None
    for name, read in responses.ENDPOINTS.values():
        parsed = read(landed)
        path = sinks.write_table(parsed.records, f"{out}/{name}")
        ids = spark.read.parquet(path).select("response_id")
        loaded = ids if loaded is None else loaded.unionByName(ids)
        single = parsed.rejected.where("record_pos is not null")
        left_out = single if left_out is None else left_out.unionByName(single)
    sinks.write_table(left_out, f"{out}/quarantined_elements")
    outcomes = session.store_table(responses.response_outcomes(landed), "response_outcomes")
    sinks.write_table(
        outcomes.where("outcome <> 'loaded'").select("response_id", F.col("outcome").alias("reason")), f"{out}/quarantined_responses"
    )
    counts = loaded.groupBy("response_id").agg(F.count(F.lit(1)).cast("int").alias("n_loaded"))
    n_loaded = F.coalesce("n_loaded", F.lit(0))
    return outcomes.join(counts, "response_id", "left").select(
        "response_id", "endpoint", "scenario_name", "outcome", "n_elements", n_loaded.alias("n_loaded"),
        (F.col("n_elements") - n_loaded).alias("n_quarantined"),
    )


def parse_history_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines of the uploaded CSV history files, typed by each file's
    header; rejected files are reported with their reason."""
    return _land(spark, "history_uploads", uploads.parse_history_uploads(tables.history_uploads(spark, data_dir)))


# ------------------------------------------------------------- runs


def baseline_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole baseline run; writes history, forecast and submission under the
    session's output folder and returns the forecast read back from its file."""
    out_dir = session.output_root(spark, "baseline_run")
    result = runs.baseline_run(Inputs(spark, data_dir), out_dir)
    return spark.read.schema("option_id string, target_date date, forecast double").option("header", True).csv(
        result.artifacts["forecast_option_day"]
    )


# ------------------------------------------------------ series model jobs


def ets_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped Holt-Winters forecast per option at the last day, baseline fallback."""
    inp = Inputs(spark, data_dir)
    fc = series_models.ets_forecast(inp.y, OPTION, [inp.last], HORIZON)
    return fc.select("option_id", "target_date", "forecast", "method")


def harmonic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonic (trend, yearly, weekly, holiday) forecast per option at the
    last day, seasonal-mix fallback."""
    inp = Inputs(spark, data_dir)
    fc = series_models.harmonic_forecast(inp.y, OPTION, [inp.last], inp.events, HORIZON)
    return fc.select("option_id", "target_date", "forecast", "method")


def item_topdown_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item baseline and Holt-Winters mean split to options by blended shares."""
    inp = Inputs(spark, data_dir)
    fc = hierarchy.item_topdown_forecast(inp.y, inp.item_history, inp.options, [inp.last], HORIZON)
    return fc.select("option_id", "target_date", "forecast")


def topdown_harmonic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonic forecasts of item and cate2 totals split to their options."""
    inp = Inputs(spark, data_dir)
    parts = []
    for level, col in (("item", "item_id"), ("cate2", "cate2_id")):
        fc = hierarchy.topdown_harmonic_forecast(inp.y, inp.mapping, col, [inp.last], inp.events, HORIZON)
        parts.append(fc.select(F.lit(level).alias("parent_level"), "option_id", "target_date", "forecast"))
    return parts[0].unionByName(parts[1])


def hierarchy_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four hierarchical candidate forecasts at the last day."""
    inp = Inputs(spark, data_dir)
    fc = hierarchy.hierarchy_candidates(inp.y, inp.mapping, [inp.last], inp.events, HORIZON)
    return fc.select("model", "option_id", "target_date", "forecast")


# ------------------------------------------------------- tree model jobs


def _model_rows(inp: Inputs, origin: dt.date):
    panel = session.cut_lineage(features.feature_panel(inp.enriched, inp.options, inp.first))
    keep = list(dict.fromkeys(["option_id", "date", "h", "label", *encoding.CATEGORICAL, *encoding.NUMERIC]))
    train = encoding.training_rows(panel, inp.first, origin, HORIZON).select(*keep)
    score = encoding.scoring_rows(panel, origin, HORIZON).select(*[c for c in keep if c != "label"])
    return panel, train, score


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of the last day's scoring rows (one per step ``h``),
    imputed and one-hot encoded with the statistics of the training rows
    before that day: the length of the encoded vector and its non-zero
    entries as pairs of ``place`` and ``value``. A row has as many of them as
    there are inputs, at most, however many categories there are."""
    inp = Inputs(spark, data_dir)
    _, train, score = _model_rows(inp, inp.last)
    enc = encoding.encode_features(train, score, encoding.CATEGORICAL, [*encoding.NUMERIC, "h"])
    arr = vector_to_array(F.col("features"))
    entries = F.filter(
        F.transform(arr, lambda value, place: F.struct(place.alias("place"), value.alias("value"))), lambda e: e["value"] != 0
    )
    return enc.score.select(
        "option_id",
        "date",
        F.col("h").cast("int").alias("h"),
        "segment",
        F.size(arr).alias("n_inputs"),
        F.size(entries).alias("n_nonzero"),
        entries.alias("features"),
    )


def _direct(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return ensemble_run.ensemble_candidates(inp, [inp.last], RunOptions(), [model]).drop("model")


def direct_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the 28 days after the last one by a forest per demand segment."""
    return _direct(spark, data_dir, "forest")


def direct_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the 28 days after the last one by boosted trees per demand segment."""
    return _direct(spark, data_dir, "boosting")


def segment_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per demand segment, whether the tree models beat the baseline on the last 28 days."""
    inp = Inputs(spark, data_dir)
    return ensemble_run.segment_accuracy(inp, inp.last - _days(HORIZON))


def ensemble_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four candidate forecasts of the ensemble run from the last day."""
    inp = Inputs(spark, data_dir)
    return ensemble_run.ensemble_candidates(inp, [inp.last])


def _tested(spark: SparkSession, data_dir: str) -> ensemble_run.Backtest:
    tested = ensemble_run.rolling_backtest(Inputs(spark, data_dir))
    if tested is None:
        raise ValueError("the history is too short for a backtest")
    return tested


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the four candidates and both blends per origin, split, model and bucket."""
    long = _tested(spark, data_dir).long()
    return ensemble_run.scores_by(long, "bucket")


def backtest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blend weights that the rolling backtest learns, overall and per bucket, with the
    scores of the blend and of each model alone; writes them as JSON too."""
    tested = _tested(spark, data_dir)
    ensemble_run.write_weights(tested, session.output_root(spark, "backtest_weights"))
    scored = tested.long().where((F.col("split") == "selection") & F.col("model").isin(tested.models))
    sums = scored.groupingSets([["model", "bucket"], ["model"]], "model", "bucket").agg(
        weighted_accuracy(F.col("actual"), F.col("forecast")).alias("model_score"),
        F.count(F.lit(1)).alias("n_rows"), F.sum("actual").alias("actual_sum"), F.grouping("bucket").alias("whole"),
    )
    bucket = F.when(F.col("whole") == 1, "all").otherwise(F.col("bucket")).alias("bucket")
    sums = sums.select("model", bucket, "model_score", "n_rows", "actual_sum")
    blends = tested.weights.select("bucket", F.col("score").alias("blend_score"))
    return ensemble_run.model_weights(tested.weights, tested.models).join(sums, ["bucket", "model"]).join(
        F.broadcast(blends), "bucket"
    ).select("bucket", "model", "tenths", "model_score", "blend_score", "n_rows", "actual_sum")


def ensemble_backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of all models per origin and horizon step; publishes the backtest's tables."""
    inp = Inputs(spark, data_dir)
    tested = ensemble_run.rolling_backtest(inp)
    if tested is None:
        raise ValueError("the history is too short for a backtest")
    folder, tag, long = session.output_root(spark, "backtest_report"), sinks.tag_of(inp.last), tested.long()
    run = RunTables(spark, folder)
    run.publish(tag, {
        "history_option_day": inp.y, "backtest_predictions_long": long, "backtest_scores": ensemble_run.scores_by(long),
        "backtest_metrics_by_horizon": ensemble_run.scores_by(long, "horizon"),
        "backtest_metrics_by_bucket": ensemble_run.scores_by(long, "bucket"),
    })
    ensemble_run.write_weights(tested, f"{folder}/{tag}-documents")
    columns = ("origin", "split", "model", "horizon", "score", "n_rows", "actual_sum")
    return run.read(tag, "backtest_metrics_by_horizon").select(*columns)


def published_run_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole ensemble forecast, publish its tables and list what readers find there:
    the rows of each table and the sum of its main value."""
    inp, folder = Inputs(spark, data_dir), session.output_root(spark, "ensemble_run")
    tag = sinks.tag_of(inp.last)
    runs, out = RunTables(spark, folder), None
    for name in ensemble_run.ensemble_run(inp, folder):
        table = runs.read(tag, name)
        value = next(c for c in ("target", "weight", "actual", "actual_sum", "forecast") if c in table.columns)
        if name == "forecast_submission":
            table = table.withColumn(value, F.aggregate(value, F.lit(0.0), lambda total, v: total + v))
        row = table.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias("total"))
        row = row.select(F.lit(tag).alias("run_tag"), F.lit(name).alias("table_name"), "n_rows", "total")
        out = row if out is None else out.unionByName(row)
    return out


def correction_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 corrected variants from each of the six weekly origins."""
    inp = Inputs(spark, data_dir)
    origins = backtest.backtest_origins(inp.first, inp.last, HORIZON, 6, None)
    splits = backtest.split_origins(origins, 2)
    actuals = backtest.horizon_actuals(inp.y, origins, HORIZON).withColumn("split", backtest.split_column(splits))
    akey = ["origin", "option_id", "target_date"]
    bases, _, _ = hierarchical_run.candidate_bases(inp, origins, None, lambda f: f.join(actuals, akey), HORIZON)
    sel = bases["ensemble"].join(actuals, akey).filter(F.col("split") == "selection")
    factors = session.cut_lineage(ensemble.fit_bias(sel, inp.options))
    sweep = hierarchical_run.correction_sweep(bases, inp, origins, factors)
    return sweep.select("model", "option_id", "origin", "target_date", "h", "forecast")


# ----------------------------------------------------------- run jobs


def _scenario_runs(spark: SparkSession, data_dir: str, name: str, run) -> DataFrame:
    parts = []
    out_root = session.output_root(spark, name)
    for scenario, inp in service_inputs.scenario_inputs(tables.api_responses(spark, data_dir)).items():
        result = run(inp, f"{out_root}/{scenario}", tag=f"{scenario}_{sinks.tag_of(inp.last)}")
        parts.append(result.forecast.select(F.lit(scenario).alias("scenario_name"), "option_id", "target_date", "forecast"))
    if not parts:
        return spark.createDataFrame([], "scenario_name string, option_id string, target_date date, forecast double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensemble_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every data scenario of the landed service responses: backtest the four
    candidates, refit at the last day, blend by bucket and publish all tables."""
    folder, out = session.output_root(spark, "ensemble_run"), None
    for scenario, inp in service_inputs.scenario_inputs(tables.api_responses(spark, data_dir)).items():
        tag = f"{scenario}_{sinks.tag_of(inp.last)}"
        ensemble_run.ensemble_run(inp, folder, tag=tag)
        part = RunTables(spark, folder).read(tag, "forecast_option_day").withColumn("scenario_name", F.lit(scenario))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "scenario_name string, option_id string, target_date date, forecast double")
    return out.select("scenario_name", "option_id", "target_date", "forecast")


def hierarchical_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every data scenario of the landed service responses: backtest the
    hierarchical candidates and the 34 variants, select one by the tolerance
    policy and replay it from the last day."""
    return _scenario_runs(
        spark, data_dir, "hierarchy_run", lambda inp, out, tag: hierarchical_run.hierarchy_run(inp, out, HORIZON, tag)
    )


def history_file_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every uploaded history file: the 0.6 baseline + 0.4 forest blend
    from its last day (baseline alone when the forest has too little
    history), with a submission in option id order. All files share one plan."""
    parsed = uploads.parse_history_uploads(tables.history_uploads(spark, data_dir))
    forecast = session.store_table(file_forecasts.forecast_files(parsed.records), "file-forecasts")
    file_forecasts.write_submissions(forecast, session.output_root(spark, "file-submissions"))
    return forecast
