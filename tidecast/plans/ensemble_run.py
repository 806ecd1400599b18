"""The ensemble forecast: four candidate models, a rolling backtest that learns how to
blend them, and the blended forecast from the last day.

The candidates are the weekday baseline, a forest and boosted trees with a model per demand
segment, and the item-level top-down model. All origins are forecast in one plan per model.
Every model is scored on the same rows: each catalogue option on each of the 28 days after
each origin, where a missing forecast counts as 0.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import session
from tidecast.config import HORIZON_BUCKETS, RunOptions
from tidecast.functions.exprs import weighted_accuracy
from tidecast.operators import backtest, baseline, direct_trees, ensemble, features, hierarchy, reports
from tidecast.plans.inputs import Inputs
from tidecast.sources import sinks
from tidecast.sources.run_tables import RunTables

OPTION = ["option_id"]
FORECAST_COLUMNS = ["model", "option_id", "origin", "target_date", "h", "forecast"]
BLENDS = ("ensemble", "bucket_ensemble")
BACKTEST_KEYS = ["origin", "split", "option_id", "target_date", "horizon", "bucket", "actual"]


def tree_data(inp: Inputs, origins: Sequence[dt.date]) -> direct_trees.TrainingData | None:
    """Training data of the tree models for all ``origins``."""
    panel = features.feature_panel(inp.enriched, inp.options, inp.first)
    return direct_trees.training_data(panel.where(F.col("date") <= F.lit(max(origins))), inp.first, origins)


def tree_forecasts(data: direct_trees.TrainingData, opts: RunOptions, models: Sequence[str]) -> dict[str, DataFrame]:
    """The forecasts of the wanted tree models by name."""
    out = {}
    if "forest" in models:
        out["forest"] = direct_trees.forest_forecast(data, opts.forest_trees)
    if "boosting" in models:
        out["boosting"] = direct_trees.boosted_forecast(data, direct_trees.Boosting(rounds=opts.boost_rounds))
    return out


def ensemble_candidates(
    inp: Inputs, origins: Sequence[dt.date], opts: RunOptions = RunOptions(), models: Sequence[str] | None = None
) -> DataFrame:
    """Forecasts of the chosen models (default: all) from every origin, as long rows
    ``model, option_id, origin, target_date, h, forecast``.

    With too little history for any training row, the tree models have no rows.
    """
    models = list(models if models is not None else opts.models)
    parts = {}
    if "baseline" in models:
        state = baseline.baseline_state(inp.y, OPTION, origins)
        parts["baseline"] = baseline.baseline_forecast(state, OPTION, opts.horizon)
    if "item_topdown" in models:
        parts["item_topdown"] = hierarchy.item_topdown_forecast(
            inp.y, inp.item_history, inp.options, origins, opts.horizon
        )
    if {"forest", "boosting"} & set(models) and min(origins) > inp.first + dt.timedelta(days=57):
        data = tree_data(inp, origins)
        if data is not None:
            parts |= tree_forecasts(data, opts, models)
    out = None
    for model, part in parts.items():
        part = part.withColumn("model", F.lit(model)).select(*FORECAST_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


@dataclass
class Backtest:
    """What a rolling backtest produces: ``rows`` with the forecast of each candidate and blend
    as ``forecast_<model>``, and ``weights`` with a row per bucket ('all' for all rows)."""

    rows: DataFrame
    weights: DataFrame
    models: list[str]

    def long(self) -> DataFrame:
        """A row for each model and backtest row."""
        return backtest.unpivot_predictions(self.rows, [*self.models, *BLENDS], BACKTEST_KEYS)


def weights_from(rows: DataFrame, models: Sequence[str]) -> DataFrame:
    """The best weights in tenths on the selection rows: ``bucket, w_<model>, score``."""
    selection = rows.where("split = 'selection'")
    overall = ensemble.weight_search(selection, models).select(F.lit("all").alias("bucket"), "*")
    return overall.unionByName(ensemble.weight_search(selection, models, ["bucket"]))


def _weighted(weights: dict, bucket: str, models: Sequence[str]):
    return sum((F.col(f"forecast_{m}") * F.lit(weights[bucket][f"w_{m}"] / 10.0) for m in models), F.lit(0.0))


def by_bucket(weights: DataFrame) -> dict:
    """The weight table, which has at most a row per bucket, by bucket."""
    return {row.bucket: row.asDict() for row in weights.collect()}


def bucket_blend(weights: dict, models: Sequence[str]):
    """The blend of a row's candidates by the weights of its bucket, else the overall ones."""
    out = _weighted(weights, "all", models)
    for _, _, bucket in HORIZON_BUCKETS:
        if bucket in weights:
            out = F.when(F.col("bucket") == bucket, _weighted(weights, bucket, models)).otherwise(out)
    return out


def rolling_backtest(inp: Inputs, opts: RunOptions = RunOptions()) -> Backtest | None:
    """Forecast from weekly origins, learn weights on the selection origins and blend.

    None without an origin that has enough history. Finished stages are recorded in the
    session's output folder for these inputs and settings: a backtest that stopped goes on
    where it was, and a finished one isn't run again until an input row changes.
    """
    origins = backtest.backtest_origins(inp.first, inp.last, opts.horizon, opts.backtest_origins, 56)
    if not origins:
        return None
    runs = RunTables(inp.spark, f"{session.output_base(inp.spark)}/backtests")
    tag = f"{inp.fingerprint}-{zlib.crc32(repr(opts).encode()):08x}"
    models = list(opts.models)
    splits = backtest.split_origins(origins, opts.holdout_origins, keep_selection=True)

    def aligned() -> DataFrame:
        actuals = backtest.horizon_actuals(inp.y, origins, opts.horizon).withColumn("split", backtest.split_column(splits))
        forecasts = ensemble_candidates(inp, origins, opts)
        return backtest.add_horizon_columns(backtest.align_candidates(actuals, forecasts, models, fill_missing=0.0))

    rows = runs.stage(tag, "aligned", aligned)
    weights = runs.stage(tag, "weights", lambda: weights_from(rows, models))
    found = by_bucket(weights)
    blends = (_weighted(found, "all", models), bucket_blend(found, models))
    return Backtest(rows.withColumns({f"forecast_{name}": b for name, b in zip(BLENDS, blends)}), weights, models)


def model_weights(weights: DataFrame, models: Sequence[str]) -> DataFrame:
    """The weight table as a row per bucket and model: ``bucket, model, tenths``."""
    named = weights.select("bucket", *[F.col(f"w_{m}").alias(m) for m in models])
    return named.unpivot(["bucket"], list(models), "model", "tenths")


def scores_by(long: DataFrame, *keys: str) -> DataFrame:
    """Accuracy per model and ``keys`` for each origin, and for all origins of a split together
    (origin 'ALL_SELECTION' or 'ALL_HOLDOUT')."""
    base = ["split", "model", *keys]
    found = long.groupingSets([["origin", *base], base], "origin", *base).agg(
        weighted_accuracy(F.col("actual"), F.col("forecast")).alias("score"),
        F.count(F.lit(1)).alias("n_rows"), F.sum("actual").alias("actual_sum"), F.grouping("origin").alias("pooled"),
    )
    pooled = F.concat(F.lit("ALL_"), F.upper("split"))
    origin = F.when(F.col("pooled") == 1, pooled).otherwise(F.date_format("origin", "yyyy-MM-dd"))
    return found.select(origin.alias("origin"), *base, "score", "n_rows", "actual_sum")


def final_blend(
    cands: DataFrame, bucket_weights: DataFrame | None, weights: dict, models: Sequence[str], horizon: int
) -> DataFrame:
    """Blend candidates of one origin with the bucket weights (global ones for a bucket without
    its own), over the models that forecast each row; where no weighted model has a forecast
    the baseline is used."""
    wide = cands.groupBy("option_id", "origin", "target_date", "h").pivot("model", list(models)).agg(F.first("forecast"))
    for m in models:
        wide = wide.withColumnRenamed(m, f"forecast_{m}") if m in wide.columns else wide.withColumn(
            f"forecast_{m}", F.lit(None).cast("double")
        )
    wide = backtest.add_horizon_columns(wide)
    if bucket_weights is None:
        bucket_weights = wide.sparkSession.createDataFrame([], "bucket string, " + ", ".join(f"w_{m} int" for m in models))
    blended = ensemble.bucket_blend(wide, bucket_weights, weights, models)
    fallback = F.col("forecast_baseline") if "baseline" in models else F.lit(0.0)
    value = F.coalesce("forecast", fallback, F.lit(0.0))
    return blended.select("option_id", "target_date", F.greatest(value, F.lit(0.0)).alias("forecast"))


def ensemble_run(inp: Inputs, folder: str, opts: RunOptions = RunOptions(), tag: str | None = None) -> list[str]:
    """Backtest, refit at the last day, blend by bucket weights and publish all tables.

    Options that a candidate can't forecast have no row in ``forecast_option_day`` and zeros
    in the submission. Returns the names of the published tables in ``folder``, from which
    :class:`RunTables` reads them by ``tag`` (default: the last day as yyyyMMdd). The
    submission and the weights are also written as JSON documents. A run that stopped goes
    on after its last finished stage if it gets the same folder and tag.
    """
    runs, tag, models = RunTables(inp.spark, folder), tag or sinks.tag_of(inp.last), list(opts.models)
    tested = rolling_backtest(inp, opts)
    candidates = runs.stage(tag, "candidates", lambda: ensemble_candidates(inp, [inp.last], opts))
    if tested is None:
        weights = {"all": {f"w_{m}": int(round(10 * opts.blend.get(m, 0.0))) for m in models}}
        forecast = final_blend(candidates, None, {m: weights["all"][f"w_{m}"] for m in models}, models, opts.horizon)
    else:
        wide = backtest.add_horizon_columns(
            backtest.intersect_candidates(candidates.select("option_id", "origin", "target_date", "model", "forecast"), models)
        )
        blend = F.greatest(bucket_blend(by_bucket(tested.weights), models), F.lit(0.0))
        forecast = wide.select("option_id", "target_date", blend.alias("forecast"))
    forecast = runs.stage(tag, "forecast", lambda: forecast)
    submission = reports.submission_payload(forecast, inp.template, opts.horizon)
    tables = {"history_option_day": inp.y, "forecast_option_day": forecast, "forecast_submission": submission}
    if tested is not None:
        weights = model_weights(tested.weights, models).select("bucket", "model", (F.col("tenths") / 10).alias("weight"))
        long = tested.long()
        tables |= {
            "selected_weights": weights.where("bucket = 'all'"), "selected_weights_by_bucket": weights.where("bucket <> 'all'"),
            "backtest_predictions_long": long, "backtest_scores": scores_by(long),
            "backtest_metrics_by_horizon": scores_by(long, "horizon"), "backtest_metrics_by_bucket": scores_by(long, "bucket"),
        }
        write_weights(tested, f"{folder}/{tag}-documents")
    sinks.write_payload(submission, f"{folder}/{tag}-documents/submission.json")
    return runs.publish(tag, tables)


def segment_accuracy(inp: Inputs, origin: dt.date, opts: RunOptions = RunOptions()) -> DataFrame:
    """How the forest and the boosted trees of each demand segment do on the days after
    ``origin``, beside the baseline: a row per ``learner`` and ``segment``."""
    data = tree_data(inp, [origin])
    if data is None:
        raise ValueError(f"no training rows before {origin}")
    learners = tree_forecasts(data, opts, ("forest", "boosting"))
    state = baseline.baseline_state(inp.y, OPTION, [origin])
    keys = ["option_id", "target_date"]
    rows = (
        backtest.horizon_actuals(inp.y, [origin], opts.horizon)
        .join(data.scoring.select("option_id", "segment"), "option_id")
        .join(baseline.baseline_forecast(state, OPTION, opts.horizon).select(*keys, F.col("forecast").alias("base")), keys, "left")
    )
    long = None
    for name, forecast in learners.items():
        part = rows.join(forecast.select(*keys, "forecast"), keys, "left").withColumn("learner", F.lit(name))
        long = part if long is None else long.unionByName(part)
    actual = F.col("actual")
    return long.groupBy("learner", "segment").agg(
        F.count_distinct("option_id").alias("n_options"), F.sum("actual").alias("actual_sum"),
        F.sum("forecast").alias("forecast_sum"), weighted_accuracy(actual, F.col("forecast")).alias("score"),
        weighted_accuracy(actual, F.coalesce("base", F.lit(0.0))).alias("baseline_score"),
    )


def write_weights(tested: Backtest, folder: str) -> None:
    """Both sets of weights as JSON: ``{model: weight}`` and ``{bucket: {model: weight}}``."""
    sinks.write_weights(tested.weights.where("bucket = 'all'"), tested.models, f"{folder}/weights.json")
    sinks.write_bucket_weights(tested.weights.where("bucket <> 'all'"), tested.models, f"{folder}/bucket_weights.json")


@dataclass
class BlendRun:
    forecast: DataFrame
    payload: DataFrame
    artifacts: dict = field(default_factory=dict)


def blend_run(inp: Inputs, out_dir: str | None, opts: RunOptions = RunOptions(), tag: str | None = None) -> BlendRun:
    """Forecast without a backtest: the default blend (0.6 baseline, 0.4
    forest) of models refitted at the last day, renormalised over the
    models that produce a forecast."""
    models = list(opts.models)
    weights = {m: int(round(10 * opts.blend.get(m, 0.0))) for m in models}
    refit = [m for m in models if weights[m] > 0 or m == "baseline"]
    cands = ensemble_candidates(inp, [inp.last], opts, refit)
    forecast = session.cut_lineage(final_blend(cands, None, weights, models, opts.horizon))
    payload = reports.submission_payload(forecast, inp.template, opts.horizon)
    artifacts = {}
    if out_dir is not None:
        tag = tag or sinks.tag_of(inp.last)
        for name, df in {"history_option_day": inp.y, "forecast_option_day": forecast}.items():
            path = sinks.write_csv(df, out_dir, name, tag)
            if path is not None:
                artifacts[name] = path
        artifacts["submission"] = sinks.write_payload(payload, f"{out_dir}/submission_{tag}.json")
    return BlendRun(forecast, payload, artifacts)
