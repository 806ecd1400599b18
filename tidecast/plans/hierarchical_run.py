"""The hierarchical forecasting run: top-down and bottom-up candidates, a
blend, 34 corrected variants, a selection policy and the replay of the
chosen recipe at the last day.

Candidates (``hierarchy.hierarchy_candidates``) are forecast from six
weekly origins in one plan keyed by origin.  Their blend (``ensemble``) uses
grid-searched weights learned on the selection origins.  The correction
sweep then derives 34 variants from ``item_prophet`` and ``ensemble``:

* 24 shape corrections: base × strength (0.30, 0.45, 0.60) × level profile
  (off, light, medium, strong), named ``<base>_shape_<s>_level_<profile>``;
* 4 residual corrections of the ensemble, ``ensemble_residual_beta_<b>``;
* 3 short-horizon hybrids, ``hybrid_short_residual_beta_<b>``: the residual
  forecast in week one, a mix with ``item_prophet`` in week two and the
  light 0.30 shape correction of ``item_prophet`` after;
* 3 bias corrections of the ensemble, ``ensemble_bias_<mode>``, with
  factors fitted on the selection origins.

All 39 models are scored per split; the tolerance policy picks one, and the
run recomputes the candidates at the last day and applies that recipe.
A variant is a row of parameters (``Variant``), so the sweep and the
replay run the same code.  The 24 shape corrections run as one plan with
base, strength and profile as key columns (``shape_sweep``), so each
history statistic and each stage's join is done once for all of them; the
hybrids reuse the shape rows of that plan.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import session
from tidecast.config import (
    BIAS_MODES,
    HIERARCHY_MODELS,
    HIERARCHY_ORIGINS,
    HOLDOUT_ORIGINS,
    HORIZON,
    HYBRID_LEVEL_PROFILE,
    HYBRID_RESIDUAL_BETAS,
    HYBRID_SCORE_TOLERANCE,
    HYBRID_SHAPE_STRENGTH,
    LEVEL_PROFILES,
    RESIDUAL_BETAS,
    SHAPE_SCORE_TOLERANCE,
    SHAPE_STRENGTHS,
)
from tidecast.operators import backtest, corrections, ensemble, hierarchy, metrics, reports
from tidecast.plans.inputs import Inputs
from tidecast.sources import sinks

FORECAST = ["option_id", "origin", "target_date", "h", "forecast"]
SHAPE_BASES = ("item_prophet", "ensemble")


@dataclass(frozen=True)
class Variant:
    """One corrected variant: its kind and parameters."""

    name: str
    kind: str
    base: str = "ensemble"
    strength: float | None = None
    profile: str | None = None
    beta: float | None = None
    mode: str | None = None


def shape_name(base: str, strength: float, profile: str) -> str:
    return f"{base}_shape_{strength:.2f}_level_{profile}"


def sweep_variants() -> list[Variant]:
    """The 34 variants of the correction sweep."""
    out = []
    for base in SHAPE_BASES:
        for s in SHAPE_STRENGTHS:
            for p in LEVEL_PROFILES:
                out.append(Variant(shape_name(base, s, p), "shape", base, strength=s, profile=p))
    for b in RESIDUAL_BETAS:
        out.append(Variant(f"ensemble_residual_beta_{b:.1f}", "residual", beta=b))
    for b in HYBRID_RESIDUAL_BETAS:
        out.append(Variant(f"hybrid_short_residual_beta_{b:.1f}", "hybrid", beta=b))
    for m in BIAS_MODES:
        out.append(Variant(f"ensemble_bias_{m}", "bias", mode=m))
    return out


def apply_variant(
    v: Variant,
    bases: dict,
    inp: Inputs,
    origins: Sequence[dt.date],
    bias_factors: DataFrame | None,
    horizon: int = HORIZON,
    hybrid_shape: DataFrame | None = None,
) -> DataFrame:
    """The variant's forecast (``option_id, origin, target_date, h, forecast``)
    from the base forecasts ``bases[model]`` at ``origins``.  A hybrid uses
    ``hybrid_shape`` as its shape part when given."""
    y, mapping = inp.y, inp.mapping
    if v.kind == "shape":
        out = corrections.shape_correction(bases[v.base], y, mapping, origins, v.strength, v.profile)
    elif v.kind == "residual":
        out = corrections.residual_correction(bases["ensemble"], y, origins, v.beta, horizon)
    elif v.kind == "hybrid":
        resid = corrections.residual_correction(bases["ensemble"], y, origins, v.beta, horizon)
        shape = hybrid_shape
        if shape is None:
            shape = corrections.shape_correction(
                bases["item_prophet"], y, mapping, origins, HYBRID_SHAPE_STRENGTH, HYBRID_LEVEL_PROFILE
            )
        out = corrections.horizon_hybrid(resid, bases["item_prophet"], shape)
    elif v.kind == "bias":
        if bias_factors is None:
            raise ValueError("bias variants need fitted factors")
        out = ensemble.apply_bias(bases["ensemble"], bias_factors, inp.options, v.mode)
    else:
        raise ValueError(f"unknown variant kind {v.kind!r}")
    return out.select(*FORECAST)


def shape_sweep(
    bases: dict,
    inp: Inputs,
    origins: Sequence[dt.date],
    names: Sequence[str] = SHAPE_BASES,
    strengths: Sequence[float] = SHAPE_STRENGTHS,
    profiles: Sequence[str] = tuple(LEVEL_PROFILES),
) -> DataFrame:
    """Shape corrections of every base × strength × profile as long rows
    ``model, option_id, origin, target_date, h, forecast``.

    The settings are key columns of one plan: the option shape runs once per
    base and strength, and every later stage once for all settings, so the
    history states are joined once per stage rather than once per variant."""
    rows = None
    for b in names:
        part = bases[b].select(*FORECAST).withColumn("base", F.lit(b))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.withColumn("strength", F.explode(F.array(*[F.lit(float(s)) for s in strengths])))
    shaped = session.cut_lineage(corrections.option_shape(rows, inp.y, origins, F.col("strength")))
    shaped = shaped.withColumn("profile", F.explode(F.array(*[F.lit(p) for p in profiles])))
    out = corrections.reconcile_shaped(
        shaped, inp.y, inp.mapping, origins, F.col("strength"), F.col("profile"), ["base", "strength", "profile"]
    )
    name = F.format_string("%s_shape_%.2f_level_%s", F.col("base"), F.col("strength"), F.col("profile"))
    return out.select(name.alias("model"), *FORECAST)


def residual_sweep(
    forecast: DataFrame, inp: Inputs, origins: Sequence[dt.date], betas: Sequence[float], horizon: int = HORIZON
) -> DataFrame:
    """Residual corrections of ``forecast`` for every beta as rows
    ``beta, option_id, origin, target_date, h, forecast``: one plan with the
    beta as a key column."""
    rows = forecast.select(*FORECAST).withColumn("beta", F.explode(F.array(*[F.lit(float(b)) for b in betas])))
    out = corrections.residual_correction(rows, inp.y, origins, F.col("beta"), horizon, ["beta"])
    return out.select("beta", *FORECAST)


def _named_by_beta(frame: DataFrame, variants: Sequence[Variant]) -> DataFrame:
    """Rows of the variants' betas, named by variant."""
    name = None
    for v in variants:
        hit = F.col("beta") == F.lit(float(v.beta))
        name = F.when(hit, F.lit(v.name)) if name is None else name.when(hit, F.lit(v.name))
    keep = frame.filter(F.col("beta").isin([float(v.beta) for v in variants]))
    return keep.select(name.alias("model"), *FORECAST)


def correction_sweep(
    bases: dict,
    inp: Inputs,
    origins: Sequence[dt.date],
    bias_factors: DataFrame | None,
    variants: Sequence[Variant] | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """All variants as long rows ``model, option_id, origin, target_date, h, forecast``.

    The shape variants (and the shape part of the hybrids) come from one
    stored ``shape_sweep`` over the settings they use, the residual
    variants (and the residual part of the hybrids) from one stored
    ``residual_sweep`` over their betas; each bias variant is stored as it
    is produced.  The variants share history
    statistics (``corrections.shared_statistics``), so the union stays a
    list of stored leaves."""
    variants = list(variants or sweep_variants())
    parts = []
    with corrections.shared_statistics():
        settings = {(v.base, v.strength, v.profile) for v in variants if v.kind == "shape"}
        hybrid = ("item_prophet", HYBRID_SHAPE_STRENGTH, HYBRID_LEVEL_PROFILE)
        if any(v.kind == "hybrid" for v in variants):
            settings.add(hybrid)
        shapes = None
        if settings:
            used = {p for _, _, p in settings}
            shapes = session.cut_lineage(
                shape_sweep(
                    bases, inp, origins,
                    [b for b in SHAPE_BASES if b in {b for b, _, _ in settings}],
                    sorted({s for _, s, _ in settings}),
                    [p for p in LEVEL_PROFILES if p in used],
                )
            )
            names = [v.name for v in variants if v.kind == "shape"]
            if names:
                parts.append(shapes.filter(F.col("model").isin(names)))
        residual = [v for v in variants if v.kind == "residual"]
        hybrids = [v for v in variants if v.kind == "hybrid"]
        betas = sorted({float(v.beta) for v in residual + hybrids})
        if betas:
            resid = session.cut_lineage(residual_sweep(bases["ensemble"], inp, origins, betas, horizon))
            if residual:
                parts.append(_named_by_beta(resid, residual))
            if hybrids:
                hybrid_shape = shapes.filter(F.col("model") == shape_name(*hybrid)).select(*FORECAST)
                mixed = corrections.horizon_hybrid(
                    resid.filter(F.col("beta").isin([float(v.beta) for v in hybrids])),
                    bases["item_prophet"], hybrid_shape, ["beta"],
                )
                parts.append(session.cut_lineage(_named_by_beta(mixed, hybrids)))
        for v in variants:
            if v.kind in ("shape", "residual", "hybrid"):
                continue
            part = apply_variant(v, bases, inp, origins, bias_factors, horizon)
            parts.append(session.cut_lineage(part.withColumn("model", F.lit(v.name))))
    out = None
    for part in parts:
        part = part.select("model", *FORECAST)
        out = part if out is None else out.unionByName(part)
    return out


@dataclass
class HierarchyBacktest:
    splits: dict
    weights: dict
    bias_factors: DataFrame
    long: DataFrame
    leaderboard: DataFrame
    selection: dict


@dataclass
class HierarchyRun:
    forecast: DataFrame
    payload: DataFrame
    backtest: HierarchyBacktest
    artifacts: dict = field(default_factory=dict)


def candidate_bases(
    inp: Inputs, origins: Sequence[dt.date], weights: dict | None, wide_actuals: DataFrame | None, horizon: int
) -> tuple[dict, DataFrame, dict]:
    """Candidate forecasts at ``origins`` keyed by model, plus ``ensemble``.

    With ``weights`` None they are learned on the selection rows of
    ``wide_actuals`` (the candidates aligned to actuals)."""
    models = list(HIERARCHY_MODELS)
    cands = session.cut_lineage(hierarchy.hierarchy_candidates(inp.y, inp.mapping, origins, inp.events, horizon))
    key = ["option_id", "origin", "target_date", "h"]
    wide = cands.groupBy(*key).pivot("model", models).agg(F.first("forecast"))
    for m in models:
        wide = wide.withColumnRenamed(m, f"forecast_{m}") if m in wide.columns else wide.withColumn(
            f"forecast_{m}", F.lit(None).cast("double")
        )
    if weights is None:
        aligned = wide_actuals(wide)
        sel = aligned.filter(F.col("split") == "selection")
        present = [m for m in models if sel.filter(F.col(f"forecast_{m}").isNotNull()).limit(1).count() > 0]
        complete = F.lit(True)
        for m in present:
            complete = complete & F.col(f"forecast_{m}").isNotNull()
        row = ensemble.weight_search(sel.filter(complete), present).first() if present else None
        weights = {m: (int(row[f"w_{m}"]) if row is not None and m in present else 0) for m in models}
    blend = ensemble.blend_forecasts(wide, {m: w / 10.0 for m, w in weights.items()})
    bases = {m: cands.filter(F.col("model") == m).select(*FORECAST) for m in models}
    bases["ensemble"] = session.cut_lineage(blend.select(*key, "forecast").filter(F.col("forecast").isNotNull()))
    return bases, wide, weights


def on_all_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Every model on the same rows, so that scores compare: all actual option-days,
    with 0 where a model has no forecast (such as for options without an item)."""
    key = ["model", "origin", "option_id", "target_date"]
    names = sorted(r["model"] for r in forecasts.select("model").distinct().collect())
    rows = actuals.select("origin", "split", "option_id", "target_date", "actual", F.explode(F.lit(names)).alias("model"))
    return rows.join(forecasts.select(*key, "forecast"), key, "left").select(
        "origin", "split", "option_id", "target_date", "model", "actual",
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
    )


def hierarchy_backtest(
    inp: Inputs, n_origins: int = HIERARCHY_ORIGINS, holdout: int = HOLDOUT_ORIGINS, horizon: int = HORIZON
) -> HierarchyBacktest:
    """Candidates, blend and the 34 variants from every origin, scored per
    split, with the selection record of the tolerance policy."""
    with corrections.shared_statistics():
        return _hierarchy_backtest(inp, n_origins, holdout, horizon)


def _hierarchy_backtest(inp: Inputs, n_origins: int, holdout: int, horizon: int) -> HierarchyBacktest:
    origins = backtest.backtest_origins(inp.first, inp.last, horizon, n_origins, None)
    splits = backtest.split_origins(origins, holdout, keep_selection=False)
    actuals = backtest.horizon_actuals(inp.y, origins, horizon).withColumn("split", backtest.split_column(splits))
    actuals = session.cut_lineage(actuals)
    akey = ["origin", "option_id", "target_date"]

    def with_actuals(frame: DataFrame) -> DataFrame:
        return frame.join(actuals, akey)

    bases, _, weights = candidate_bases(inp, origins, None, with_actuals, horizon)
    ens_rows = with_actuals(bases["ensemble"])
    factors = session.cut_lineage(
        ensemble.fit_bias(ens_rows.filter(F.col("split") == "selection"), inp.options)
    )
    sweep = correction_sweep(bases, inp, origins, factors, horizon=horizon)
    models = None
    for name, frame in bases.items():
        part = frame.withColumn("model", F.lit(name))
        models = part if models is None else models.unionByName(part)
    long = session.cut_lineage(backtest.add_horizon_columns(on_all_actuals(models.unionByName(sweep), actuals)))
    board = session.cut_lineage(reports.model_leaderboard(long))
    pick = reports.select_model(board).first()
    selection = {
        "top_model": pick["top_model"],
        "top_score": pick["top_score"],
        "chosen_model": pick["chosen_model"],
        "chosen_score": pick["chosen_score"],
        "policy": pick["policy"],
        "hybrid_score_tolerance": HYBRID_SCORE_TOLERANCE,
        "shape_score_tolerance": SHAPE_SCORE_TOLERANCE,
        "selection_origins": sorted(o.isoformat() for o, s in splits.items() if s == "selection"),
        "holdout_origins": sorted(o.isoformat() for o, s in splits.items() if s == "holdout"),
        "weights": {m: w / 10.0 for m, w in weights.items()},
    }
    return HierarchyBacktest(splits, weights, factors, long, board, selection)


def replay(inp: Inputs, bt: HierarchyBacktest, horizon: int = HORIZON) -> DataFrame:
    """The chosen model's forecast from the last day: candidates refitted at
    the last day, blended with the backtest weights, then the chosen recipe."""
    name = bt.selection["chosen_model"]
    origins = [inp.last]
    with corrections.shared_statistics():
        bases, _, _ = candidate_bases(inp, origins, bt.weights, None, horizon)
        if name in bases:
            out = bases[name]
        else:
            variant = {v.name: v for v in sweep_variants()}[name]
            out = apply_variant(variant, bases, inp, origins, bt.bias_factors, horizon)
        out = out.select("option_id", "target_date", F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"))
        return session.cut_lineage(out)


def hierarchy_run(inp: Inputs, out_dir: str | None, horizon: int = HORIZON, tag: str | None = None) -> HierarchyRun:
    """Backtest, select, replay and (with ``out_dir``) write the forecast,
    leaderboards, accuracy tables, weights, bias factors, selection record
    and submission."""
    bt = hierarchy_backtest(inp, horizon=horizon)
    forecast = session.cut_lineage(replay(inp, bt, horizon))
    payload = reports.submission_payload(forecast, inp.template, horizon)
    artifacts = {}
    if out_dir is not None:
        tag = tag or sinks.tag_of(inp.last)
        holdout = bt.long.filter(F.col("split") == "holdout")
        chosen = holdout.filter(F.col("model") == bt.selection["chosen_model"])
        tables = {
            "forecast_option_day": forecast,
            "model_leaderboard_by_split": bt.leaderboard,
            "accuracy_by_origin": metrics.backtest_rollups(bt.long),
            "accuracy_by_dimension": metrics.accuracy_by_dimension(holdout, inp.mapping),
            "error_contribution": metrics.error_contribution(chosen, inp.mapping),
        }
        for name, df in tables.items():
            path = sinks.write_csv(df, out_dir, name, tag)
            if path is not None:
                artifacts[name] = path
        spark = inp.spark
        record = spark.createDataFrame([(json.dumps(bt.selection),)], "value string")
        path = f"{out_dir}/selected_model_{tag}.json"
        record.coalesce(1).write.mode("overwrite").text(path)
        artifacts["selected_model"] = path
        artifacts["bias_corrections"] = sinks.write_json_document(
            sinks.bias_document(bt.bias_factors), bt.bias_factors, f"{out_dir}/bias_corrections_{tag}.json"
        )
        artifacts["submission"] = sinks.write_payload(payload, f"{out_dir}/submission_{tag}.json")
    return HierarchyRun(forecast, payload, bt, artifacts)
