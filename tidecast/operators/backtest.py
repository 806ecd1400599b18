"""Rolling-origin backtests: origins, splits, actuals and candidate alignment.

Origins are a handful of dates (at most the configured count), so they live
on the driver as a list and enter plans as literals; every backtest table is
keyed by ``origin`` so all origins are forecast, joined and scored in one
plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.config import HOLDOUT_ORIGINS, HORIZON
from tidecast.functions.exprs import horizon_bucket


def backtest_origins(
    first: dt.date, last: dt.date, horizon: int = HORIZON, count: int = 10, min_history: int | None = 56
) -> list[dt.date]:
    """Weekly origins ``last - horizon - 7k`` for ``k < count``; with
    ``min_history`` set, only origins at least that many days after ``first``."""
    out = []
    for k in range(count):
        o = last - dt.timedelta(days=horizon + 7 * k)
        if min_history is not None and o < first + dt.timedelta(days=min_history):
            break
        out.append(o)
    return out


def split_origins(origins: Sequence[dt.date], holdout: int = HOLDOUT_ORIGINS, keep_selection: bool = False) -> dict:
    """Map each origin to 'holdout' (the latest ``holdout``) or 'selection'.

    With ``keep_selection`` at least one origin stays in selection.
    """
    ordered = sorted(origins, reverse=True)
    n_hold = holdout
    if keep_selection and len(ordered) <= holdout:
        n_hold = max(len(ordered) - 1, 0)
    return {o: ("holdout" if i < n_hold else "selection") for i, o in enumerate(ordered)}


def split_column(splits: dict):
    """``split`` as a literal CASE over the origin column."""
    expr = None
    for o, s in splits.items():
        cond = F.col("origin") == F.lit(o)
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    return expr


def horizon_actuals(y: DataFrame, origins: Sequence[dt.date], horizon: int = HORIZON) -> DataFrame:
    """Actuals of the ``horizon`` days after every origin:
    ``origin, option_id, target_date, actual`` (days past the history give none)."""
    lo = min(origins)
    hi = max(origins) + dt.timedelta(days=horizon)
    d = F.col("date")
    arr = F.array(*[F.lit(o) for o in origins])
    return (
        y.filter((d > F.lit(lo)) & (d <= F.lit(hi)))
        .withColumn("origin", F.explode(F.filter(arr, lambda o: (d > o) & (d <= F.date_add(o, horizon)))))
        .select("origin", "option_id", F.col("date").alias("target_date"), F.col("target").alias("actual"))
    )


def add_horizon_columns(frame: DataFrame) -> DataFrame:
    """Add ``horizon = target_date - origin`` and its weekly ``bucket``."""
    h = F.datediff(F.col("target_date"), F.col("origin")).cast("int")
    return frame.withColumn("horizon", h).withColumn("bucket", horizon_bucket(F.col("horizon")))


def align_candidates(
    actuals: DataFrame, forecasts: DataFrame, models: Sequence[str], fill_missing: float | None = None
) -> DataFrame:
    """Wide backtest rows: actuals with one ``forecast_<model>`` column per model.

    ``forecasts`` is long (``origin, option_id, target_date, model, forecast``).
    Gaps stay null unless ``fill_missing`` is given.
    """
    keys = ["origin", "option_id", "target_date"]
    wide = forecasts.groupBy(*keys).pivot("model", list(models)).agg(F.first("forecast"))
    for m in models:
        wide = wide.withColumnRenamed(m, f"forecast_{m}")
    out = actuals.join(wide, keys, "left")
    if fill_missing is not None:
        out = out.fillna(fill_missing, subset=[f"forecast_{m}" for m in models])
    return out


def unpivot_predictions(wide: DataFrame, models: Sequence[str], ids: Sequence[str] | None = None) -> DataFrame:
    """Long rows (one per model) with ``horizon`` and ``bucket``."""
    cols = [f"forecast_{m}" for m in models]
    ids = list(ids) if ids is not None else [c for c in wide.columns if c not in cols]
    renamed = wide.select(*ids, *[F.col(c).alias(m) for c, m in zip(cols, models)])
    long = renamed.unpivot(ids, list(models), "model", "forecast")
    if "horizon" not in long.columns:
        long = add_horizon_columns(long)
    return long


def intersect_candidates(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Option-days forecast by every non-empty model, one column per model;
    a model without rows becomes a zero column.  All models empty is an error.

    ``forecasts`` is long (``option_id, target_date, model, forecast``).
    """
    present = {r["model"] for r in forecasts.select("model").distinct().collect()}
    live = [m for m in models if m in present]
    if not live:
        raise ValueError("every candidate model is empty")
    keys = [c for c in forecasts.columns if c not in ("model", "forecast")]
    wide = forecasts.filter(F.col("model").isin(live)).groupBy(*keys).pivot("model", live).agg(F.first("forecast"))
    cond = None
    for m in live:
        c = F.col(m).isNotNull()
        cond = c if cond is None else cond & c
    out = wide.filter(cond)
    for m in models:
        out = out.withColumnRenamed(m, f"forecast_{m}") if m in live else out.withColumn(f"forecast_{m}", F.lit(0.0))
    return out.select(*keys, *[f"forecast_{m}" for m in models])
