"""Per-series statistical forecasters in NumPy.

Each series (an option, item or category total) is one group of at most
one row per calendar day, so a group's size is bounded by the calendar,
not by the sales volume.  All origins of a backtest are fitted inside the
same group, so the history is shuffled once rather than copied per origin.
Series that a model cannot fit (too short, all zero, degenerate or a
failed fit) get the model's fallback, computed as a Spark plan and joined
in; a ``method`` column names what produced each row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import HORIZON
from tidecast.operators import baseline, panel, seasonal, series_kernels

# The kernels only need NumPy: ship them to the workers with the UDFs.
cloudpickle.register_pickle_by_value(series_kernels)

#: Series whose Holt-Winters fits run in one pass; their states fit a processor's cache.
FITTED_TOGETHER = 16


def _out_schema(keys: Sequence[str]) -> str:
    return ", ".join([f"{k} string" for k in keys] + ["origin date", "target_date date", "h int", "forecast double"])


def ets_forecast(
    history: DataFrame,
    keys: Sequence[str],
    origins: Sequence[dt.date],
    horizon: int = HORIZON,
    value: str = "target",
) -> DataFrame:
    """Damped additive Holt-Winters forecast with weekly season per series
    and origin; the baseline forecast where it does not apply (under 28
    days of history, an all-zero series, or a failed fit).

    Returns ``keys, origin, target_date, h, forecast, method``.
    """
    keys = list(keys)
    origin_days = sorted(origins)
    last = max(origin_days)
    series = history.filter(F.col("date") <= F.lit(last)).select(*keys, "date", F.col(value).cast("double").alias("y"))

    holt_winters = series_kernels.damped_holt_winters
    by_day = F.array_sort(F.collect_list(F.struct("date", "y"))).alias("days")
    names = [*keys, "origin", "target_date", "h", "forecast"]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead = np.arange(1, horizon + 1, dtype=np.int32)
        for batch in batches:
            ends = np.cumsum(batch.column("days").value_lengths().to_numpy())[:-1]
            days = batch.column("days").flatten()
            dates = np.split(days.field("date").to_numpy(zero_copy_only=False), ends)
            values = np.split(days.field("y").to_numpy(zero_copy_only=False).astype(float), ends)
            for o in origin_days:
                by_length: dict[int, list[int]] = {}
                for i, known in enumerate(np.searchsorted(d, np.datetime64(o), "right") for d in dates):
                    if known >= 28 and float(values[i][:known].sum()) != 0.0:
                        by_length.setdefault(int(known), []).append(i)
                for known, alike in by_length.items():
                    for first in range(0, len(alike), FITTED_TOGETHER):
                        some = np.array(alike[first : first + FITTED_TOGETHER])
                        found = holt_winters(np.stack([values[i][:known] for i in some]), horizon)
                        fits = ~np.isnan(found[:, 0])
                        series = np.repeat(some[fits], horizon)
                        columns = [batch.column(k).take(pa.array(series)) for k in keys]
                        h = np.tile(ahead, int(fits.sum()))
                        origin = np.full(len(h), np.datetime64(o))
                        yield pa.record_batch([*columns, *map(pa.array, (origin, origin + h, h, found[fits].ravel()))], names=names)

    fitted = series.groupBy(*keys).agg(by_day).mapInArrow(fit, _out_schema(keys))
    state = baseline.baseline_state(history, keys, origin_days, value)
    fallback = baseline.baseline_forecast(state, keys, horizon)
    return _with_fallback(fitted, fallback, keys, "ets", "baseline")


def _with_fallback(fitted: DataFrame, fallback: DataFrame, keys: Sequence[str], name: str, fallback_name: str) -> DataFrame:
    key = [*keys, "origin", "target_date"]
    f = fitted.select(*key, F.col("forecast").alias("_fit"))
    joined = fallback.join(f, key, "left")
    return joined.select(
        *keys,
        "origin",
        "target_date",
        "h",
        F.coalesce(F.col("_fit"), F.col("forecast")).alias("forecast"),
        F.when(F.col("_fit").isNotNull(), F.lit(name)).otherwise(F.lit(fallback_name)).alias("method"),
    )


def holiday_features(events: DataFrame) -> tuple[DataFrame, int]:
    """Per calendar day, the indices of the active holiday-window features
    (one per holiday type and day offset), and the number of features.

    The result is bounded by the calendar (days with an event window)."""
    windows = panel.holiday_windows(events)
    names = windows.select("holiday").distinct()
    ranked = names.select("holiday", (F.dense_rank().over(Window.orderBy("holiday")) - 1).alias("hid"))
    n_offsets = 6
    idx = windows.join(F.broadcast(ranked), "holiday").select(
        F.col("ds").alias("date"), (F.col("hid") * n_offsets + F.col("day_offset") + 3).cast("int").alias("f")
    )
    per_day = idx.groupBy("date").agg(F.array_sort(F.collect_set("f")).alias("hol"))
    return per_day, names.count() * n_offsets


def harmonic_forecast(
    history: DataFrame,
    keys: Sequence[str],
    origins: Sequence[dt.date],
    events: DataFrame,
    horizon: int = HORIZON,
    value: str = "target",
) -> DataFrame:
    """Trend times (1 + yearly + weekly + holiday effects) per series and
    origin, floored at 0; the seasonal mix forecast where the series sum is
    not positive, it has at most two distinct values, or the fit fails.

    Returns ``keys, origin, target_date, h, forecast, method``.
    """
    keys = list(keys)
    origin_days = sorted(origins)
    last = max(origin_days)
    per_day, n_holiday = holiday_features(events)
    observed = history.filter(F.col("date") <= F.lit(last)).select(*keys, "date", F.col(value).cast("double").alias("y"))
    # A row for each day around a holiday.
    holidays = {np.datetime64(row.date): row.hol for row in per_day.collect()}
    future = np.datetime64(last) + np.arange(1, horizon + 1)
    kernels, names = series_kernels, [*keys, "origin", "target_date", "h", "forecast"]

    def designs(dates: np.ndarray) -> list[tuple]:
        """For each origin with a whole horizon: which days train, which are ahead, and their designs."""
        days = dates.astype("datetime64[D]").astype(float)
        design, out = kernels.harmonic_design(days, [holidays.get(d) for d in dates], n_holiday), []
        for o in map(np.datetime64, origin_days):
            train, ahead = dates <= o, (dates > o) & (dates <= o + horizon)
            if train.any() and ahead.sum() == horizon:
                known = days[train], design[train]
                out.append((o, train, dates[ahead], known, (days[ahead], design[ahead]), kernels.design_moments(*known)))
        return out

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found = None, []
        for batch in batches:
            ends = np.cumsum(batch.column("days").value_lengths().to_numpy())[:-1]
            flat = batch.column("days").flatten()
            dates = np.split(flat.field("date").to_numpy(zero_copy_only=False), ends)
            values = np.split(flat.field("y").to_numpy(zero_copy_only=False).astype(float), ends)
            for i, (mine, y) in enumerate(zip(dates, values)):
                # Most series have the same days.
                if seen is None or not np.array_equal(mine, seen):
                    seen, found = mine, designs(np.concatenate([mine, future]))
                for o, train, ahead, (days, design), (ahead_days, ahead_design), moments in found:
                    try:
                        fc = kernels.harmonic_regression(days, y[train[: len(y)]], design, ahead_days, ahead_design, moments)
                    except np.linalg.LinAlgError:
                        fc = None
                    if fc is not None:
                        same = [batch.column(k).take(pa.array([i] * horizon)) for k in keys]
                        h = np.arange(1, horizon + 1, dtype=np.int32)
                        yield pa.record_batch([*same, *map(pa.array, (np.full(horizon, o), ahead, h, fc))], names=names)

    by_day = F.array_sort(F.collect_list(F.struct("date", "y"))).alias("days")
    fitted = observed.groupBy(*keys).agg(by_day).mapInArrow(fit, _out_schema(keys))
    fallback = seasonal.seasonal_mix_forecast(history, keys, origin_days, value, horizon)
    return _with_fallback(fitted, fallback, keys, "harmonic", "seasonal_mix")
