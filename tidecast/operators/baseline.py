"""Weekday-aware level-and-trend baseline forecast.

For every series and origin ``o`` the trailing statistics (7/14/28/56-day
means, trend, share of selling days) and the weekday profile come out of a
single grouped aggregation: each origin contributes conditional aggregate
columns on literal dates, so no history row is duplicated per origin and
one shuffle keyed by the series serves every origin.  The forecast then
expands each (series, origin) row into its horizon days without a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.config import HORIZON
from tidecast.functions.exprs import clip

TRAILING_COLUMNS = ("r7", "r28", "r56", "level", "trend", "nz")


def _window(date: Column, o: dt.date, days: int, end_offset: int = 0) -> Column:
    """``date`` within the ``days`` days ending ``end_offset`` days before ``o``."""
    end = o - dt.timedelta(days=end_offset)
    return (date > F.lit(end - dt.timedelta(days=days))) & (date <= F.lit(end))


def _origin_aggregates(y: Column, date: Column, o: dt.date, i: int) -> list[Column]:
    upto = date <= F.lit(o)
    cols = [
        F.count(F.when(upto, F.lit(1))).alias(f"n__{i}"),
        F.avg(F.when(upto, y)).alias(f"mean_all__{i}"),
        F.avg(F.when(_window(date, o, 7), y)).alias(f"m7__{i}"),
        F.avg(F.when(_window(date, o, 14), y)).alias(f"m14__{i}"),
        F.avg(F.when(_window(date, o, 28), y)).alias(f"m28__{i}"),
        F.avg(F.when(_window(date, o, 56), y)).alias(f"m56__{i}"),
        F.avg(F.when(_window(date, o, 14, 14), y)).alias(f"p14__{i}"),
        F.avg(F.when(_window(date, o, 56), F.when(y > 0, F.lit(1.0)).otherwise(F.lit(0.0)))).alias(f"nz__{i}"),
    ]
    dow = F.weekday(date)
    for d in range(7):
        cols.append(F.count(F.when(upto & (dow == d), F.lit(1))).alias(f"c{d}__{i}"))
        cols.append(F.avg(F.when(_window(date, o, 56) & (dow == d), y)).alias(f"w{d}__{i}"))
    return cols


def _stat_fields(i: int) -> list[str]:
    names = ["n", "mean_all", "m7", "m14", "m28", "m56", "p14", "nz"]
    for d in range(7):
        names += [f"c{d}", f"w{d}"]
    return [f"{n}__{i}" for n in names]


def baseline_state(
    history: DataFrame, keys: Sequence[str], origins: Sequence[dt.date], value: str = "target"
) -> DataFrame:
    """Trailing level, trend and weekday profile per series and origin.

    Returns ``keys, origin, r7, r28, r56, level, trend, nz, mean_all, profile``
    where ``profile`` is an array of 7 values indexed by weekday (Monday 0).
    Series with no day on or before an origin give no row for it.
    """
    keys = list(keys)
    y, date = F.col(value), F.col("date")
    last_origin = max(origins)
    aggs = []
    for i, o in enumerate(origins):
        aggs += _origin_aggregates(y, date, o, i)
    wide = history.filter(date <= F.lit(last_origin)).groupBy(*keys).agg(*aggs)

    per_origin = []
    for i, o in enumerate(origins):
        fields = [F.lit(o).alias("origin")] + [F.col(c).alias(c.split("__")[0]) for c in _stat_fields(i)]
        per_origin.append(F.struct(*fields))
    long = wide.select(*keys, F.explode(F.array(*per_origin)).alias("s")).select(*keys, "s.*")
    long = long.filter(F.col("n") > 0)

    n = F.col("n")
    r7, r28 = F.col("m7"), F.col("m28")
    r56 = F.when(n >= 56, F.col("m56")).otherwise(r28)
    last14 = F.when(n >= 14, F.col("m14")).otherwise(r7)
    prev14 = F.when(n >= 28, F.col("p14")).otherwise(last14)
    level = F.lit(0.55) * r7 + F.lit(0.30) * r28 + F.lit(0.15) * r56
    trend = clip((last14 + 1.0) / (prev14 + 1.0), 0.7, 1.35)
    staged = long.select(
        *keys,
        "origin",
        "n",
        "mean_all",
        r7.alias("r7"),
        r28.alias("r28"),
        r56.alias("r56"),
        level.alias("level"),
        trend.alias("trend"),
        F.col("nz"),
        *[F.col(f"c{d}") for d in range(7)],
        *[F.col(f"w{d}") for d in range(7)],
    )
    fallback = F.greatest(F.col("mean_all"), F.col("level"), F.lit(0.0))
    profile = []
    for d in range(7):
        c = F.col(f"c{d}")
        s = F.least(c / 6.0, F.lit(1.0))
        p = F.when(c == 0, F.greatest(F.col("level"), F.lit(0.0))).otherwise(
            s * F.col(f"w{d}") + (F.lit(1.0) - s) * fallback
        )
        profile.append(p)
    return staged.select(*keys, "origin", *TRAILING_COLUMNS, "mean_all", F.array(*profile).alias("profile"))


def weekday_profile(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series, origin and weekday with its profile value."""
    return state.select(*keys, "origin", F.posexplode("profile").alias("dow", "profile")).select(
        *keys, "origin", F.col("dow").cast("int").alias("dow"), "profile"
    )


def baseline_forecast(state: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """``f(h) = level * clip(profile[dow] / max(r28, 1e-6), 0.35, 2.8) * ramp(h)``,
    damped for sparse series and floored at 0, for ``h = 1..horizon``."""
    keys = list(keys)
    h = F.col("h")
    target_date = F.date_add(F.col("origin"), h)
    expanded = state.select(
        *keys, "origin", "level", "r28", "trend", "nz", "profile", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    ).withColumn("target_date", target_date)
    p = F.element_at(F.col("profile"), F.weekday(F.col("target_date")) + 1)
    ratio = clip(p / F.greatest(F.col("r28"), F.lit(1e-6)), 0.35, 2.8)
    ramp = F.lit(1.0) + (F.col("trend") - 1.0) * F.least(h / 14.0, F.lit(1.0))
    f = F.col("level") * ratio * ramp
    damp = F.when(F.col("nz") < 0.25, F.greatest(F.col("nz") / 0.25, F.lit(0.4))).otherwise(F.lit(1.0))
    return expanded.select(
        *keys, "origin", "target_date", h.cast("int").alias("h"), F.greatest(f * damp, F.lit(0.0)).alias("forecast")
    )
