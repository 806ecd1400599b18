"""Recursive seasonal mix forecast and its top-down use on hierarchy levels.

``f(d) = max(0, sum w * x(d - lag) / sum w)`` over lags 7, 14 and 28, where
``x`` is the observed series up to the origin followed by the forecasts
already made.  Per series and origin the last 28 observed days are gathered
into a fixed-size array (bounded state per group) and the recursion runs as
an array fold, entirely JVM-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.config import HORIZON, SEASONAL_MIX_LAGS

WINDOW = 28


def origin_windows(history: DataFrame, origins: Sequence[dt.date], days: int) -> DataFrame:
    """Tag each row with every origin whose ``days``-day window ending at the
    origin contains it (a row belongs to at most ``days/7 + 1`` weekly
    origins).  The date filter is on literals, so it prunes the scan."""
    lo = min(origins) - dt.timedelta(days=days)
    hi = max(origins)
    arr = F.array(*[F.lit(o) for o in origins])
    d = F.col("date")
    return (
        history.filter((d > F.lit(lo)) & (d <= F.lit(hi)))
        .withColumn("origin", F.explode(F.filter(arr, lambda o: (d <= o) & (d > F.date_sub(o, days)))))
    )


def last_values(
    history: DataFrame, keys: Sequence[str], origins: Sequence[dt.date], value: str = "target", days: int = WINDOW
) -> DataFrame:
    """Per series and origin: the values of the ``days`` days ending at the
    origin as an array in date order, null-padded in front where the series
    starts later."""
    keys = list(keys)
    tagged = origin_windows(history, origins, days)
    grouped = tagged.groupBy(*keys, "origin").agg(
        F.collect_list(F.struct(F.datediff(F.col("origin"), F.col("date")).alias("age"), F.col(value).alias("v"))).alias("pts")
    )
    # position j (0-based) holds the day origin - (days - 1) + j
    arr = F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)),
        lambda j: F.aggregate(
            F.col("pts"),
            F.lit(None).cast("double"),
            lambda acc, p: F.when(p["age"] == F.lit(days - 1) - j, p["v"]).otherwise(acc),
        ),
    )
    return grouped.select(*keys, "origin", arr.alias("recent"))


def _mix_step(acc: Column, h: Column, lags, window: int) -> Column:
    num = F.lit(0.0)
    den = F.lit(0.0)
    for lag, w in lags:
        v = F.try_element_at(acc, F.lit(window) + h - F.lit(lag))
        num = num + F.when(v.isNotNull(), v * F.lit(w)).otherwise(F.lit(0.0))
        den = den + F.when(v.isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
    observed = F.slice(acc, 1, window)
    mean_obs = F.aggregate(
        observed, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0))
    ) / F.greatest(F.size(F.filter(observed, lambda x: x.isNotNull())), F.lit(1))
    return F.when(den > 0, F.greatest(num / den, F.lit(0.0))).otherwise(mean_obs)


def seasonal_mix_forecast(
    history: DataFrame,
    keys: Sequence[str],
    origins: Sequence[dt.date],
    value: str = "target",
    horizon: int = HORIZON,
    lags=SEASONAL_MIX_LAGS,
) -> DataFrame:
    """Recursive lag-mix forecast for ``h = 1..horizon`` per series and origin.

    Lags whose day falls before the series start do not count and the
    weights renormalise; with none, the forecast is the mean of the last 28
    observed days.  Returns ``keys, origin, target_date, h, forecast``.
    """
    keys = list(keys)
    window = max(WINDOW, max(l for l, _ in lags))
    state = last_values(history, keys, origins, value, window)
    path = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        F.col("recent"),
        lambda acc, h: F.concat(acc, F.array(_mix_step(acc, h, lags, window))),
    )
    fc = state.select(*keys, "origin", F.slice(path, window + 1, horizon).alias("fc"))
    return fc.select(*keys, "origin", F.posexplode("fc").alias("i", "forecast")).select(
        *keys,
        "origin",
        F.date_add(F.col("origin"), F.col("i") + 1).alias("target_date"),
        (F.col("i") + 1).cast("int").alias("h"),
        "forecast",
    )
