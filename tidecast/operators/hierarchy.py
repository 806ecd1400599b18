"""Hierarchy roll-ups, recent shares and top-down forecasts.

Options roll up to items, items to cate2 and everything to one total.  A
parent-level forecast is pushed down to its children in proportion to
their recent sales.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.config import HORIZON
from tidecast.operators import baseline, seasonal, series_models


def hierarchy_rollup(y: DataFrame, mapping: DataFrame) -> DataFrame:
    """Daily totals per item, per cate2 and overall as ``level, key, date, total``.

    One aggregation over grouping sets; options with a null item or cate2
    are left out of that level only.
    """
    joined = y.join(mapping.select("option_id", "item_id", "cate2_id"), "option_id", "left")
    agg = joined.groupingSets(
        [["item_id", "date"], ["cate2_id", "date"], ["date"]], "item_id", "cate2_id", "date"
    ).agg(F.sum("target").alias("total"), F.grouping_id().alias("gid"))
    # grouping_id bits: item_id (4), cate2_id (2), date (1); a set bit means "not grouped"
    level = F.when(F.col("gid") == 2, F.lit("item")).when(F.col("gid") == 4, F.lit("cate2")).otherwise(F.lit("total"))
    key = F.when(F.col("gid") == 2, F.col("item_id")).when(F.col("gid") == 4, F.col("cate2_id")).otherwise(F.lit("total"))
    return agg.select(level.alias("level"), key.alias("key"), "date", "total").filter(F.col("key").isNotNull())


def window_sums(y: DataFrame, origin: dt.date, days: int, value: str = "target") -> DataFrame:
    """Per option: the sum of ``value`` over the ``days`` days ending at ``origin``."""
    d = F.col("date")
    lo = origin - dt.timedelta(days=days)
    return (
        y.filter((d > F.lit(lo)) & (d <= F.lit(origin)))
        .groupBy("option_id")
        .agg(F.sum(value).alias("recent"))
    )


def recent_shares(y: DataFrame, mapping: DataFrame, origin: dt.date, days: int = 28) -> DataFrame:
    """Child's share of its parent over the last ``days`` days, for option in
    item and item in cate2: ``parent_level, parent, child, share``."""
    sums = mapping.join(window_sums(y, origin, days), "option_id", "left").select(
        "option_id", "item_id", "cate2_id", F.coalesce("recent", F.lit(0.0)).alias("recent")
    )
    items = sums.filter(F.col("item_id").isNotNull())
    option_level = items.select(
        F.lit("item").alias("parent_level"),
        F.col("item_id").alias("parent"),
        F.col("option_id").alias("child"),
        F.col("recent").alias("child_sum"),
    )
    item_level = (
        items.filter(F.col("cate2_id").isNotNull())
        .groupBy("cate2_id", "item_id")
        .agg(F.sum("recent").alias("child_sum"))
        .select(
            F.lit("cate2").alias("parent_level"),
            F.col("cate2_id").alias("parent"),
            F.col("item_id").alias("child"),
            "child_sum",
        )
    )
    pairs = option_level.unionByName(item_level)
    parent_sum = pairs.groupBy("parent_level", "parent").agg(F.sum("child_sum").alias("parent_sum"))
    return pairs.join(parent_sum, ["parent_level", "parent"]).select(
        "parent_level",
        "parent",
        "child",
        F.when(F.col("parent_sum") > 0, F.col("child_sum") / F.col("parent_sum")).otherwise(F.lit(0.0)).alias("share"),
    )


def blended_shares(y: DataFrame, options: DataFrame, origin: dt.date) -> DataFrame:
    """Option share of its item from ``0.7 * sum28 + 0.3 * sum84 + 1e-6``."""
    d = F.col("date")
    lo = origin - dt.timedelta(days=84)
    sums = (
        y.filter((d > F.lit(lo)) & (d <= F.lit(origin)))
        .groupBy("option_id")
        .agg(
            F.sum(F.when(d > F.lit(origin - dt.timedelta(days=28)), F.col("target")).otherwise(F.lit(0.0))).alias("s28"),
            F.sum("target").alias("s84"),
        )
    )
    base = options.filter(F.col("item_id").isNotNull()).select("option_id", "item_id").join(sums, "option_id", "left")
    b = F.lit(0.7) * F.coalesce("s28", F.lit(0.0)) + F.lit(0.3) * F.coalesce("s84", F.lit(0.0)) + F.lit(1e-6)
    with_b = base.select("option_id", "item_id", b.alias("b"))
    totals = with_b.groupBy("item_id").agg(F.sum("b").alias("item_b"))
    return with_b.join(totals, "item_id").select("option_id", "item_id", (F.col("b") / F.col("item_b")).alias("share"))


def parent_series(y: DataFrame, links: DataFrame, parent_col: str) -> DataFrame:
    """Daily sum of the children's history per parent (``parent_col, date, target``)."""
    return (
        y.join(links.filter(F.col(parent_col).isNotNull()).select("option_id", parent_col), "option_id")
        .groupBy(parent_col, "date")
        .agg(F.sum("target").alias("target"))
    )


def child_shares(
    y: DataFrame, links: DataFrame, parent_col: str, origins: Sequence[dt.date], days: int = 28
) -> DataFrame:
    """Per origin, each option's share of its parent over the ``days`` days
    ending at the origin; 0 unless the parent's sum is positive."""
    linked = links.filter(F.col(parent_col).isNotNull()).select("option_id", parent_col)
    tagged = seasonal.origin_windows(y, origins, days)
    sums = tagged.groupBy("option_id", "origin").agg(F.sum("target").alias("child_sum"))
    full = linked.join(sums, "option_id", "left").select(
        "option_id", parent_col, "origin", F.coalesce("child_sum", F.lit(0.0)).alias("child_sum")
    ).filter(F.col("origin").isNotNull())
    parent = full.groupBy(parent_col, "origin").agg(F.sum("child_sum").alias("parent_sum"))
    return full.join(parent, [parent_col, "origin"]).select(
        "option_id",
        parent_col,
        "origin",
        F.when(F.col("parent_sum") > 0, F.col("child_sum") / F.col("parent_sum")).otherwise(F.lit(0.0)).alias("share"),
    )


def topdown_forecast(
    parent_forecast: DataFrame, shares: DataFrame, parent_col: str
) -> DataFrame:
    """Split a parent forecast (``parent_col, origin, target_date, h, forecast``)
    to options by ``shares`` (``option_id, parent_col, origin, share``)."""
    return parent_forecast.join(shares, [parent_col, "origin"]).select(
        "option_id",
        "origin",
        "target_date",
        "h",
        (F.col("forecast") * F.col("share")).alias("forecast"),
    )


def topdown_mix_forecast(
    y: DataFrame, links: DataFrame, parent_col: str, origins: Sequence[dt.date], horizon: int = HORIZON
) -> DataFrame:
    """Seasonal mix forecast of the parent series split to options by recent shares."""
    series = parent_series(y, links, parent_col)
    parent_fc = seasonal.seasonal_mix_forecast(series, [parent_col], origins, "target", horizon)
    return topdown_forecast(parent_fc, child_shares(y, links, parent_col, origins), parent_col)


def blended_shares_at(y: DataFrame, options: DataFrame, origins: Sequence[dt.date]) -> DataFrame:
    """``blended_shares`` for several origins at once: ``option_id, item_id, origin, share``.

    Each history row is tagged with the origins whose 84-day window holds
    it (at most 13 weekly origins), so one aggregation serves every origin.
    """
    tagged = seasonal.origin_windows(y, origins, 84)
    d = F.col("date")
    sums = tagged.groupBy("option_id", "origin").agg(
        F.sum(F.when(d > F.date_sub(F.col("origin"), 28), F.col("target")).otherwise(F.lit(0.0))).alias("s28"),
        F.sum("target").alias("s84"),
    )
    linked = options.filter(F.col("item_id").isNotNull()).select("option_id", "item_id")
    spine = linked.withColumn("origin", F.explode(F.array(*[F.lit(o) for o in origins])))
    base = spine.join(sums, ["option_id", "origin"], "left")
    b = F.lit(0.7) * F.coalesce("s28", F.lit(0.0)) + F.lit(0.3) * F.coalesce("s84", F.lit(0.0)) + F.lit(1e-6)
    with_b = base.select("option_id", "item_id", "origin", b.alias("b"))
    totals = with_b.groupBy("item_id", "origin").agg(F.sum("b").alias("item_b"))
    return with_b.join(totals, ["item_id", "origin"]).select(
        "option_id", "item_id", "origin", (F.col("b") / F.col("item_b")).alias("share")
    )


def item_topdown_forecast(
    y: DataFrame, series: DataFrame, options: DataFrame, origins: Sequence[dt.date], horizon: int = HORIZON
) -> DataFrame:
    """Item totals (``series``) forecast by the mean of the baseline and the damped
    Holt-Winters model, split to options by blended recent shares."""
    base = baseline.baseline_forecast(baseline.baseline_state(series, ["item_id"], origins), ["item_id"], horizon)
    ets = series_models.ets_forecast(series, ["item_id"], origins, horizon)
    key = ["item_id", "origin", "target_date"]
    item_fc = base.join(ets.select(*key, F.col("forecast").alias("_ets")), key).select(
        *key, "h", (F.lit(0.5) * F.col("forecast") + F.lit(0.5) * F.col("_ets")).alias("forecast")
    )
    return topdown_forecast(item_fc, blended_shares_at(y, options, origins), "item_id")


def topdown_harmonic_forecast(
    y: DataFrame,
    links: DataFrame,
    parent_col: str,
    origins: Sequence[dt.date],
    events: DataFrame,
    horizon: int = HORIZON,
) -> DataFrame:
    """Harmonic forecast of the parent totals split to options by recent shares."""
    series = parent_series(y, links, parent_col)
    parent_fc = series_models.harmonic_forecast(series, [parent_col], origins, events, horizon)
    return topdown_forecast(parent_fc, child_shares(y, links, parent_col, origins), parent_col)


HIERARCHY_MODELS = ("cate2_prophet", "item_prophet", "cate2_mix", "bottomup_mix")


def hierarchy_candidates(
    y: DataFrame, mapping: DataFrame, origins: Sequence[dt.date], events: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """The four hierarchical candidates as long rows with a ``model`` column:
    harmonic top-down from cate2 and from item, seasonal-mix top-down from
    cate2, and the bottom-up seasonal mix per option."""
    cols = ["option_id", "origin", "target_date", "h", "forecast"]
    parts = {
        "cate2_prophet": topdown_harmonic_forecast(y, mapping, "cate2_id", origins, events, horizon),
        "item_prophet": topdown_harmonic_forecast(y, mapping, "item_id", origins, events, horizon),
        "cate2_mix": topdown_mix_forecast(y, mapping, "cate2_id", origins, horizon),
        "bottomup_mix": seasonal.seasonal_mix_forecast(y, ["option_id"], origins, "target", horizon),
    }
    out = None
    for name, df in parts.items():
        part = df.select(*cols).withColumn("model", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out
