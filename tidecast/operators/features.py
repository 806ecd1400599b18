"""Model input features over the enriched dense panel.

Option-level features use windows partitioned by ``option_id`` and ordered
by ``date``; every window shares that specification, so the panel is
shuffled and sorted once and the frames are evaluated in the same pass.
Item features are computed at item-day grain (one row per item and day),
windowed per item and joined back, so values never mix items.  Rolling
statistics cover the ``k`` days before each row and are null until all
``k`` days exist; the panel is dense, so row frames equal day frames.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import ITEM_LAGS, ITEM_ROLLING_WINDOWS, PRICE_LAGS, ROLLING_WINDOWS, TARGET_LAGS
from tidecast.operators.panel import calendar_columns


def option_window() -> Window:
    return Window.partitionBy("option_id").orderBy("date")


def item_window() -> Window:
    return Window.partitionBy("item_id").orderBy("date")


def _since(first: dt.date, k: int) -> Column:
    """All ``k`` days before the row lie inside the history."""
    return F.datediff(F.col("date"), F.lit(first)) >= k


def weekly_sums(rows: DataFrame, values: dict[str, Column], w: Window | None = None) -> DataFrame:
    """Add ``_week_<name>``, the sum of each value over the 7 days before each row.
    :func:`_trailing` makes longer sums of them, so no frame of many days is summed anew for
    each row."""
    frame = (w or option_window()).rowsBetween(-7, -1)
    return rows.select("*", *[F.sum(value).over(frame).alias(f"_week_{name}") for name, value in values.items()])


def _trailing(name: str, k: int, first: dt.date, w: Window | None = None) -> Column:
    """The sum of a value of :func:`weekly_sums` over the ``k`` days (whole weeks) before the row."""
    if k % 7:
        raise ValueError(f"{k} days aren't whole weeks")
    weeks = [F.col(f"_week_{name}")] + [F.lag(f"_week_{name}", back).over(w or option_window()) for back in range(7, k, 7)]
    return F.when(_since(first, k), sum(weeks[1:], weeks[0]))


def _trailing_mean(name: str, k: int, first: dt.date, w: Window | None = None) -> Column:
    return _trailing(name, k, first, w) / k


def _lag(value: str, k: int, first: dt.date, w: Window | None = None) -> Column:
    w = w or option_window()
    return F.when(_since(first, k), F.lag(value, k).over(w))


def price_features(enriched: DataFrame) -> DataFrame:
    """Unit prices, discount ratio and depth, and gap to the list price."""
    t = F.col("target")
    s = F.col("sales_amount")
    a = F.col("label_amount")
    p = F.coalesce(F.col("label_price"), F.lit(0.0))
    unit_sales = F.when(t > 0, s / t).otherwise(F.lit(0.0))
    ratio = F.when(a > 0, s / F.greatest(a, F.lit(1e-6))).otherwise(F.lit(1.0))
    return enriched.select(
        "*",
        unit_sales.alias("unit_sales_price"),
        F.when(t > 0, a / t).otherwise(p).alias("unit_label_price"),
        ratio.alias("discount_ratio"),
        F.greatest(F.lit(0.0), F.lit(1.0) - ratio).alias("discount_depth"),
        (p - unit_sales).alias("price_gap_to_label"),
    )


def relative_price(options: DataFrame) -> DataFrame:
    """List price over the median list price of the option's item (1 unless positive)."""
    med = options.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.median("label_price").alias("_m"))
    joined = options.select("option_id", "item_id", "label_price").join(med, "item_id", "left")
    rel = F.when(
        F.col("_m") > 0, F.coalesce(F.col("label_price"), F.lit(0.0)) / F.greatest(F.col("_m"), F.lit(1e-6))
    ).otherwise(F.lit(1.0))
    return joined.select("option_id", rel.alias("relative_price_in_item"))


def price_rank(options: DataFrame) -> DataFrame:
    """Average rank of the list price within its item over the count of
    priced options; 0.5 without a price or an item."""
    priced = options.filter(F.col("item_id").isNotNull() & F.col("label_price").isNotNull())
    by_item = Window.partitionBy("item_id")
    ranked = priced.select(
        "option_id",
        F.rank().over(by_item.orderBy("label_price")).alias("_r"),
        F.count(F.lit(1)).over(Window.partitionBy("item_id", "label_price")).alias("_ties"),
        F.count(F.lit(1)).over(by_item).alias("_n"),
    ).select("option_id", ((F.col("_r") + (F.col("_ties") - 1) / 2.0) / F.col("_n")).alias("_pr"))
    return options.select("option_id").join(ranked, "option_id", "left").select(
        "option_id", F.coalesce(F.col("_pr"), F.lit(0.5)).alias("price_rank_in_item")
    )


def item_daily(priced: DataFrame) -> DataFrame:
    """Item-day grain: item total and mean discount depth over its options.

    An item's options lie far apart, so summing them before they meet would save no rows
    and hold nearly all item-days in every task.
    """
    return (
        priced.filter(F.col("item_id").isNotNull())
        .select("item_id", "date", "target", "discount_depth")
        .repartition("item_id", "date")
        .groupBy("item_id", "date")
        .agg(F.sum("target").alias("item_target"), F.avg("discount_depth").alias("item_promo_intensity"))
    )


def item_features(daily: DataFrame, first: dt.date) -> DataFrame:
    """Item lags and trailing means, per item and day."""
    w = item_window()
    cols = [_lag("item_target", k, first, w).alias(f"item_lag_{k}") for k in ITEM_LAGS]
    for k in ITEM_ROLLING_WINDOWS:
        cols.append(_trailing_mean("target", k, first, w).alias(f"item_roll_mean_{k}"))
        cols.append(_trailing_mean("promo", k, first, w).alias(f"item_promo_intensity_mean_{k}"))
    sums = weekly_sums(daily, {"target": F.col("item_target"), "promo": F.col("item_promo_intensity")}, w)
    return sums.select(*daily.columns, *cols)


def with_item_share(priced: DataFrame, items: DataFrame) -> DataFrame:
    """Attach item-day features and the option's share of its item total."""
    joined = priced.join(items, ["item_id", "date"], "left")
    share = F.when(F.col("item_target") > 0, F.col("target") / F.col("item_target")).otherwise(F.lit(0.0))
    return joined.withColumn("share", share)


def online_columns(panel: DataFrame) -> DataFrame:
    """Running online state, its change flag and days since the last start."""
    w = option_window()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    state = F.least(
        F.greatest(F.sum("is_online_begin").over(running) - F.sum("is_online_end").over(running), F.lit(0)), F.lit(1)
    )
    last_begin = F.last(F.when(F.col("is_online_begin") == 1, F.col("date")), ignorenulls=True).over(running)
    since = F.coalesce(F.least(F.datediff(F.col("date"), last_begin), F.lit(999)), F.lit(999))
    staged = panel.select("*", state.cast("int").alias("online_state"), since.cast("int").alias("days_since_online_begin"))
    prev = F.lag("online_state", 1).over(w)
    change = F.when(prev.isNull() | (prev != F.col("online_state")), F.lit(1)).otherwise(F.lit(0))
    return staged.withColumn("online_state_change", change.cast("int"))


def option_windows(panel: DataFrame, first: dt.date) -> DataFrame:
    """Target, price, share and online-change lags and trailing statistics."""
    cols = [_lag("target", k, first).alias(f"lag_{k}") for k in TARGET_LAGS]
    for k in ROLLING_WINDOWS:
        cols.append(_trailing_mean("target", k, first).alias(f"roll_mean_{k}"))
        cols.append(_trailing_mean("zero", k, first).alias(f"roll_zero_{k}"))
        cols.append(_trailing_mean("discount_depth", k, first).alias(f"discount_depth_mean_{k}"))
        cols.append(_trailing_mean("unit_sales_price", k, first).alias(f"unit_sales_price_mean_{k}"))
        cols.append(_trailing("online_change", k, first).cast("int").alias(f"online_change_count_{k}"))
    for k in PRICE_LAGS:
        cols.append(_lag("discount_depth", k, first).alias(f"discount_depth_lag_{k}"))
        cols.append(_lag("unit_sales_price", k, first).alias(f"unit_sales_price_lag_{k}"))
    for k in ITEM_ROLLING_WINDOWS:
        cols.append(_trailing_mean("share", k, first).alias(f"share_roll_mean_{k}"))
    cols.append(_trailing("target", 56, first).alias("vol56"))
    cols.append(_trailing_mean("positive", 56, first).alias("nz56"))
    same = {name: F.col(name) for name in ("target", "discount_depth", "unit_sales_price", "share")}
    changes = {"zero": _share_of(F.col("target") == 0), "positive": _share_of(F.col("target") > 0)}
    sums = weekly_sums(panel, same | changes | {"online_change": F.col("online_state_change")})
    return sums.select(*panel.columns, *cols)


def _share_of(condition: Column) -> Column:
    return F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0))


def volume_stats(history: DataFrame, first: dt.date) -> DataFrame:
    """Volume and share of selling days over the 56 days before each day."""
    sums = weekly_sums(history, {"target": F.col("target"), "positive": _share_of(F.col("target") > 0)})
    return sums.select(
        *history.columns, _trailing("target", 56, first).alias("vol56"), _trailing_mean("positive", 56, first).alias("nz56")
    )


def demand_segments(panel: DataFrame) -> DataFrame:
    """Label rows 'sparse', 'high_volume' or 'mid' against each day's median
    and lower quartile of ``vol56``.  The per-day bounds are one row per
    calendar day, so the join back is a broadcast of a calendar-bounded table."""
    bounds = (
        panel.filter(F.col("vol56").isNotNull())
        .groupBy("date")
        .agg(F.percentile("vol56", F.lit(0.5)).alias("_med"), F.percentile("vol56", F.lit(0.25)).alias("_q25"))
    )
    joined = panel.join(F.broadcast(bounds), "date", "left")
    v, nz = F.col("vol56"), F.col("nz56")
    seg = (
        F.when(v.isNull(), F.lit("mid"))
        .when((v <= F.col("_q25")) | (nz <= 0.20), F.lit("sparse"))
        .when((v >= F.col("_med")) & (nz >= 0.45), F.lit("high_volume"))
        .otherwise(F.lit("mid"))
    )
    return joined.withColumn("segment", seg).drop("_med", "_q25")


CATEGORICAL = (
    "option_id",
    "item_id",
    "cate1_id",
    "cate2_id",
    "event_name",
    "event_type",
    "player_group_id",
    "segment",
)


def numeric_features() -> list[str]:
    cols = ["dow", "dom", "month_num", "weekofyear", "is_weekend", "trend_idx"]
    cols += ["label_price", "relative_price_in_item", "price_rank_in_item", "online_state", "days_since_online_begin"]
    cols += ["item_promo_intensity"]
    cols += [f"lag_{k}" for k in TARGET_LAGS]
    for k in ROLLING_WINDOWS:
        cols += [f"roll_mean_{k}", f"roll_zero_{k}", f"discount_depth_mean_{k}", f"unit_sales_price_mean_{k}"]
        cols += [f"online_change_count_{k}"]
    cols += [f"item_lag_{k}" for k in ITEM_LAGS]
    for k in PRICE_LAGS:
        cols += [f"discount_depth_lag_{k}", f"unit_sales_price_lag_{k}"]
    for k in ITEM_ROLLING_WINDOWS:
        cols += [f"item_roll_mean_{k}", f"share_roll_mean_{k}", f"item_promo_intensity_mean_{k}"]
    cols += ["vol56", "nz56"]
    return cols


NUMERIC = tuple(numeric_features())


def feature_panel(enriched: DataFrame, options: DataFrame, first: dt.date) -> DataFrame:
    """The full model input table: enriched panel plus calendar, price,
    item, lag, rolling, online and segment features."""
    priced = price_features(enriched)
    items = item_features(item_daily(priced), first)
    panel = with_item_share(priced, items)
    panel = online_columns(panel)
    panel = option_windows(panel, first)
    panel = demand_segments(panel)
    panel = calendar_columns(panel, first)
    static = relative_price(options).join(price_rank(options), "option_id")
    return panel.join(static, "option_id", "left")


def direct_labels(
    y: DataFrame, first: dt.date, origin: dt.date, horizon: int, warmup: int = 56, keep: Sequence[str] = ()
) -> DataFrame:
    """Feature days ``first + warmup .. origin - 1`` paired with the target
    ``h`` days later, kept only while the label day is before the origin.

    ``keep`` names columns of the feature day that its rows carry along, which
    spares a join of all labels."""
    d = F.col("date")
    lo = first + dt.timedelta(days=warmup)
    labels = F.array(*[F.lead("target", k).over(option_window()) for k in range(1, horizon + 1)])
    rows = y.filter(d < F.lit(origin)).select("option_id", "date", *keep, labels.alias("_labels"))
    exploded = rows.filter(d >= F.lit(lo)).select("option_id", "date", *keep, F.posexplode("_labels").alias("_i", "label"))
    h = (F.col("_i") + 1).cast("int")
    return exploded.select("option_id", "date", h.alias("h"), "label", *keep).filter(
        F.date_add(F.col("date"), F.col("h")) < F.lit(origin)
    )
