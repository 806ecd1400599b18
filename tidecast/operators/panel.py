"""Daily panel construction: raw sales lines to a dense option-by-day history.

The dense history ``y`` has one row per catalogue option and calendar day
from the first to the last sales day, with days without sales set to 0.
Everything downstream (features, forecasts, backtests) reads it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import HORIZON


@dataclass(frozen=True)
class History:
    """A dense daily history with its first (``first``) and last (``last``) day."""

    frame: DataFrame
    first: dt.date
    last: dt.date

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1


def sales_span(sales: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last sales day over all lines (two scalars to the driver)."""
    row = sales.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("sales input has no dated lines")
    return row["lo"], row["hi"]


def daily_target(sales: DataFrame) -> DataFrame:
    """Sum raw lines to one target per option and day, counting lines.

    Every line counts, repeats included; a null quantity counts 0.  The
    aggregate is computed map-side first, so a hot option is reduced to one
    row per day and partition before the shuffle.
    """
    return sales.groupBy("option_id", "date").agg(
        F.sum(F.coalesce(F.col("sales_qty"), F.lit(0.0))).alias("target"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def daily_attributes(sales: DataFrame) -> DataFrame:
    """Per option and day: summed quantity and amounts, online flags and the
    customer group of the last line (by time of day, arrival, record id;
    remaining ties take the greatest group)."""
    last_group = F.max(
        F.when(
            F.col("player_group_id").isNotNull(),
            F.struct(
                F.col("ts").alias("ts"),
                F.col("ingested_at").alias("ingested_at"),
                F.col("record_id").alias("record_id"),
                F.col("player_group_id").alias("player_group_id"),
            ),
        )
    )
    return (
        sales.groupBy("option_id", "date")
        .agg(
            F.sum(F.coalesce(F.col("sales_qty"), F.lit(0.0))).alias("target"),
            F.sum(F.coalesce(F.col("sales_amount"), F.lit(0.0))).alias("sales_amount"),
            F.sum(F.coalesce(F.col("label_amount"), F.lit(0.0))).alias("label_amount"),
            _any_flag("is_online_begin").alias("is_online_begin"),
            _any_flag("is_online_end").alias("is_online_end"),
            last_group.alias("last_group"),
        )
        .select(
            "option_id",
            "date",
            "target",
            "sales_amount",
            "label_amount",
            "is_online_begin",
            "is_online_end",
            F.col("last_group.player_group_id").alias("player_group_id"),
        )
    )


def _any_flag(name: str):
    return F.max(F.when(F.col(name), F.lit(1)).otherwise(F.lit(0)))


def sales_lines(records: DataFrame, amount: str | None = None) -> DataFrame:
    """Typed ``option_id, date, target`` records (an ingested response or an
    uploaded file) as raw sales lines: the target is the quantity, the
    amount is kept when the source has one and other attributes are null."""
    null = F.lit(None)
    return records.select(
        null.cast("bigint").alias("record_id"),
        F.col("option_id").cast("string").alias("option_id"),
        F.col("date").cast("date").alias("date"),
        F.col("date").cast("timestamp").alias("ts"),
        F.col("target").cast("double").alias("sales_qty"),
        (F.col(amount).cast("double") if amount else null.cast("double")).alias("sales_amount"),
        null.cast("double").alias("label_amount"),
        null.cast("boolean").alias("is_online_begin"),
        null.cast("boolean").alias("is_online_end"),
        null.cast("string").alias("player_group_id"),
        null.cast("timestamp").alias("ingested_at"),
    )


def id_order_template(options: DataFrame) -> DataFrame:
    """A submission order by option id, for runs without a template.

    The ids are range-sorted across partitions and numbered with increasing
    (not contiguous) positions, so no single task sees every option."""
    ordered = options.select("option_id").distinct().orderBy("option_id")
    return ordered.select(F.monotonically_increasing_id().alias("position"), "option_id")


def every_day(daily: DataFrame, options: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The ``daily`` rows of catalogue options, and a row with null values for
    each other day ``first..last``.

    ``daily`` has at most one row per option and day.  Each of its rows also
    makes the days without a row up to the option's next one, so only days
    with sales are shuffled, once, by option; a row before the first day
    stands for the catalogue entry.
    """
    start = F.lit(first - dt.timedelta(days=1))
    listed = options.select("option_id").distinct().withColumn("date", start)
    inside = F.col("date").between(F.lit(first), F.lit(last))
    by_day = Window.partitionBy("option_id").orderBy("date")
    following = F.coalesce(F.lead("date").over(by_day), F.lit(last + dt.timedelta(days=1)))
    rows = daily.where(inside).unionByName(listed, allowMissingColumns=True).select(
        "*", F.first("date").over(by_day).alias("_from"), F.date_sub(following, 1).alias("_until")
    )
    days = rows.where(F.col("_from") == start).withColumn("_day", F.explode(F.sequence("date", "_until")))
    values = [F.when(F.col("_day") == F.col("date"), F.col(c)).alias(c) for c in daily.columns if c not in ("option_id", "date")]
    return days.where(F.col("_day") >= F.lit(first)).select("option_id", F.col("_day").alias("date"), *values)


def densify_daily(sales: DataFrame, options: DataFrame, span: tuple[dt.date, dt.date] | None = None) -> History:
    """Dense history: every catalogue option on every day of the sales span.

    Lines of options missing from the catalogue are dropped (ids match
    exactly); unsold catalogue options get all-zero rows.
    """
    first, last = span if span is not None else sales_span(sales)
    daily = daily_target(sales).select("option_id", "date", "target")
    dense = every_day(daily, options, first, last).select(
        "option_id", "date", F.coalesce(F.col("target"), F.lit(0.0)).alias("target")
    )
    return History(dense, first, last)


def item_history(sales: DataFrame, options: DataFrame, span: tuple[dt.date, dt.date]) -> DataFrame:
    """Daily sales totals of every catalogue item (``item_id, date, target``), 0 without sales.

    Sales are summed per item before the days between them are made, so no task holds all
    days of an item's options.
    """
    linked = options.where("option_id is not null and item_id is not null").select("option_id", "item_id")
    lines = sales.select("option_id", "date", F.coalesce("sales_qty", F.lit(0.0)).alias("target"))
    daily = lines.join(linked, "option_id").groupBy("item_id", "date").agg(F.sum("target").alias("target"))
    items = linked.select(F.col("item_id").alias("option_id"))
    days = every_day(daily.withColumnRenamed("item_id", "option_id"), items, *span)
    return days.select(F.col("option_id").alias("item_id"), "date", F.coalesce("target", F.lit(0.0)).alias("target"))


def hierarchy_mapping(options: DataFrame, items: DataFrame) -> DataFrame:
    """option -> item -> (cate1, cate2).  Unknown or null items keep null categories."""
    item_dim = items.select("item_id", "cate1_id", "cate2_id").dropDuplicates(["item_id"])
    return options.select("option_id", "item_id").join(item_dim, "item_id", "left").select(
        "option_id", "item_id", "cate1_id", "cate2_id"
    )


def default_dimensions(sales: DataFrame) -> DataFrame:
    """Stand-in dimensions when none are given: each sold option is its own
    item with price 0 and unknown categories."""
    return sales.select("option_id").distinct().select(
        "option_id",
        F.col("option_id").alias("item_id"),
        F.lit(0.0).alias("label_price"),
        F.lit("unknown").alias("cate1_id"),
        F.lit("unknown").alias("cate2_id"),
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Distinct (day, event_name, event_type); null texts become 'none'.

    Text is kept exactly as written (case, spaces, empty strings).
    """
    return events.select(
        F.to_date("date").alias("date"),
        F.coalesce(F.col("name"), F.lit("none")).alias("event_name"),
        F.coalesce(F.col("type"), F.lit("none")).alias("event_type"),
    ).distinct()


def day_events(events: DataFrame) -> DataFrame:
    """One event per day: the smallest (event_name, event_type) pair."""
    return (
        clean_events(events)
        .groupBy("date")
        .agg(F.min(F.struct("event_name", "event_type")).alias("ev"))
        .select("date", F.col("ev.event_name").alias("event_name"), F.col("ev.event_type").alias("event_type"))
    )


def holiday_windows(events: DataFrame, before: int = 3, after: int = 2) -> DataFrame:
    """Holiday windows per event type: days ``-before..after`` around each
    distinct event day.  An empty type is named 'event'."""
    cleaned = clean_events(events)
    holidays = cleaned.select(
        F.when(F.col("event_type") == "", F.lit("event")).otherwise(F.col("event_type")).alias("holiday"),
        F.col("date").alias("event_date"),
    ).distinct()
    return holidays.withColumn("day_offset", F.explode(F.sequence(F.lit(-before), F.lit(after)))).select(
        "holiday",
        "event_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        F.date_add("event_date", F.col("day_offset")).alias("ds"),
    )


def calendar_features(first: dt.date, last: dt.date, spark) -> DataFrame:
    """Calendar fields for each day ``first..last`` (Monday is weekday 0)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("date")
    )
    return calendar_columns(days, first)


def calendar_columns(df: DataFrame, first: dt.date) -> DataFrame:
    dow = F.weekday("date")
    return df.select(
        "*",
        dow.cast("int").alias("dow"),
        F.dayofmonth("date").cast("int").alias("dom"),
        F.month("date").cast("int").alias("month_num"),
        F.weekofyear("date").cast("int").alias("weekofyear"),
        F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
        F.datediff(F.col("date"), F.lit(first)).cast("int").alias("trend_idx"),
    )


def as_of_cutoff(history: DataFrame, origin: dt.date) -> DataFrame:
    """Rows known on ``origin``: dated on or before it.  The filter is on a
    literal date, so it reaches the scan when the history is stored."""
    return history.filter(F.col("date") <= F.lit(origin))


def horizon_actuals(history: DataFrame, origin: dt.date, horizon: int = HORIZON) -> DataFrame:
    """Actuals in ``(origin, origin + horizon]``."""
    end = origin + dt.timedelta(days=horizon)
    return history.filter((F.col("date") > F.lit(origin)) & (F.col("date") <= F.lit(end))).select(
        "option_id", F.col("date").alias("target_date"), F.col("target").alias("actual")
    )


def enrich_panel(
    history: History, options: DataFrame, items: DataFrame, attributes: DataFrame, events: DataFrame
) -> DataFrame:
    """Attach list price, hierarchy, daily attributes and the day's event to
    each dense history row, with defaults for gaps (target, amounts and
    flags 0, group 'unknown', event 'none').

    ``attributes`` (``daily_attributes`` of the lines behind ``history``)
    already holds the option-day target, so the panel is that one aggregate
    laid over the days of ``history``'s span: the raw lines are grouped once,
    not once for the target and again for the attributes."""
    mapping = hierarchy_mapping(options, items)
    prices = options.select("option_id", "label_price")
    attrs = attributes.select(
        "option_id", "date", "target", "sales_amount", "label_amount", "is_online_begin", "is_online_end",
        "player_group_id",
    )
    ev = day_events(events)
    dense = every_day(attrs, options, history.first, history.last).withColumn(
        "target", F.coalesce(F.col("target"), F.lit(0.0))
    )
    return (
        dense.join(mapping, "option_id", "left")
        .join(prices, "option_id", "left")
        .join(F.broadcast(ev), "date", "left")
        .select(
            "option_id",
            "date",
            "target",
            "item_id",
            "label_price",
            "cate1_id",
            "cate2_id",
            F.coalesce("sales_amount", F.lit(0.0)).alias("sales_amount"),
            F.coalesce("label_amount", F.lit(0.0)).alias("label_amount"),
            F.coalesce("is_online_begin", F.lit(0)).alias("is_online_begin"),
            F.coalesce("is_online_end", F.lit(0)).alias("is_online_end"),
            F.coalesce("player_group_id", F.lit("unknown")).alias("player_group_id"),
            F.coalesce("event_name", F.lit("none")).alias("event_name"),
            F.coalesce("event_type", F.lit("none")).alias("event_type"),
        )
    )
