"""JVM-side column expressions: clipping, buckets, ratios and the accuracy score.

All of these are plain ``pyspark.sql.functions`` compositions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.config import HORIZON_BUCKETS


def clip(c: Column, lo, hi) -> Column:
    """Bound ``c`` to ``[lo, hi]``; null stays null."""
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, lo_c), hi_c))


def day_of(c: Column) -> Column:
    """Calendar day of a timestamp or date column (time of day dropped)."""
    return F.to_date(c)


def day_in_text(text: Column) -> Column:
    """The day that a text begins with, in year, month and day; null if it names none.

    A time after it is dropped as written, whatever its zone. Text that isn't a date or a
    time stamp as a whole names no day.
    """
    trimmed = F.trim(text)
    day = F.regexp_extract(trimmed, r"^(\d{4}-\d{1,2}-\d{1,2})(?:[T ]|$)", 1)
    return F.when(trimmed.try_cast("timestamp").isNotNull(), day.try_cast("date"))


def safe_ratio(num: Column, den: Column, default=0.0) -> Column:
    """``num / den`` when ``den`` is non-zero, else ``default``."""
    return F.when(den != 0, num / den).otherwise(F.lit(default))


def horizon_bucket(h: Column, buckets=HORIZON_BUCKETS) -> Column:
    """Weekly bucket label of a horizon step; steps past the last bucket
    fall into the last one."""
    expr = None
    for first, last, label in buckets:
        cond = (h >= first) & (h <= last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(h > buckets[-1][1], F.lit(buckets[-1][2]))


def weighted_accuracy(actual: Column, forecast: Column) -> Column:
    """Aggregate: volume-weighted one-minus-MAPE.

    ``1 - sum|a - f| / sum a`` over rows with ``a > 0``; 0 when there are
    none.  Zero-sales rows are ignored, so over-forecasting them is free.
    """
    num = F.sum(F.when(actual > 0, F.abs(actual - forecast)))
    den = F.sum(F.when(actual > 0, actual))
    return F.when(den > 0, F.lit(1.0) - num / den).otherwise(F.lit(0.0))


def lag_weighted_mean(values: Sequence[tuple[float, Column]]) -> tuple[Column, Column]:
    """Weighted mean over the non-null values of ``(weight, value)`` pairs.

    Returns ``(mean, weight_sum)``; the mean is null when no value is present.
    """
    num = None
    den = None
    for w, v in values:
        term = F.when(v.isNotNull(), v * F.lit(float(w))).otherwise(F.lit(0.0))
        wt = F.when(v.isNotNull(), F.lit(float(w))).otherwise(F.lit(0.0))
        num = term if num is None else num + term
        den = wt if den is None else den + wt
    return F.when(den > 0, num / den), den
