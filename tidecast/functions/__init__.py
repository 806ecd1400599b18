"""Column expressions shared by the operators."""

from tidecast.functions.exprs import (
    clip,
    day_of,
    horizon_bucket,
    lag_weighted_mean,
    safe_ratio,
    weighted_accuracy,
)

__all__ = [
    "clip",
    "day_of",
    "horizon_bucket",
    "lag_weighted_mean",
    "safe_ratio",
]
