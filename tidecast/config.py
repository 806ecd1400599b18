"""Default parameters of the forecasting jobs.

Every operator takes these as keyword arguments, so a caller can change
any of them; the defaults below are the values the jobs use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Candidate measure columns of raw sales, in order of preference: the first
# one present in an input is its measure.
MEASURE_COLUMNS = (
    "sales_qty",
    "sales_quantity",
    "quantity",
    "sales_count",
    "sales",
    "qty",
    "gmv",
    "sales_amount",
)

HORIZON = 28

# Weekly horizon buckets (first day, last day, label).
HORIZON_BUCKETS = ((1, 7, "1-7"), (8, 14, "8-14"), (15, 21, "15-21"), (22, 28, "22-28"))

# Feature windows of the model panel.
TARGET_LAGS = (1, 7, 14, 21, 28, 35, 42, 56)
ROLLING_WINDOWS = (7, 14, 28, 56)
ITEM_LAGS = (1, 7, 14, 28)
PRICE_LAGS = (1, 7, 14, 28)
ITEM_ROLLING_WINDOWS = (7, 28)

# Day lags and weights of the recursive seasonal mix forecast.
SEASONAL_MIX_LAGS = ((7, 0.5), (14, 0.3), (28, 0.2))

# Day lags and weights of same-weekday lookups used by the corrections.
SHAPE_LAGS = ((7, 0.45), (14, 0.30), (21, 0.15), (28, 0.10))

# Day lags and weights of the far-horizon anchor.
ANCHOR_LAGS = ((7, 0.42), (14, 0.25), (21, 0.16), (28, 0.10), (35, 0.05), (42, 0.02))

# Far-horizon lift per level profile: share of the gap to the anchor that
# is closed, per horizon bucket.
LEVEL_PROFILES = {
    "off": {"1-7": 0.0, "8-14": 0.0, "15-21": 0.0, "22-28": 0.0},
    "light": {"1-7": 0.0, "8-14": 0.0, "15-21": 0.18, "22-28": 0.32},
    "medium": {"1-7": 0.0, "8-14": 0.0, "15-21": 0.32, "22-28": 0.55},
    "strong": {"1-7": 0.0, "8-14": 0.08, "15-21": 0.46, "22-28": 0.72},
}
LIFT_START = 15

# Correction sweep parameters.
RESIDUAL_BETAS = (0.3, 0.5, 0.7, 0.9)
SHAPE_STRENGTHS = (0.30, 0.45, 0.60)
HYBRID_RESIDUAL_BETAS = (0.5, 0.7, 0.9)
HYBRID_SHAPE_STRENGTH = 0.30
HYBRID_LEVEL_PROFILE = "light"
BIAS_MODES = ("global", "horizon", "item")

# Model selection tolerances.
HYBRID_SCORE_TOLERANCE = 0.045
SHAPE_SCORE_TOLERANCE = 0.035

# Ensemble run defaults.
ENSEMBLE_MODELS = ("baseline", "forest", "boosting", "item_topdown")
HIERARCHY_MODELS = ("cate2_prophet", "item_prophet", "cate2_mix", "bottomup_mix")
DEFAULT_BLEND = {"baseline": 0.6, "forest": 0.4, "boosting": 0.0, "item_topdown": 0.0}
BACKTEST_ORIGINS = 10
HOLDOUT_ORIGINS = 2
HIERARCHY_ORIGINS = 6


@dataclass(frozen=True)
class TreeParams:
    """Per-segment settings of the tree models."""

    forest_trees: int
    forest_min_leaf: int
    boost_leaves: int
    boost_min_leaf: int


TREE_PARAMS = {
    "high_volume": TreeParams(280, 3, 23, 40),
    "mid": TreeParams(260, 4, 19, 50),
    "sparse": TreeParams(240, 6, 15, 60),
}


@dataclass(frozen=True)
class RunOptions:
    """Settings of the end-to-end runs.

    The defaults are the full settings: forests of the sizes in ``TREE_PARAMS``
    (``forest_trees`` overrides them), 200 boosting rounds, and ten backtest
    origins of which two are holdout.
    """

    horizon: int = HORIZON
    backtest_origins: int = BACKTEST_ORIGINS
    holdout_origins: int = HOLDOUT_ORIGINS
    forest_trees: int | None = None
    boost_rounds: int = 200
    models: tuple = field(default=ENSEMBLE_MODELS)
    blend: dict = field(default_factory=lambda: dict(DEFAULT_BLEND))
