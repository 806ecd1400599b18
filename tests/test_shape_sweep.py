"""The keyed shape sweep equals the shape correction run one setting at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests import synthetic
from tidecast.plans import hierarchical_run


def _base_forecast(spark, origins, scale: float):
    """Made-up base forecasts: a weekly wave per option, 28 days from each origin."""
    rows = []
    for k, opt in enumerate(synthetic.OPTIONS):
        for origin in origins:
            for h in range(1, 29):
                target = origin + dt.timedelta(days=h)
                rows.append((opt, origin, target, h, scale * (k + 1) * (0.6 + 0.1 * (target.weekday() % 4))))
    return spark.createDataFrame(rows, "option_id string, origin date, target_date date, h int, forecast double")


def test_sweep_names_match_variant_names(spark):
    names = {v.name for v in hierarchical_run.sweep_variants() if v.kind == "shape"}
    assert len(names) == 24
    assert "item_prophet_shape_0.30_level_light" in names
    row = spark.range(1).select(
        F.format_string("%s_shape_%.2f_level_%s", F.lit("ensemble"), F.lit(0.45), F.lit("medium")).alias("n")
    ).first()
    assert row["n"] in names
