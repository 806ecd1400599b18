"""Encoding of model inputs and the ensemble's final blend."""

from __future__ import annotations

import datetime as dt
from tidecast.plans import ensemble_run


def test_zero_blend_stays_zero_and_missing_one_falls_back(spark):
    day = dt.date(2023, 1, 1)
    rows = [("forest", "a", 0.0), ("baseline", "a", 5.0), ("baseline", "b", 5.0)]
    candidates = spark.createDataFrame(
        [(m, o, day, day + dt.timedelta(days=1), 1, f) for m, o, f in rows],
        "model string, option_id string, origin date, target_date date, h int, forecast double",
    )
    blended = ensemble_run.final_blend(candidates, None, {"forest": 10, "baseline": 0}, ["forest", "baseline"], 28)
    assert {r["option_id"]: r["forecast"] for r in blended.collect()} == {"a": 0.0, "b": 5.0}
