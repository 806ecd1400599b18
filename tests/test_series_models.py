"""Holt-Winters fits of several series at once."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tidecast.operators import series_models


def test_each_series_and_origin_keeps_its_own_forecast(spark):
    first = dt.date(2023, 1, 2)
    days = {"long": 120, "short": 100, "new": 20, "unsold": 120}
    level = {"long": 10.0, "short": 50.0, "new": 5.0, "unsold": 0.0}
    rows = [
        (name, first + dt.timedelta(days=119 - back), level[name] * (1 + (back % 7 == 0)))
        for name, n in days.items() for back in range(n)
    ]
    history = spark.createDataFrame(rows, "option_id string, date date, target double")
    origins = [first + dt.timedelta(days=112), first + dt.timedelta(days=119)]
    found = series_models.ets_forecast(history, ["option_id"], origins).toPandas()
    assert len(found) == 4 * 2 * 28
    method = found.groupby("option_id")["method"].unique().map(list).to_dict()
    assert method == {"long": ["ets"], "short": ["ets"], "new": ["baseline"], "unsold": ["baseline"]}
    for row in found[found["method"] == "ets"].itertuples():
        peak = (row.target_date - first).days % 7 == 0
        assert row.h == (row.target_date - row.origin).days
        assert abs(row.forecast - level[row.option_id] * (1 + peak)) < 0.2 * level[row.option_id]
