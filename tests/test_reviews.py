"""Review jobs against the same figures worked out in pandas from the library's forecasts."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tidecast.plans import jobs, reviews
from tidecast.plans.inputs import Inputs


def score(rows, forecast):
    sold = rows[rows.actual > 0]
    return 1 - (sold.actual - sold[forecast]).abs().sum() / sold.actual.sum() if len(sold) else 0.0


def forecasts(inp, origin):
    frame = jobs.baseline_option_forecast(inp, origin).toPandas()
    return frame.set_index(["option_id", "target_date"]).forecast


@pytest.fixture(scope="module")
def sales(spark, sf001):
    inp = Inputs(spark, sf001)
    history = inp.y.toPandas().rename(columns={"date": "target_date", "target": "actual"})
    return inp, history.set_index(["option_id", "target_date"]).actual


def test_weekly_review(spark, sf001, sales):
    inp, actual = sales
    week = dt.timedelta(days=7)
    old, new = forecasts(inp, inp.last - week), forecasts(inp, inp.last)
    rows = pd.DataFrame({"old": old, "new": new}).join(actual).reset_index()
    found = reviews.weekly_forecast_review(spark, sf001).toPandas().set_index("option_id")
    assert len(found) == rows.option_id.nunique()
    for option, mine in rows.groupby("option_id"):
        past, ahead = mine[mine.target_date <= inp.last], mine[(mine.target_date > inp.last) & mine.old.notna()]
        row = found.loc[option]
        assert len(past) == 7 and len(ahead) == 21
        assert row.abs_error_sum == pytest.approx((past.old - past.actual).abs().sum())
        assert row.score == pytest.approx(score(past, "old"))
        assert row.revision == pytest.approx((ahead.new - ahead.old).sum())


def test_late_lines_stay_unknown(spark, sf001, sales):
    inp, actual = sales
    found = reviews.point_in_time_backtest(spark, sf001).toPandas().set_index("origin")
    assert len(found) == 10
    lines = inp.sales.toPandas()
    for origin in (found.index.min(), found.index.max()):
        row = found.loc[origin]
        days = (lines.date <= origin) & (lines.date > origin - dt.timedelta(days=56))
        listed = lines.option_id.isin(actual.index.get_level_values(0))
        arrived = lines.ingested_at < pd.Timestamp(origin) + pd.Timedelta(days=1)
        assert row.known_qty == pytest.approx(lines[days & listed & arrived].sales_qty.sum())
        assert row.full_qty == pytest.approx(lines[days & listed].sales_qty.sum())
        rows = forecasts(inp, origin).to_frame("full").join(actual)
        assert row.full_score == pytest.approx(score(rows, "full"))
        assert row.full_forecast == pytest.approx(rows.full.sum())


def test_each_step_takes_its_best_model(spark, sf001, sales):
    inp, _ = sales
    found = reviews.horizon_gated_forecast(spark, sf001).toPandas()
    assert len(found) == inp.options.count() * 28 and not found.duplicated(["option_id", "target_date"]).any()
    assert (found.groupby("target_date").model.nunique() == 1).all()
    from_last = reviews.gated_candidates(inp, [inp.last]).toPandas().set_index(["option_id", "target_date", "model"]).forecast
    keys = pd.MultiIndex.from_frame(found[["option_id", "target_date", "model"]])
    assert found.forecast.to_numpy() == pytest.approx(from_last.loc[keys].to_numpy())
