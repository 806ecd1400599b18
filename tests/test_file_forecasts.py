"""Forecasts of many history files at once, on files made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidecast.config import RunOptions
from tidecast.plans import file_forecasts

SCHEMA = "upload_id bigint, option_id string, date date, target double"


def _file(upload_id: int, first: dt.date, days: int, scale: float = 1.0) -> list[tuple]:
    """Two options that sell three times as much on weekends; the second one sells double."""
    dates = [first + dt.timedelta(days=i) for i in range(days)]
    return [
        (upload_id, option, day, scale * level * (3 if day.weekday() > 4 else 1))
        for option, level in (("a/1", 1.0), ("b", 2.0)) for day in dates
    ]


def test_long_files_share_a_forest_whatever_their_measure(spark, tmp_path):
    rows = _file(9, dt.date(2021, 3, 1), 30)
    for upload_id in range(4):
        rows += _file(upload_id, dt.date(2022, 1, 1) + dt.timedelta(days=40 * upload_id), 110 + upload_id, 10.0**upload_id)
    forecast = file_forecasts.forecast_files(spark.createDataFrame(rows, SCHEMA), RunOptions(forest_trees=10)).cache()
    assert forecast.count() == 5 * 2 * 28
    for r in forecast.where("upload_id < 9").collect():
        true = 10.0**r.upload_id * (1 if r.option_id == "a/1" else 2) * (3 if r.target_date.weekday() > 4 else 1)
        assert r.forecast == pytest.approx(true, rel=0.35)
    folder = tmp_path / "submissions"
    file_forecasts.write_submissions(forecast, str(folder))
    lines = [json.loads(line) for part in sorted((folder / "upload_id=2").glob("part-*")) for line in part.open()]
    by_day = [r.forecast for r in forecast.where("upload_id = 2 and option_id = 'b'").orderBy("target_date").collect()]
    assert [line["option_id"] for line in lines] == ["a/1", "b"] and lines[1]["forecast"] == pytest.approx(by_day)


def test_more_files_need_no_more_jobs(spark):
    context, jobs = spark.sparkContext, []
    for files in (2, 12):
        rows = [r for i in range(files) for r in _file(i, dt.date(2022, 1, 3) + dt.timedelta(days=7 * i), 20)]
        context.setJobGroup(f"files-{files}", "")
        file_forecasts.forecast_files(spark.createDataFrame(rows, SCHEMA)).agg(F.sum("forecast")).collect()
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"files-{files}")))
    context.setJobGroup("", "")
    assert jobs[0] == jobs[1]
    assert file_forecasts.forecast_files(spark.createDataFrame([], SCHEMA)).count() == 0
