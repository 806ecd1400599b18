"""Response and upload ingestion: accepted records, rejected bodies with a
reason.  All bodies and files here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidecast.plans import jobs
from tidecast.sources import history_files, sinks, uploads

SCHEMA = "response_id bigint, endpoint string, scenario_name string, requested_at timestamp, http_status int, body string"
AT = dt.datetime(2024, 1, 1)


def _landed(spark, rows):
    return spark.createDataFrame([(i, e, "s", AT, st, b) for i, e, st, b in rows], SCHEMA)


def test_upload_header_decides_columns(spark):
    lines = spark.createDataFrame(
        [
            (1, 0, "date,option_id,gmv"),
            (1, 1, "2023-01-02 00:00:00,a, 4"),
            (1, 2, "2023-01-03,a,"),
            (2, 0, "option_id,when,qty"),
            (2, 1, "a,2023-01-02,1"),
        ],
        "upload_id bigint, line_no int, line string",
    )
    parsed = uploads.parse_history_uploads(lines)
    rows = sorted((r["upload_id"], r["date"], r["target"]) for r in parsed.records.collect())
    assert rows == [(1, dt.date(2023, 1, 2), 4.0), (1, dt.date(2023, 1, 3), 0.0)]
    assert [r["upload_id"] for r in parsed.rejected.collect()] == [2]


def test_written_ids_keep_their_spaces(spark, tmp_path):
    frame = spark.createDataFrame([(" A ", 1)], "option_id string, n int")
    path = sinks.write_csv(frame, str(tmp_path), "ids", "t")
    assert spark.read.option("header", True).csv(path).first()["option_id"] == " A "


def test_each_response_is_accounted_for(spark, tmp_path):
    rows = [
        (1, "sales/daily", 200, '[{"option_id": "a", "date": "2023-01-02", "qty": 1}, {"date": "2023-01-02"}, 7]'),
        (2, "sales/daily", 200, '[{"option_id": "a", "date": "2023-01-02"}]'),
        (3, "sales/daily", 429, "[]"), (4, "dim/items", 200, "{}"), (5, "dim/items", 200, " [] "), (6, "other", 500, "x"),
        (7, "submission/template", 200, "[null, {}]"), (8, "dim/options", 200, "[1] x"),
    ]
    frame = _landed(spark, rows).union(_landed(spark, rows[:1]))
    frame.write.parquet(str(tmp_path / "api_responses.parquet"))
    found = {r["response_id"]: tuple(r)[3:] for r in jobs.response_intake(spark, str(tmp_path)).collect()}
    assert found == {
        1: ("loaded", 3, 1, 2), 2: ("no_measure", 1, 0, 1), 3: ("refused", 0, 0, 0), 4: ("not_array", 0, 0, 0),
        5: ("empty", 0, 0, 0), 6: ("unknown_endpoint", 0, 0, 0), 7: ("loaded", 2, 2, 0), 8: ("not_array", 0, 0, 0),
    }


def test_history_file_is_read_by_its_header(spark, tmp_path):
    def imported(text):
        path = tmp_path / f"{abs(hash(text))}.csv"
        path.write_text(text, encoding="utf-8")
        return {(r[0], r[1].day): r[2] for r in history_files.import_history(spark, str(path)).collect()}

    ids = [" Ä, \"x\" ", "007", "a\\"]
    quoted = ['"{}"'.format(i.replace('"', '""')) for i in ids]
    text = "gmv,date,option_id,qty\n" + f"9,2023-01-02,{quoted[0]},2\n9,2023-01-04 10:00:00,{quoted[0]}, 1.5\n"
    text += f"9,2023-01-03,{quoted[1]},n/a\n9,2023-01-03,{quoted[2]},NaN\n9,2023-01-02,{quoted[0]},2\n"
    found = imported(text)
    assert len(found) == 9 and {option for option, _ in found} == set(ids)
    assert {k: v for k, v in found.items() if v} == {(ids[0], 2): 4.0, (ids[0], 4): 1.5}
    assert imported("option_id,sales,date\na,3,2023-01-02\n") == {("a", 2): 3.0}
    for bad in ("option_id,date\na,2023-01-02\n", "id,date,qty\na,2023-01-02,1\n", "option_id,date,qty\na,12:30,1\n"):
        with pytest.raises(ValueError):
            imported(bad)
