"""End-to-end runs: forecast, format the submission and write the outputs.

A run returns its forecast and the artifacts it wrote (name → path).
Outputs are tagged with the run's last observed day as ``yyyyMMdd``;
empty tables are not written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tidecast.config import HORIZON
from tidecast.operators import baseline, reports
from tidecast.plans.inputs import Inputs
from tidecast.sources import sinks


@dataclass
class RunResult:
    forecast: DataFrame
    artifacts: dict[str, str] = field(default_factory=dict)


def write_outputs(out_dir: str, tag: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write each table as tagged CSV, skipping empty ones."""
    written = {}
    for name, df in tables.items():
        path = sinks.write_csv(df, out_dir, name, tag)
        if path is not None:
            written[name] = path
    return written


def baseline_run(inp: Inputs, out_dir: str, horizon: int = HORIZON) -> RunResult:
    """Dense history → baseline forecast at the last day → template-ordered
    submission; writes the history, the forecast and the submission."""
    state = baseline.baseline_state(inp.y, ["option_id"], [inp.last])
    forecast = baseline.baseline_forecast(state, ["option_id"], horizon).select("option_id", "target_date", "forecast")
    tag = sinks.tag_of(inp.last)
    artifacts = write_outputs(out_dir, tag, {"history_option_day": inp.y, "forecast_option_day": forecast})
    payload = reports.submission_payload(forecast, inp.template, horizon)
    artifacts["submission"] = sinks.write_payload(payload, f"{out_dir}/submission_{tag}.json")
    return RunResult(forecast, artifacts)
