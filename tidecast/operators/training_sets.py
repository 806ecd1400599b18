"""Training-set routing of the direct multi-step models.

A direct model is fitted per horizon step and demand segment; a segment
with fewer than ``min_rows`` training rows falls back to all rows of that
step, and a segment with nothing to score is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = ("high_volume", "mid", "sparse")


def segment_counts(labels: DataFrame, scoring: DataFrame, horizon: int, min_rows: int = 100) -> DataFrame:
    """Per step ``h`` and segment with scoring rows: ``n_score``, ``n_segment``,
    ``uses_all`` and ``n_train``.

    ``labels`` holds training rows (``h, segment``); ``scoring`` the rows to
    score (``segment``).  Counts are aggregates; no rows are moved.
    """
    per_seg = labels.groupBy("h", "segment").agg(F.count(F.lit(1)).alias("n_segment"))
    per_h = labels.groupBy("h").agg(F.count(F.lit(1)).alias("n_h"))
    score = scoring.groupBy("segment").agg(F.count(F.lit(1)).alias("n_score"))
    steps = score.select("segment", "n_score", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    out = steps.join(per_seg, ["h", "segment"], "left").join(per_h, "h", "left")
    n_seg = F.coalesce(F.col("n_segment"), F.lit(0)).cast("bigint")
    uses_all = n_seg < min_rows
    return out.select(
        F.col("h").cast("int").alias("h"),
        "segment",
        F.col("n_score").cast("bigint").alias("n_score"),
        n_seg.alias("n_segment"),
        uses_all.alias("uses_all"),
        F.when(uses_all, F.coalesce(F.col("n_h"), F.lit(0))).otherwise(n_seg).cast("bigint").alias("n_train"),
    )
