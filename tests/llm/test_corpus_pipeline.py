"""Steps of the corpus pipeline over small made-up rows."""

from __future__ import annotations

from corpus_pipeline import drop_near_duplicates


def test_different_texts_with_one_id_both_stay(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(80)) for c in "ab")
    rows = [(2, one), (1, one), (1, two), (3, two), (1, two), (None, one)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, two), (None, one)], key=str)
