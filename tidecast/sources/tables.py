"""Typed readers of the landed input tables.

Each reader selects only the columns the jobs use, so Parquet scans prune
columns, and normalises ids to strings and timestamps to days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def option_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines with ``day`` (date) next to the original timestamp ``ts``."""
    raw = read_table(spark, data_dir, "option_sales")
    return raw.select(
        F.col("record_id").cast("bigint").alias("record_id"),
        F.col("option_id").cast("string").alias("option_id"),
        F.to_date("date").alias("date"),
        F.col("date").alias("ts"),
        F.col("sales_qty").cast("double").alias("sales_qty"),
        F.col("sales_amount").cast("double").alias("sales_amount"),
        F.col("label_amount").cast("double").alias("label_amount"),
        F.col("is_online_begin").cast("boolean").alias("is_online_begin"),
        F.col("is_online_end").cast("boolean").alias("is_online_end"),
        F.col("player_group_id").cast("string").alias("player_group_id"),
        F.col("ingested_at").alias("ingested_at"),
    )


def option_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "option_catalog")
    return raw.select(
        F.col("option_id").cast("string").alias("option_id"),
        F.col("item_id").cast("string").alias("item_id"),
        F.col("label_price").cast("double").alias("label_price"),
    )


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, one row per item_id (repeated rows are exact copies)."""
    raw = read_table(spark, data_dir, "item_catalog")
    return raw.select(
        F.col("item_id").cast("string").alias("item_id"),
        F.col("cate1_id").cast("string").alias("cate1_id"),
        F.col("cate2_id").cast("string").alias("cate2_id"),
    ).dropDuplicates(["item_id"])


def calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "calendar_events")
    return raw.select(
        F.to_date("date").alias("date"),
        F.col("name").cast("string").alias("name"),
        F.col("type").cast("string").alias("type"),
    )


def submission_template(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "submission_template")
    return raw.select(
        F.col("position").cast("bigint").alias("position"),
        F.col("option_id").cast("string").alias("option_id"),
    )


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def history_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_uploads")
