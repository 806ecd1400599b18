"""Lazy access to the landed tables of one data folder and the derived
dense history, shared by the jobs of one call."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import panel
from tidecast.sources import tables


class Inputs:
    """The input tables under ``data_dir`` and the dense history built from them."""

    def __init__(self, spark: SparkSession, data_dir: str | None):
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def from_frames(
        cls,
        sales: DataFrame,
        options: DataFrame,
        items: DataFrame,
        events: DataFrame,
        template: DataFrame | None = None,
    ) -> "Inputs":
        """Inputs given as frames (for example ingested service responses or
        an uploaded file) instead of a data folder.  ``sales`` has the columns
        of ``panel.sales_lines``; a missing template means submission in
        option id order."""
        inp = cls(sales.sparkSession, None)
        inp.__dict__.update(sales=sales, options=options, items=items, events=events)
        if template is None:
            template = panel.id_order_template(options)
        inp.__dict__["template"] = template
        return inp

    @cached_property
    def sales(self) -> DataFrame:
        return tables.option_sales(self.spark, self.data_dir)

    @cached_property
    def options(self) -> DataFrame:
        return tables.option_catalog(self.spark, self.data_dir)

    @cached_property
    def items(self) -> DataFrame:
        return tables.item_catalog(self.spark, self.data_dir)

    @cached_property
    def events(self) -> DataFrame:
        return tables.calendar_events(self.spark, self.data_dir)

    @cached_property
    def template(self) -> DataFrame:
        return tables.submission_template(self.spark, self.data_dir)

    @cached_property
    def span(self) -> tuple[dt.date, dt.date]:
        return panel.sales_span(self.sales)

    @property
    def first(self) -> dt.date:
        return self.span[0]

    @property
    def last(self) -> dt.date:
        return self.span[1]

    @cached_property
    def fingerprint(self) -> str:
        """A short text that changes with any row of the sales, catalogues or events."""
        total = 0
        for table in (self.sales, self.options, self.items, self.events):
            row_hash = F.xxhash64(*table.columns).cast("decimal(38,0)")
            total = total * 1_000_003 + int(table.agg(F.sum(row_hash)).first()[0] or 0) + table.count()
        return f"{total % (1 << 64):016x}"

    @cached_property
    def history(self) -> panel.History:
        return panel.densify_daily(self.sales, self.options, self.span)

    @property
    def y(self) -> DataFrame:
        return self.history.frame

    @cached_property
    def item_history(self) -> DataFrame:
        return panel.item_history(self.sales, self.options, self.span)

    @cached_property
    def mapping(self) -> DataFrame:
        return panel.hierarchy_mapping(self.options, self.items)

    @cached_property
    def attributes(self) -> DataFrame:
        return panel.daily_attributes(self.sales)

    @cached_property
    def enriched(self) -> DataFrame:
        return panel.enrich_panel(self.history, self.options, self.items, self.attributes, self.events)
