"""Access to one store's raw tables and their cleaned forms.

A :class:`Store` reads the raw exports from a folder (``<name>.parquet``) with
their declared schemas and hands out the cleaned DataFrames that most analyses
start from. Everything stays lazy; nothing is cached, so each job's plan is
pruned and pushed down to exactly the columns and rows it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.clean import clean_order_lines, clean_orders, clean_web_events
from shoplens.sources.tables import read_current, read_store_table


class Store:
    """The raw and cleaned tables of one store data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, clean_events_table: str | None = None):
        """``clean_events_table`` optionally names the table written by the event load
        (:func:`shoplens.plans.maintain.load_web_events`); reports then read it, pruned
        to their columns and dates, instead of re-cleaning the raw clickstream."""
        self.spark = spark
        self.data_dir = data_dir
        self.clean_events_table = clean_events_table

    def raw(self, name: str) -> DataFrame:
        """A raw table read with its declared schema."""
        return read_store_table(self.spark, self.data_dir, name)

    @property
    def orders(self) -> DataFrame:
        """``shop_orders`` exactly as recorded (all rows)."""
        return self.raw("shop_orders")

    def clean_events(self) -> tuple[DataFrame, DataFrame]:
        return clean_web_events(self.raw("web_events"))

    def valid_events(self) -> DataFrame:
        """Valid, deduplicated clickstream events."""
        if self.clean_events_table:
            from shoplens.sources.clean import CLEAN_EVENT_COLUMNS
            return read_current(self.spark, self.clean_events_table, self.clean_events()[0].schema).select(*CLEAN_EVENT_COLUMNS)
        return self.clean_events()[0]

    def clean_orders(self) -> tuple[DataFrame, DataFrame]:
        return clean_orders(self.orders)

    def clean_lines(self) -> tuple[DataFrame, DataFrame]:
        return clean_order_lines(self.raw("order_lines"), self.orders, self.raw("products"))

    def valid_lines(self) -> DataFrame:
        """Valid order lines with order date, customer, brand, category, gross and net."""
        return self.clean_lines()[0]
