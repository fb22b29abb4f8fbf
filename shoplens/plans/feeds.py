"""Change feeds merged into tables that are kept in parts, so that a run costs what is new.

A feed comes whole or in pieces, in any order, and may repeat rows. Its table is divided
into parts: order months, or groups of customers. Each part keeps the feed rows that it has
applied and the state derived from them. A run finds the rows that are new and rewrites
only the parts that they touch. It writes to a folder of its own, and last of all a
manifest that says which folder holds each part: an interrupted run leaves the table as it
was, and its rows are still new to the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.operators import customers
from shoplens.operators import orders as order_ops
from shoplens.sources import fs
from shoplens.sources.tables import read_current, replace_table

PROFILE_PARTS = 256


def _folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that holds each part, one entry per part."""
    if not fs.list_names(spark, f"{root}/manifest"):
        return {}
    return {r.part: r.folder for r in read_current(spark, f"{root}/manifest").collect()}


def _read(spark: SparkSession, folders: dict[str, str], table: str, schema: StructType) -> DataFrame:
    """The ``rows`` or the ``state`` of the given parts."""
    paths = [f"{folder}/{table}/of={part}" for part, folder in folders.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_feed(feed: DataFrame, root: str, derive: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Apply the rows of ``feed`` that no run has applied yet; returns the parts that they touch.

    ``feed`` has a text column ``part``. ``derive`` makes the state of parts from all their feed
    rows, and keeps ``part``. Rows that are equal, nulls included, count once.
    """
    spark = feed.sparkSession
    folders = _folders(spark, root)

    def of(parts: list[str]) -> DataFrame:
        return _read(spark, {p: folders[p] for p in parts if p in folders}, "rows", feed.schema)

    def names(rows: DataFrame) -> list[str]:
        return sorted(r.part for r in rows.select("part").distinct().collect())

    touched = names(feed.subtract(of(names(feed))))
    if not touched:
        return []
    folder = f"{root}/runs/{uuid.uuid4().hex}"
    rows = feed.where(F.col("part").isin(touched)).union(of(touched)).distinct()
    rows.withColumn("of", F.col("part")).hint("rebalance", "of").write.partitionBy("of").parquet(f"{folder}/rows")
    folders |= dict.fromkeys(touched, folder)
    state = derive(of(touched))
    state.withColumn("of", F.col("part")).hint("rebalance", "of").write.partitionBy("of").parquet(f"{folder}/state")
    replace_table(spark.createDataFrame(sorted(folders.items()), "part string, folder string").coalesce(1), f"{root}/manifest")
    return touched


# Order status ---------------------------------------------------------------------

def _folded(rows: DataFrame) -> DataFrame:
    return order_ops.fold_updates(rows, carry=("part",))


def merge_status_feed(orders: DataFrame, updates: DataFrame, root: str) -> list[str]:
    """Merge new rows of the order status feed; returns the order months that changed.

    Updates of unknown orders go to ``quarantine`` and are tried again by the next run.
    """
    good, unknown = order_ops.split_updates(orders, updates)
    replace_table(unknown, f"{root}/quarantine")
    months = orders.select("order_id", F.coalesce(F.date_format("order_ts", "yyyy-MM"), F.lit("none")).alias("part")).distinct()
    return merge_feed(good.join(months, "order_id").select(*updates.columns, "part"), root, _folded)


def read_order_status(orders: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """The current status of every order, from what was merged below ``root``."""
    spark = orders.sparkSession
    schema = _folded(updates.withColumn("part", F.lit(""))).schema
    return order_ops.status_table(orders, _read(spark, _folders(spark, root), "state", schema).drop("part"))


# Customer profiles ------------------------------------------------------------------

def _group(customer_id: str = "customer_id"):
    return F.format_string("%03d", F.pmod(F.xxhash64(customer_id), F.lit(PROFILE_PARTS))).alias("part")


def _versions(shoppers: DataFrame, rows: DataFrame) -> DataFrame:
    """Profile versions of the customers that have feed rows."""
    changed = shoppers.join(rows.select("customer_id"), "customer_id", "left_semi")
    return customers.shopper_history(changed, rows.drop("part")).select("*", _group())


def merge_profile_feed(shoppers: DataFrame, updates: DataFrame, root: str) -> list[str]:
    """Merge new rows of the profile feed; returns the groups of customers that changed.

    Updates of unknown customers go to ``quarantine`` and are tried again by the next run.
    """
    good, unknown = customers.split_profile_updates(shoppers, updates)
    replace_table(unknown, f"{root}/quarantine")
    return merge_feed(good.select(*updates.columns, _group()), root, lambda rows: _versions(shoppers, rows))


def read_profile_versions(shoppers: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """All versions of all profiles; accounts without updates have their first one."""
    spark = shoppers.sparkSession
    none = updates.limit(0)
    merged = _read(spark, _folders(spark, root), "state", _versions(shoppers, none.select("*", _group())).schema).drop("part")
    untouched = shoppers.join(merged.select("customer_id"), "customer_id", "left_anti")
    return merged.unionByName(customers.shopper_history(untouched, none))
