"""Streaming order jobs: status-feed upserts and hourly KPIs.

Both keep their state per order month, and a micro-batch rewrites only the months
that it touches, as ``state/batch=N/month_key=M``. A small manifest per batch maps every
month to the batch holding its latest version. A batch counts once its manifest is
committed, and a replayed batch reads only versions older than itself, so the final
table is the same whatever point the job was stopped at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import money
from shoplens.operators import orders as order_ops
from shoplens.sources.schemas import ORDER_UPDATES, SHOP_ORDERS
from shoplens.streaming.common import latest_snapshot, read_files, run_to_end, snapshot_name


def order_month() -> Column:
    return F.coalesce(F.date_format("order_ts", "yyyy-MM"), F.lit("none")).alias("order_month")


def merge_months(partial: DataFrame, root: str, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Combine a micro-batch's ``partial`` state with that of the order months it touches."""
    spark = partial.sparkSession
    partial = partial.persist()
    try:
        # One entry per order month: bounded by the calendar, not by the data.
        touched = sorted(r["order_month"] for r in partial.select("order_month").distinct().collect())
        versions = month_versions(spark, root, below=batch_id)
        prev = [state_path(root, versions[m], m) for m in touched if m in versions]
        state = combine(spark.read.schema(partial.schema).parquet(*prev), partial) if prev else partial
        if touched:
            (state.withColumn("month_key", F.col("order_month")).hint("rebalance", "month_key")
             .write.mode("overwrite").partitionBy("month_key").parquet(f"{root}/state/{snapshot_name(batch_id)}"))
    finally:
        partial.unpersist()
    versions.update({m: batch_id for m in touched})
    manifest = spark.createDataFrame(sorted(versions.items()), "month_key string, batch bigint")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{root}/manifest/{snapshot_name(batch_id)}")


def stream_order_updates(spark: SparkSession, orders: DataFrame, source: str, root: str,
                         files_per_trigger: int = 1, available_now: bool = True,
                         bytes_per_trigger: int | None = None):
    """Upsert each micro-batch of the status feed into the order status state by order.

    The state is the order-insensitive fold of :mod:`shoplens.operators.orders`
    (latest update, earliest milestone times): an older or repeated update can
    never overwrite a newer one. Updates for unknown orders are quarantined.
    """
    known = orders.select("order_id", order_month())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        norm = batch.withColumn("status", F.lower(F.trim("status")))
        good = norm.join(known, "order_id")
        bad = norm.join(known, "order_id", "left_anti").withColumn(
            "reject_reason", F.lit("unknown_order"))
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/{snapshot_name(batch_id)}")
        merge_months(order_ops.fold_updates(good, carry=("order_month",)), root, batch_id,
                     lambda *states: order_ops.combine_states(*states, carry=("order_month",)))

    feed = read_files(spark, source, ORDER_UPDATES, files_per_trigger, bytes_per_trigger)
    trig = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    q = (feed.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(**trig).start())
    if available_now:
        run_to_end(q)
    return q


def state_path(root: str, batch_id: int, month_key: str) -> str:
    return f"{root}/state/{snapshot_name(batch_id)}/month_key={month_key}"


def month_versions(spark: SparkSession, root: str, below: int | None = None) -> dict[str, int]:
    """Order month -> batch holding its latest state, from the last committed manifest."""
    manifest = latest_snapshot(spark, f"{root}/manifest", below=below)
    if manifest is None:
        return {}
    return {r["month_key"]: int(r["batch"]) for r in manifest.collect()}


def order_status_from_stream(spark: SparkSession, orders: DataFrame, root: str) -> DataFrame:
    """The order status table as of the last committed micro-batch."""
    versions = month_versions(spark, root)
    if versions:
        state = spark.read.parquet(*[state_path(root, b, m) for m, b in versions.items()])
    else:
        state = order_ops.fold_updates(spark.createDataFrame([], ORDER_UPDATES))
    return order_ops.status_table(orders, state.select(*[c for c in state.columns
                                                         if c != "order_month"]))


def hour_of(ts: str) -> Column:
    """Start of the hour on the store's clock, whatever the session's time zone."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def _hourly(rows: DataFrame, orders: Column, revenue: str) -> DataFrame:
    """Orders and revenue per hour and customer."""
    return rows.groupBy("order_month", "hour_start", "customer_id").agg(
        orders.alias("orders"), money(F.sum(revenue)).alias("revenue"))


def stream_order_kpis(spark: SparkSession, source: str, root: str, files_per_trigger: int = 1,
                      available_now: bool = True, bytes_per_trigger: int | None = None):
    """Hourly orders, revenue and buyers kept current as orders stream in.

    The state has a row per hour and customer, so that hourly buyers are the distinct
    non-null customers of an hour. No order is ever dropped for being late: it brings
    back the month that it belongs to.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(order_month(), hour_of("order_ts").alias("hour_start"), "customer_id", "total_amount")
        merge_months(_hourly(rows, F.count(F.lit(1)), "total_amount"), root, batch_id,
                     lambda old, new: _hourly(old.unionByName(new), F.sum("orders"), "revenue"))

    stream = read_files(spark, source, SHOP_ORDERS, files_per_trigger, bytes_per_trigger)
    trig = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    q = (stream.writeStream.foreachBatch(add)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(**trig).start())
    if available_now:
        run_to_end(q)
    return q


def hourly_kpis_from_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly KPIs as of the last committed micro-batch of :func:`stream_order_kpis`."""
    if latest_snapshot(spark, f"{root}/manifest") is None:
        raise ValueError("no committed micro-batch yet")
    paths = [state_path(root, b, m) for m, b in month_versions(spark, root).items()]
    schema = "hour_start timestamp_ntz, customer_id bigint, orders bigint, revenue decimal(38,2)"
    state = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return state.groupBy(F.col("hour_start").cast("timestamp_ntz").alias("hour_start")).agg(
        F.sum("orders").cast("bigint").alias("orders"), money(F.sum("revenue")).alias("revenue"),
        F.count("customer_id").cast("bigint").alias("buyers"))
