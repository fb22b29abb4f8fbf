"""Sessionise the clickstream as it arrives and emit each visit once it is closed.

Input arrives in ``received_at`` order (the file source takes files in
modification-time order, so files must be delivered in arrival order). An event counts only when it arrives
at most ``max_lag`` after its ``event_time`` (earlier or negative lags count);
later arrivals are dropped and counted per micro-batch in a side table.

Because input is in arrival order, once the newest arrival is ``W`` every
future counted event has ``event_time >= W - max_lag``. A visit ending at
``e`` can therefore no longer grow, merge or be preceded by a new visit once
``e + gap < W - max_lag``; such visits are final and are emitted with their
number (the visitor's emitted count so far plus their position).

State, written as a snapshot per micro-batch id, is the pending events of
open visits (bounded by the lateness horizon) and one emitted-visit counter
per visitor. Emitted visits, late counts and state are all keyed by the batch
id, so a replayed batch rewrites identical files. At the end of the input the
pending visits are complete, and :func:`final_sessions` summarises them with
the emitted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import norm_key
from shoplens.functions.periods import ts_lit
from shoplens.operators.behavior import session_summary
from shoplens.sources.clean import event_reject_reason
from shoplens.sources.schemas import WEB_EVENTS
from shoplens.streaming.common import latest_snapshot, read_files, run_to_end, snapshot_name

EVENT_COLUMNS = ["event_id", "visitor_id", "event_time", "event_type", "utm_source", "device",
                 "received_at"]
# Of copies received together the first in this order counts; columns after it change nothing that is kept.
_TIE = ["visitor_id", "customer_id", "event_time", "event_type", "product_id", "order_id",
        "page_url", "utm_source", "device"]


def _interval(seconds: int):
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def _visits(pending: DataFrame, gap_seconds: int) -> DataFrame:
    """Pending events with the visit's number among the visitor's pending ones, and its end.

    Pending events are bounded by a micro-batch and the lateness horizon, so even the
    busiest visitor's fit one task, and one ordered pass per visitor is enough.
    """
    of_visitor = Window.partitionBy("visitor_id").orderBy("event_time", "event_id")
    starts = F.coalesce(F.col("event_time") > F.lag("event_time").over(of_visitor) + _interval(gap_seconds), F.lit(True))
    numbered = (pending.select("*", starts.cast("int").alias("_starts"), F.row_number().over(of_visitor).alias("seq"))
                .withColumn("session_no", F.sum("_starts").over(of_visitor.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.drop("_starts").withColumn("_end", F.max("event_time").over(Window.partitionBy("visitor_id", "session_no")))


def _summaries(visits: DataFrame, counts: DataFrame | None) -> DataFrame:
    """One row per visit, numbered after each visitor's emitted visits."""
    found = session_summary(visits)
    before = F.lit(0)
    if counts is not None:
        found, before = found.join(counts, "visitor_id", "left"), F.coalesce("emitted", F.lit(0))
    return found.withColumn("session_no", (F.col("session_no") + before).cast("int")).drop("emitted")


def stream_sessions(spark: SparkSession, source: str, root: str, gap_seconds: int = 1800,
                    max_lag_seconds: int = 48 * 3600, files_per_trigger: int = 1,
                    available_now: bool = True, bytes_per_trigger: int | None = None):
    """Run the sessionising stream over raw clickstream files in ``source``."""
    gap, lag = _interval(gap_seconds), _interval(max_lag_seconds)

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = (batch.where(event_reject_reason().isNull())
                 .withColumn("event_type", norm_key("event_type")))
        w = Window.partitionBy("event_id").orderBy(
            "received_at", *[F.asc_nulls_first(c) for c in _TIE])
        first = valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*EVENT_COLUMNS)
        pending = latest_snapshot(spark, f"{root}/pending", below=batch_id)
        counts = latest_snapshot(spark, f"{root}/counts", below=batch_id)
        clock = latest_snapshot(spark, f"{root}/clock", below=batch_id)
        if pending is not None:
            first = first.join(pending.select("event_id"), "event_id", "left_anti")
        newest = batch.agg(F.max("received_at").alias("newest"))
        if clock is not None:
            newest = newest.unionByName(clock).agg(F.max("newest").alias("newest"))
        now = newest.first()["newest"]
        is_late = F.col("received_at") > F.col("event_time") + lag
        # Both are read by several outputs below, kept for this batch only (bounded by the
        # lateness horizon) and rebuilt from the replayable batch if lost.
        first = first.persist()
        counted = first.where(~is_late)
        visits = _visits(counted if pending is None else pending.unionByName(counted), gap_seconds).persist()
        try:
            (first.where(is_late).agg(F.count(F.lit(1)).alias("late_events"))
             .withColumn("batch", F.lit(batch_id))
             .write.mode("overwrite").parquet(f"{root}/late/{snapshot_name(batch_id)}"))
            closed = F.coalesce(F.col("_end") + gap < ts_lit(now) - lag, F.lit(False)) if now else F.lit(False)
            _summaries(visits.where(closed), counts).write.mode("overwrite").parquet(
                f"{root}/sessions/{snapshot_name(batch_id)}")
            visits.where(~closed).select(*EVENT_COLUMNS).write.mode("overwrite").parquet(
                f"{root}/pending/{snapshot_name(batch_id)}")
            # Numbers count up from 1, so the highest is how many visits were emitted.
            emitted = visits.where(closed).groupBy("visitor_id").agg(F.max("session_no").alias("emitted"))
            if counts is not None:
                emitted = emitted.unionByName(counts).groupBy("visitor_id").agg(F.sum("emitted").alias("emitted"))
            emitted.write.mode("overwrite").parquet(f"{root}/counts/{snapshot_name(batch_id)}")
            newest_seen = ts_lit(now) if now else F.lit(None).cast("timestamp_ntz")
            spark.range(1).select(newest_seen.alias("newest")).write.mode("overwrite").parquet(
                f"{root}/clock/{snapshot_name(batch_id)}")
        finally:
            visits.unpersist()
            first.unpersist()

    raw = read_files(spark, source, WEB_EVENTS, files_per_trigger, bytes_per_trigger)
    trig = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    q = (raw.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(**trig).start())
    if available_now:
        run_to_end(q)
    return q


def final_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Emitted visits plus the visits still pending at the end of the input."""
    pending = latest_snapshot(spark, f"{root}/pending")
    counts = latest_snapshot(spark, f"{root}/counts")
    emitted = spark.read.parquet(f"{root}/sessions")
    if "batch" in emitted.columns:
        emitted = emitted.drop("batch")
    if pending is None:
        return emitted
    return emitted.unionByName(_summaries(_visits(pending, gap_seconds), counts))


def late_event_count(spark: SparkSession, root: str) -> DataFrame:
    """Dropped late arrivals per micro-batch."""
    return spark.read.parquet(f"{root}/late")
