"""Stream raw clickstream files into the clean events table.

Rows are validated and normalised exactly as in the batch load. Duplicates are
removed within a 24-hour arrival horizon: a copy is dropped when another copy
of the same ``event_id`` arrived at most 24 hours before it (copies with equal
``received_at`` count as one); a later copy is kept as a new row.

Each micro-batch is handled in ``foreachBatch`` with built-in expressions: the
batch is unioned with a small state table holding, per ``event_id``, the last
arrival inside the horizon, and a window per ``event_id`` applies the rule.
The state keeps only arrivals within 24 hours of the newest one (input comes
in arrival order), so it is bounded by one day of events. Every write is keyed
by the micro-batch id (valid rows go to ``event_date=.../batch=...``
partitions, state and quarantine to ``batch=...`` snapshots), so a batch
replayed after a restart rewrites the same files: exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import norm_key
from shoplens.functions.joins import with_one_row
from shoplens.sources.clean import CLEAN_EVENT_COLUMNS, event_reject_reason, parse_attrs
from shoplens.sources.schemas import WEB_EVENTS
from shoplens.sources.tables import write_table
from shoplens.streaming.common import latest_snapshot, read_files, run_to_end, snapshot_name

HORIZON_SECONDS = 24 * 3600

_TIE = ["visitor_id", "customer_id", "event_time", "event_type", "product_id", "order_id",
        "page_url", "utm_source", "device", "search_query", "payload"]


def dedup_batch(good: DataFrame, state: DataFrame | None, horizon_seconds: int = HORIZON_SECONDS
                ) -> tuple[DataFrame, DataFrame]:
    """Apply the arrival-horizon rule to one batch given the previous arrivals.

    Returns the kept rows and the new state ``(event_id, last_arrival)``.
    """
    horizon = F.expr(f"INTERVAL {int(horizon_seconds)} SECONDS")
    rows = good.withColumn("_state", F.lit(False))
    if state is not None:
        marks = state.select("event_id", F.col("last_arrival").alias("received_at"),
                             F.lit(True).alias("_state"))
        rows = rows.unionByName(marks, allowMissingColumns=True)
    w = Window.partitionBy("event_id").orderBy(
        "received_at", F.desc("_state"), *[F.asc_nulls_first(c) for c in _TIE])
    prev = F.lag("received_at").over(w)
    rows = rows.withColumn("_prev", prev)
    keep = (~F.col("_state") & (F.col("_prev").isNull()
                                | (F.col("received_at") > F.col("_prev") + horizon)))
    kept = rows.where(keep).drop("_state", "_prev")
    newest = rows.agg(F.max("received_at").alias("_newest"))
    last = rows.groupBy("event_id").agg(F.max("received_at").alias("last_arrival"))
    new_state = with_one_row(last, newest).where(F.col("last_arrival") >= F.col("_newest") - horizon).drop("_newest")
    return kept, new_state


def stream_web_events(spark: SparkSession, source: str, table: str, quarantine: str,
                      root: str, files_per_trigger: int = 1, available_now: bool = True,
                      bytes_per_trigger: int | None = None):
    """Append valid, horizon-deduplicated events to ``table`` as files arrive.

    ``source`` is a folder (or glob) of raw parquet files arriving in
    ``received_at`` order; ``root`` holds the checkpoint and the state.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        # Read by the quarantine, the appended rows and the new state.
        tagged = batch.withColumn("reject_reason", event_reject_reason()).persist()
        try:
            bad = tagged.where(F.col("reject_reason").isNotNull())
            bad.write.mode("overwrite").parquet(f"{quarantine}/{snapshot_name(batch_id)}")
            good = (tagged.where(F.col("reject_reason").isNull())
                    .withColumn("event_type", norm_key("event_type"))
                    .drop("reject_reason", "referrer"))
            state = latest_snapshot(spark, f"{root}/state", below=batch_id)
            kept, new_state = dedup_batch(good, state)
            out = kept.select(
                "event_id", "visitor_id", "customer_id", "event_time", "event_type", "product_id",
                "order_id", "page_url", "utm_source", "device", "search_query",
                parse_attrs("payload").alias("attrs"), "received_at",
                F.to_date("event_time").alias("event_date"), F.lit(batch_id).alias("batch"))
            write_table(out.hint("rebalance", "event_date"), table, partition_by=["event_date", "batch"],
                        mode="overwrite")
            new_state.write.mode("overwrite").parquet(f"{root}/state/{snapshot_name(batch_id)}")
        finally:
            tagged.unpersist()

    raw = read_files(spark, source, WEB_EVENTS, files_per_trigger, bytes_per_trigger)
    trig = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    q = (raw.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(**trig).start())
    if available_now:
        run_to_end(q)
    return q


def read_stream_events(spark: SparkSession, table: str) -> DataFrame:
    """The clean events table written by :func:`stream_web_events`."""
    return spark.read.parquet(table).select(*CLEAN_EVENT_COLUMNS)
