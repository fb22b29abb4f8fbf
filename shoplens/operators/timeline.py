"""Per-visitor event timelines that stay balanced when one visitor is huge.

Session numbers, positions inside a session and the next event all depend on a
visitor's whole history in event order ``(event_time, event_id)``. A plain
window partitioned by visitor would put a crawler that sends a third of all
rows into a single task. Here the window is partitioned by visitor *and time
slice* (an hour unless the caller says otherwise), and a small summary with one
row per visitor and slice (first and last event, row and session-start counts)
carries the state across slices. Only that summary is windowed per visitor, so
the largest task holds one visitor's slice of events, and the exact answer is
the same as a single ordered pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _gap(seconds: int) -> Column:
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def time_slice(at: str | Column, seconds: int) -> Column:
    """Number of the ``seconds`` long slice of time that a timestamp lies in."""
    at = F.col(at) if isinstance(at, str) else at
    return F.floor(F.unix_seconds(at.cast("timestamp")) / seconds)


def sessionize(events: DataFrame, gap_seconds: int = 1800, key: str = "visitor_id",
               slice_seconds: int = 3600) -> DataFrame:
    """Add ``session_no`` (from 1 per visitor), ``seq`` (position in the session,
    from 1) and ``next_type`` (type of the next event in the same session, null
    for the last one).

    A session starts at a visitor's first event and at every event that
    follows the previous one by strictly more than ``gap_seconds``. ``slice_seconds``
    sets how much of a visitor's time one task holds; it never changes the result.
    """
    gap = _gap(gap_seconds)
    t, i = F.col("event_time"), F.col("event_id")
    ev = events.withColumn("_b", time_slice("event_time", slice_seconds))
    wb = Window.partitionBy(key, "_b").orderBy("event_time", "event_id")
    upto = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.select(
        "*", F.row_number().over(wb).alias("_rn"),
        F.lag("event_time").over(wb).alias("_prev_t"),
        F.lead("event_time").over(wb).alias("_next_t"),
        F.lead("event_type").over(wb).alias("_next_type"))
    inner_start = F.col("_prev_t").isNotNull() & (t > F.col("_prev_t") + gap)
    ev = ev.withColumn("_is", inner_start.cast("int"))
    ev = ev.select(
        "*", F.sum("_is").over(upto).alias("_starts_upto"),
        F.max(F.when(F.col("_is") == 1, F.col("_rn"))).over(upto).alias("_last_start_rn"))

    order = F.struct(t, i)
    parts = (ev.groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("event_time").alias("_first_t"),
        F.max("event_time").alias("_last_t"),
        F.min_by("event_type", order).alias("_first_type"),
        F.sum("_is").alias("_inner_starts"),
        F.max(F.when(F.col("_is") == 1, F.col("_rn"))).alias("_max_start_rn")))
    wv = Window.partitionBy(key).orderBy("_b")
    before = wv.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "*", F.lag("_last_t").over(wv).alias("_ps_last_t"),
        F.lead("_first_t").over(wv).alias("_ns_first_t"),
        F.lead("_first_type").over(wv).alias("_ns_first_type"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"))
    first_is_start = (F.col("_ps_last_t").isNull()
                      | (F.col("_first_t") > F.col("_ps_last_t") + gap)).cast("int")
    parts = parts.withColumn("_fs", first_is_start)
    last_pos = (F.when(F.col("_max_start_rn").isNotNull(),
                       F.col("_rows_before") + F.col("_max_start_rn"))
                .when(F.col("_fs") == 1, F.col("_rows_before") + 1))
    parts = parts.select(
        key, "_b", "_n", "_fs", "_rows_before", "_ps_last_t", "_ns_first_t", "_ns_first_type",
        F.coalesce(F.sum(F.col("_inner_starts") + F.col("_fs")).over(before), F.lit(0))
        .alias("_starts_before"),
        F.last(last_pos, ignorenulls=True).over(before).alias("_carried_start"))

    j = ev.join(parts, [key, "_b"])
    pos = F.col("_rows_before") + F.col("_rn")
    start_pos = (F.when(F.col("_last_start_rn").isNotNull(),
                        F.col("_rows_before") + F.col("_last_start_rn"))
                 .when(F.col("_fs") == 1, F.col("_rows_before") + 1)
                 .otherwise(F.col("_carried_start")))
    last_in_slice = F.col("_rn") == F.col("_n")
    next_t = F.when(last_in_slice, F.col("_ns_first_t")).otherwise(F.col("_next_t"))
    next_any = F.when(last_in_slice, F.col("_ns_first_type")).otherwise(F.col("_next_type"))
    same = next_t.isNotNull() & (next_t <= t + gap)
    out = j.select(
        *events.columns,
        (F.col("_starts_before") + F.col("_fs") + F.col("_starts_upto")).cast("int")
        .alias("session_no"),
        (pos - start_pos + 1).cast("int").alias("seq"),
        F.when(same, next_any).alias("next_type"))
    return out
