"""Marketing attribution: which touch gets credit for a purchase.

A touch is a valid event with a non-null ``utm_source``. Touch lookups are
as-of matches done with windows on slices of a visitor's time, or equi-joins on
``(visitor, day)``, so a visitor with a huge history is split and no touch is
joined to every purchase of its visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money
from shoplens.operators.behavior import seconds_between
from shoplens.operators.timeline import time_slice


def attribute_conversions(events: DataFrame, lookback_seconds: int = 86400,
                          goal: str = "purchase", slice_seconds: int = 3600) -> DataFrame:
    """Give each goal event the visitor's latest earlier touch at most ``lookback`` old.

    Goals and touches are ordered within slices of a visitor's time, where ``last(...,
    ignorenulls)`` over the preceding rows is the as-of match. A goal without a touch in
    its own slice takes the last one of the slices before, from a summary with one row per
    visitor and slice. At equal ``(event_time, event_id)`` the goal row sorts first, so an
    event is never its own touch.
    """
    touches = events.where(F.col("utm_source").isNotNull()).select(
        "visitor_id", "event_time", "event_id", F.lit(1).alias("_kind"),
        F.struct(F.col("event_id").alias("touch_event_id"), "utm_source",
                 F.col("event_time").alias("touch_time")).alias("_touch"))
    goals = events.where(F.col("event_type") == goal).select(
        "visitor_id", "event_time", "event_id", F.lit(0).alias("_kind"),
        F.lit(None).cast(touches.schema["_touch"].dataType).alias("_touch"), "order_id")
    both = (goals.unionByName(touches, allowMissingColumns=True)
            .withColumn("_b", time_slice("event_time", slice_seconds)))
    within = (Window.partitionBy("visitor_id", "_b").orderBy("event_time", "event_id", "_kind")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = Window.partitionBy("visitor_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("visitor_id", "_b")
               .agg(F.max_by("_touch", F.when(F.col("_kind") == 1, F.struct("event_time", "event_id"))).alias("_last"))
               .select("visitor_id", "_b", F.last("_last", ignorenulls=True).over(before).alias("_carried")))
    matched = (both.withColumn("_m", F.last("_touch", ignorenulls=True).over(within)).where(F.col("_kind") == 0)
               .join(carried, ["visitor_id", "_b"]).withColumn("_m", F.coalesce("_m", "_carried")))
    fresh = F.col("_m.touch_time") >= F.col("event_time") - F.expr(
        f"INTERVAL {int(lookback_seconds)} SECONDS")
    m = F.when(fresh, F.col("_m"))
    return matched.select(
        "event_id", "visitor_id", "order_id", m["touch_event_id"].alias("touch_event_id"),
        m["utm_source"].alias("utm_source"),
        F.when(fresh, seconds_between("_m.touch_time", "event_time")).alias("seconds_since_touch"))


def _first_purchase_per_order(events: DataFrame) -> DataFrame:
    """For each order id, its earliest valid purchase event in event order."""
    p = events.where((F.col("event_type") == "purchase") & F.col("order_id").isNotNull())
    return (p.groupBy("order_id")
            .agg(F.min(F.struct("event_time", "event_id", "visitor_id")).alias("e"))
            .select("order_id", F.col("e.event_id").alias("event_id"),
                    F.col("e.event_time").alias("event_time"),
                    F.col("e.visitor_id").alias("visitor_id")))


def last_touch_channel_revenue(events: DataFrame, orders: DataFrame,
                               lookback_seconds: int = 86400) -> DataFrame:
    """Revenue of web and app orders credited to the source of their last touch.

    ``(none)`` marks tracked orders without a touch, ``(untracked)`` orders no
    valid purchase event carries.
    """
    site = orders.where(F.col("channel").isin("web", "app")).select("order_id", "total_amount")
    firsts = _first_purchase_per_order(events).select("order_id", "event_id")
    attributed = attribute_conversions(events, lookback_seconds).select("event_id", "utm_source")
    credit = firsts.join(attributed, "event_id", "left").select(
        "order_id", F.coalesce("utm_source", F.lit("(none)")).alias("channel"))
    j = site.join(credit, "order_id", "left").select(
        F.coalesce("channel", F.lit("(untracked)")).alias("channel"), "total_amount")
    return j.groupBy("channel").agg(F.count(F.lit(1)).alias("orders"),
                                    money(F.sum("total_amount")).alias("revenue"))


def linear_touch_attribution(events: DataFrame, orders: DataFrame,
                             lookback_days: int = 7) -> DataFrame:
    """Share each tracked order's revenue equally among its touches in the lookback.

    Each purchase is expanded into the ``lookback_days + 1`` days it can reach
    and joined to touches on ``(visitor, day)``, an equality key that keeps a
    busy visitor's work split by day.
    """
    site = orders.where(F.col("channel").isin("web", "app")).select("order_id", "total_amount")
    purchases = _first_purchase_per_order(events).join(site, "order_id")
    reach = purchases.select(
        "order_id", "total_amount", "visitor_id", F.col("event_time").alias("p_time"),
        F.col("event_id").alias("p_id"),
        F.explode(F.sequence(F.date_sub(F.to_date("event_time"), lookback_days),
                             F.to_date("event_time"))).alias("_b"))
    touches = events.where(F.col("utm_source").isNotNull()).select(
        "visitor_id", F.to_date("event_time").alias("_b"), F.col("event_time").alias("t_time"),
        F.col("event_id").alias("t_id"), "utm_source")
    lo = F.col("p_time") - F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    pairs = (reach.join(touches, ["visitor_id", "_b"])
             .where((F.struct("t_time", "t_id") < F.struct("p_time", "p_id"))
                    & (F.col("t_time") >= lo))
             .select("order_id", "utm_source"))
    n = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    credited = (pairs.join(n, "order_id").join(purchases.select("order_id", "total_amount"),
                                               "order_id")
                .select("order_id", F.col("utm_source").alias("channel"),
                        (F.col("total_amount").cast("double") / F.col("_n")).alias("credit")))
    untouched = (purchases.join(n, "order_id", "left_anti")
                 .select("order_id", F.lit("(none)").alias("channel"),
                         F.col("total_amount").cast("double").alias("credit")))
    allc = credited.unionByName(untouched)
    return allc.groupBy("channel").agg(F.count_distinct("order_id").alias("orders"),
                                       F.sum("credit").alias("credited_revenue"))
