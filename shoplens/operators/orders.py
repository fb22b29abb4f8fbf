"""Order status, fulfilment, cancellations and returns.

The status feed is folded per order with order-insensitive aggregates (latest
update by ``(changed_at, stage)``, earliest time of each milestone), so the
same fold merges a new batch into an existing status table: combining two
partial states gives the state of all their rows, and repeated rows change
nothing. That is what makes reruns and streamed micro-batches idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import money, norm_key, ratio
from shoplens.functions.joins import join_null_safe
from shoplens.functions.periods import month_calendar, month_start, ts_lit
from shoplens.functions.ranking import grouped_exact_quantiles

# Order lifecycle stages, earliest first; at equal change times the later stage wins.
STAGES = ("placed", "paid", "shipped", "delivered", "returned", "cancelled")
MILESTONES = ("paid", "shipped", "delivered", "returned", "cancelled")

STATUS_COLUMNS = ("order_id", "status", "status_at", "paid_at", "shipped_at", "delivered_at",
                  "returned_at", "cancelled_at")


def stage_rank(status):
    """Position of a normalised status in :data:`STAGES` (-1 when unknown)."""
    expr = F.lit(-1)
    for i, s in enumerate(STAGES):
        expr = F.when(status == s, F.lit(i)).otherwise(expr)
    return expr


def split_updates(orders: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalised feed rows for known orders, and the quarantined ones for unknown orders."""
    norm = updates.withColumn("status", norm_key("status"))
    known = orders.select("order_id").distinct()
    good = norm.join(known, "order_id", "left_semi")
    bad = norm.join(known, "order_id", "left_anti").withColumn(
        "reject_reason", F.lit("unknown_order"))
    return good, bad


def fold_updates(updates: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Partial status state per order from normalised feed rows.

    ``carry`` names columns fixed per order (such as its month) kept in the state.
    """
    rank = stage_rank(F.col("status"))
    return updates.groupBy("order_id", *carry).agg(
        F.max(F.struct(F.col("changed_at"), rank.alias("rank"), F.col("status")))
        .alias("latest"),
        *[F.min(F.when(F.col("status") == m, F.col("changed_at"))).alias(f"{m}_at")
          for m in MILESTONES])


def combine_states(*states: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Merge partial states (existing table and new batches) into one state per order."""
    allrows = states[0]
    for s in states[1:]:
        allrows = allrows.unionByName(s)
    return allrows.groupBy("order_id", *carry).agg(
        F.max("latest").alias("latest"), *[F.min(f"{m}_at").alias(f"{m}_at") for m in MILESTONES])


def status_table(orders: DataFrame, state: DataFrame) -> DataFrame:
    """Current status per order from its creation row and the folded feed state."""
    base = orders.select("order_id", norm_key("status").alias("_created"), "order_ts")
    j = base.join(state, "order_id", "left")
    return j.select(
        "order_id", F.coalesce(F.col("latest.status"), F.col("_created")).alias("status"),
        F.coalesce(F.col("latest.changed_at"), F.col("order_ts")).alias("status_at"),
        *[f"{m}_at" for m in MILESTONES])


def merge_order_updates(orders: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current order status table and the quarantined feed rows."""
    good, bad = split_updates(orders, updates)
    return status_table(orders, fold_updates(good)), bad


def order_status_as_of(orders: DataFrame, updates: DataFrame, moment) -> DataFrame:
    """Every order's status as it stood at ``moment`` (orders and updates before it)."""
    t = ts_lit(moment)
    o = orders.where(F.col("order_ts") < t)
    u = updates.where(F.col("changed_at") < t)
    table, _ = merge_order_updates(o, u)
    return table.select("order_id", "status", "status_at")


def hours_between(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(3.6e9)


def fulfillment_times(orders: DataFrame, status: DataFrame, first_month: dt.date,
                      last_month: dt.date) -> DataFrame:
    """Monthly shipping and delivery speed from the status table."""
    j = orders.select("order_id", "order_ts").join(status, "order_id")
    ship = hours_between("order_ts", "shipped_at")
    transit = hours_between("shipped_at", "delivered_at")
    deliver = hours_between("order_ts", "delivered_at")
    j = j.withColumn("month", month_start("order_ts"))
    counts = j.groupBy("month").agg(F.count("shipped_at").alias("shipped"),
                                    F.count("delivered_at").alias("delivered"))
    # The three durations in long form, so one pass ranks them all.
    spans = j.select("month", F.explode(F.array(
        F.struct(F.lit("ship").alias("span"), ship.alias("hours")),
        F.struct(F.lit("transit").alias("span"), transit.alias("hours")),
        F.struct(F.lit("deliver").alias("span"), deliver.alias("hours")))).alias("s"))
    q = grouped_exact_quantiles(spans.select("month", "s.*"), ["month", "span"], "hours",
                                [0.5, 0.9])
    wide = q.groupBy("month").agg(
        F.max(F.when(F.col("span") == "ship", F.col("q")[0])).alias("median_hours_to_ship"),
        F.max(F.when(F.col("span") == "transit", F.col("q")[0])).alias("median_hours_in_transit"),
        F.max(F.when(F.col("span") == "deliver", F.col("q")[1])).alias("p90_hours_to_delivery"))
    per = counts.join(wide, "month", "left")
    cal = month_calendar(orders.sparkSession, first_month, last_month, "month")
    z = F.lit(0).cast("bigint")
    return F.broadcast(cal).join(per, "month", "left").select(
        "month", F.coalesce("shipped", z).alias("shipped"),
        F.coalesce("delivered", z).alias("delivered"), "median_hours_to_ship",
        "median_hours_in_transit", "p90_hours_to_delivery")


def cancellation_rates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Share of orders with a cancellation update, by order month and payment method."""
    cancelled = (updates.where(norm_key("status") == "cancelled").select("order_id").distinct()
                 .withColumn("_c", F.lit(True)))
    j = orders.join(cancelled, "order_id", "left")
    per = j.groupBy(month_start("order_ts").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.coalesce("_c", F.lit(False)))
        .alias("cancelled"))
    return per.withColumn("cancel_rate", ratio("cancelled", "orders"))


def return_rates(lines: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Units returned over units sold, refunds and the top reason per product category."""
    sold = lines.groupBy("category").agg(F.sum("quantity").alias("units_sold"))
    counted = (returns.withColumn("_st", norm_key("status"))
               .where(F.col("_st").isin("approved", "refunded"))
               .join(products.select("product_id", "category"), "product_id", "left"))
    ret = counted.groupBy("category").agg(
        F.sum("quantity").alias("units_returned"),
        F.sum(F.when(F.col("_st") == "refunded", F.col("refund_amount"))).alias("refund_total"))
    reasons = (counted.withColumn("reason", norm_key("reason")).where(F.col("reason").isNotNull())
               .groupBy("category", "reason").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("category")
               .agg(F.min_by("reason", F.struct(-F.col("n"), F.col("reason"))).alias("top_reason")))
    j = join_null_safe(join_null_safe(sold, ret, ["category"], "full"), reasons,
                       ["category"], "left")
    z = F.lit(0).cast("bigint")
    return j.select(
        "category", F.coalesce(F.col("units_sold").cast("bigint"), z).alias("units_sold"),
        F.coalesce(F.col("units_returned").cast("bigint"), z).alias("units_returned"),
        ratio(F.coalesce("units_returned", z), "units_sold").alias("return_rate"),
        money(F.coalesce("refund_total", F.lit(0))).alias("refund_total"), "top_reason")


def purchase_reconciliation(events: DataFrame, orders: DataFrame, first_month: dt.date,
                            last_month: dt.date) -> DataFrame:
    """Tracked purchase events against recorded web and app orders, month by month."""
    purchases = events.where(F.col("event_type") == "purchase")
    tracked_ids = (purchases.where(F.col("order_id").isNotNull()).select("order_id").distinct()
                   .withColumn("_t", F.lit(True)))
    site = orders.where(F.col("channel").isin("web", "app"))
    o = (site.join(tracked_ids, "order_id", "left")
         .groupBy(month_start("order_ts").alias("month"))
         .agg(F.count(F.lit(1)).alias("orders"),
              F.count_if(F.coalesce("_t", F.lit(False))).alias("tracked")))
    known = orders.select("order_id").distinct().withColumn("_k", F.lit(True))
    stray = (purchases.join(known, "order_id", "left").where(F.col("_k").isNull())
             .groupBy(month_start("event_time").alias("month"))
             .agg(F.count(F.lit(1)).alias("stray_events")))
    cal = month_calendar(orders.sparkSession, first_month, last_month, "month")
    z = F.lit(0).cast("bigint")
    j = F.broadcast(cal).join(o, "month", "left").join(stray, "month", "left")
    return j.select("month", F.coalesce("orders", z).alias("orders"),
                    F.coalesce("tracked", z).alias("tracked"),
                    ratio("tracked", "orders").alias("match_rate"),
                    F.coalesce("stray_events", z).alias("stray_events"))
