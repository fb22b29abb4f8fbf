"""Cheap approximate metrics for dashboards over the full data.

These use Spark's mergeable sketches (HyperLogLog for distinct counts,
Greenwald-Khanna for quantiles), which aggregate partially on every task and
merge small fixed-size states, so cost stays flat as data grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.joins import with_one_row
from shoplens.functions.periods import month_start, ts_lit


def approx_daily_visitors(events: DataFrame, precision: int = 14) -> DataFrame:
    """Exact events and an estimate of distinct visitors per day.

    Every day uses the same HyperLogLog sketch of ``2 ** precision`` registers, whose
    size does not grow with the day's visitors.
    """
    days = events.select(F.to_date("event_time").alias("event_date"), "visitor_id")
    return days.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", precision)).cast("double").alias("visitors_estimate"))


def approx_order_value_quantiles(orders: DataFrame, first_month: dt.date, last_month: dt.date,
                                 probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Monthly order count and approximate quantiles of order totals.

    ``accuracy`` bounds the rank error at ``1 / accuracy`` of the month's orders.
    """
    hi = (last_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    o = orders.where((F.col("order_ts") >= ts_lit(first_month)) & (F.col("order_ts") < ts_lit(hi)))
    q = F.percentile_approx(F.col("total_amount").cast("double"), list(probs), accuracy)
    agg = o.groupBy(month_start("order_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    names = [f"p{round(p * 100):d}" for p in probs]
    return agg.select("month", "orders", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def heavy_hitter_products(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with more than ``share`` of all product views, with their view counts.

    One pass: a hash aggregate with map-side combining counts views per
    product (state bounded by distinct products per task), and the total comes
    from the same per-product counts. The counts are exact, which is within
    any error an approximate counter would allow.
    """
    views = events.where((F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
    per = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    total = per.agg(F.sum("views").alias("_n"))
    return (with_one_row(per, total).where(F.col("views") > F.col("_n") * F.lit(share))
            .select("product_id", F.col("views").cast("double").alias("views_estimate")))
