"""Customer retention: cohorts, repeat purchase, intervals, RFM, lifecycle, win-back.

All functions take orders with ``order_id, customer_id, order_ts, total_amount``
and an exclusive ``as_of`` cutoff. Guest orders (null ``customer_id``) are left
out of per-customer results. A purchase day is a distinct
``(customer_id, date(order_ts))``.

Scale: orders are first reduced with ``groupBy`` to one row per customer and
period, which Spark pre-aggregates on the map side, so even one account holding
a third of all orders reaches the shuffle as at most one row per period per
task. Per-customer windows then run over those reduced rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money, ratio
from shoplens.functions.joins import join_null_safe, with_one_row
from shoplens.functions.ranking import exact_quantiles
from shoplens.functions.periods import (
    date_lit, last_complete_month, month_calendar, month_index, month_start, ts_lit,
)


def identified_orders(orders: DataFrame, as_of) -> DataFrame:
    """Orders before ``as_of`` that belong to a known customer."""
    return orders.where(F.col("customer_id").isNotNull() & (F.col("order_ts") < ts_lit(as_of)))


def purchase_days(orders: DataFrame, as_of) -> DataFrame:
    """One row per customer and purchase day with order count and revenue."""
    return (identified_orders(orders, as_of)
            .groupBy("customer_id", F.to_date("order_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")))


def _customer_months(orders: DataFrame, as_of, by: Sequence[str] = ()) -> DataFrame:
    """Customer-months with revenue, cohort month and (optionally) first-order groups."""
    ident = identified_orders(orders, as_of)
    aggs = [F.sum("total_amount").alias("revenue")]
    if by:
        aggs.append(F.min_by(F.struct(*by), F.struct("order_ts", "order_id")).alias("_first_by"))
    cm = ident.groupBy("customer_id", month_start("order_ts").alias("month")).agg(*aggs)
    w = Window.partitionBy("customer_id")
    cm = cm.withColumn("cohort_month", F.min("month").over(w))
    if by:
        firsts = F.min_by("_first_by", "month").over(w)
        cm = cm.withColumn("_g", firsts).select(
            "*", *[F.col(f"_g.{b}").alias(b) for b in by]).drop("_g", "_first_by")
    return cm.withColumn("age", (month_index("month") - month_index("cohort_month")).cast("int"))


def _cohort_grid(cm: DataFrame, as_of, by: Sequence[str]) -> DataFrame:
    """Every (group, cohort, age) cell from age 0 to the last complete month."""
    last = last_complete_month(as_of)
    sizes = (cm.where(F.col("age") == 0).groupBy(*by, "cohort_month")
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    max_age = month_index(date_lit(last)) - month_index("cohort_month")
    return (sizes.where(F.col("cohort_month") <= date_lit(last))
            .withColumn("age", F.explode(F.sequence(F.lit(0), max_age.cast("int")))))


def cohort_retention(orders: DataFrame, as_of, by: Sequence[str] = ()) -> DataFrame:
    """Monthly acquisition cohorts: customers active at each month of age.

    A cohort is the month of a customer's first order; ``by`` columns are taken
    from that first order and a null value is its own group. Every age from 0
    to the last complete month before ``as_of`` has a row, zero cells included.
    """
    by = list(by)
    cm = _customer_months(orders, as_of, by)
    active = cm.groupBy(*by, "cohort_month", "age").agg(F.count(F.lit(1)).alias("active"))
    grid = _cohort_grid(cm, as_of, by)
    out = join_null_safe(grid, active, [*by, "cohort_month", "age"], "left")
    return out.select(
        *by, "cohort_month", F.col("age").cast("int").alias("age"), "cohort_size",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        ratio(F.coalesce("active", F.lit(0)), "cohort_size").alias("retention"))


def cohort_value(orders: DataFrame, as_of, by: Sequence[str] = ()) -> DataFrame:
    """Realized lifetime value: cumulative cohort revenue per original member by age."""
    by = list(by)
    cm = _customer_months(orders, as_of, by)
    rev = cm.groupBy(*by, "cohort_month", "age").agg(F.sum("revenue").alias("revenue"))
    grid = _cohort_grid(cm, as_of, by)
    cells = join_null_safe(grid, rev, [*by, "cohort_month", "age"], "left")
    w = (Window.partitionBy(*by, "cohort_month").orderBy("age")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = money(F.sum(F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))).over(w))
    return (cells.withColumn("cumulative_revenue", cum)
            .select(*by, "cohort_month", F.col("age").cast("int").alias("age"), "cohort_size",
                    "cumulative_revenue",
                    ratio("cumulative_revenue", "cohort_size").alias("value_per_customer")))


def _first_two_days(orders: DataFrame, as_of) -> DataFrame:
    """Per customer: first and second purchase day (null if none) and day count."""
    days = purchase_days(orders, as_of)
    w = Window.partitionBy("customer_id").orderBy("day")
    ranked = days.withColumn("rn", F.row_number().over(w))
    return (ranked.where(F.col("rn") <= 2).groupBy("customer_id")
            .agg(F.min("day").alias("first_day"),
                 F.max(F.when(F.col("rn") == 2, F.col("day"))).alias("second_day")))


def repeat_rate(orders: DataFrame, as_of, within_days: int = 90) -> DataFrame:
    """Share of observable new customers whose second purchase day follows within ``within_days``."""
    ft = _first_two_days(orders, as_of)
    eligible = F.date_add("first_day", within_days) < date_lit(as_of)
    repeater = eligible & F.coalesce(
        F.col("second_day") <= F.date_add("first_day", within_days), F.lit(False))
    agg = ft.agg(F.count_if(eligible).alias("eligible"), F.count_if(repeater).alias("repeaters"))
    return agg.select("eligible", "repeaters", ratio("repeaters", "eligible").alias("repeat_rate"))


def purchase_gaps(orders: DataFrame, as_of) -> DataFrame:
    """One row per pair of consecutive purchase days of a customer, with the gap in days."""
    days = purchase_days(orders, as_of)
    w = Window.partitionBy("customer_id").orderBy("day")
    return (days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
            .where(F.col("gap").isNotNull()))


def purchase_intervals(orders: DataFrame, as_of) -> DataFrame:
    """Count, mean and exact interpolated quartiles of days between consecutive purchase days.

    Spark's exact ``percentile`` keeps one counter per distinct value; gaps are
    whole days, so the state is bounded by the length of the history.
    """
    gaps = purchase_gaps(orders, as_of)
    q = F.percentile(F.col("gap").cast("double"), [0.25, 0.5, 0.75])
    agg = gaps.agg(F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("mean_days"), q.alias("q"))
    return agg.select("gaps", F.col("mean_days").cast("double"),
                      F.col("q")[0].alias("p25_days"), F.col("q")[1].alias("median_days"),
                      F.col("q")[2].alias("p75_days"))


def rfm_segments(orders: DataFrame, as_of, bins: int = 5) -> DataFrame:
    """Recency, frequency and money scores (1..bins) and a retention segment per customer.

    Cut points are the exact interpolated ``i / bins`` percentiles over
    customers. A score counts the cuts strictly below the value, so equal
    values always get equal scores. Segments: ``loyal`` (recent and frequent),
    ``promising`` (recent only), ``at_risk`` (frequent only), ``dormant``.
    """
    per = (identified_orders(orders, as_of).groupBy("customer_id")
           .agg(F.max(F.to_date("order_ts")).alias("last_day"),
                F.count(F.lit(1)).alias("frequency"),
                money(F.sum("total_amount")).alias("monetary"))
           .withColumn("recency_days", F.datediff(date_lit(as_of), "last_day").cast("int")))
    probs = [i / bins for i in range(1, bins)]
    # Recency and frequency take few distinct values, so Spark's exact percentile
    # keeps little state; money is near-unique per customer, so its cut points use
    # the distributed exact quantile.
    cuts = per.agg(
        F.percentile(F.col("recency_days").cast("double"), probs).alias("r_cuts"),
        F.percentile(F.col("frequency").cast("double"), probs).alias("f_cuts"))
    cuts = with_one_row(cuts, exact_quantiles(per, "monetary", probs)
                        .select(F.col("q").alias("m_cuts")))

    def below(cuts_col: str, value: str):
        return F.aggregate(F.col(cuts_col), F.lit(0),
                           lambda acc, c: acc + F.when(c < F.col(value).cast("double"), 1)
                           .otherwise(0))

    scored = with_one_row(per, cuts).select(
        "customer_id", "recency_days", "frequency", "monetary",
        (F.lit(bins) - below("r_cuts", "recency_days")).cast("int").alias("r_score"),
        (F.lit(1) + below("f_cuts", "frequency")).cast("int").alias("f_score"),
        (F.lit(1) + below("m_cuts", "monetary")).cast("int").alias("m_score"))
    high = (bins + 1) / 2
    r_high, f_high = F.col("r_score") > high, F.col("f_score") > high
    segment = (F.when(r_high & f_high, "loyal").when(r_high, "promising")
               .when(f_high, "at_risk").otherwise("dormant"))
    return scored.withColumn("segment", segment)


def customer_lifecycle(orders: DataFrame, as_of, first_month, last_month=None) -> DataFrame:
    """Per month: new, retained, resurrected and churned customers.

    Months before ``first_month`` still count as history, so a customer first
    seen earlier is never new again inside the range.
    """
    last_month = last_month or last_complete_month(as_of)
    cm = (identified_orders(orders, as_of)
          .select("customer_id", month_start("order_ts").alias("month")).distinct())
    w = Window.partitionBy("customer_id").orderBy("month")
    idx = month_index("month")
    cm = (cm.withColumn("prev_idx", F.lag(idx).over(w))
          .withColumn("next_idx", F.lead(idx).over(w)))
    per_month = cm.groupBy("month").agg(
        F.count_if(F.col("prev_idx").isNull()).alias("new_customers"),
        F.count_if(F.col("prev_idx") == idx - 1).alias("retained"),
        F.count_if(F.col("prev_idx") < idx - 1).alias("resurrected"))
    churn = (cm.where(F.col("next_idx").isNull() | (F.col("next_idx") > idx + 1))
             .groupBy(F.add_months("month", 1).alias("month"))
             .agg(F.count(F.lit(1)).alias("churned")))
    cal = month_calendar(orders.sparkSession, first_month, last_month, "month")
    out = (F.broadcast(cal).join(per_month, "month", "left").join(churn, "month", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "month", *[F.coalesce(c, zero).cast("bigint").alias(c)
                   for c in ("new_customers", "retained", "resurrected", "churned")])


def repurchase_curve(orders: DataFrame, as_of) -> DataFrame:
    """Kaplan-Meier curve of the share of customers not yet back for a second purchase day.

    Customers with a single purchase day are censored at ``as_of``; at a tied
    time they are still at risk. The per-time table has one row per distinct
    day count, so the global windows over it are small.
    """
    ft = _first_two_days(orders, as_of)
    timed = ft.select(
        F.coalesce(F.datediff("second_day", "first_day"),
                   F.datediff(date_lit(as_of), "first_day")).cast("int").alias("t_days"),
        F.col("second_day").isNotNull().alias("event"))
    per_t = timed.groupBy("t_days").agg(
        F.count_if("event").alias("repurchased"), F.count_if(~F.col("event")).alias("censored"))
    at_risk_w = Window.orderBy(F.desc("t_days")).rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)
    surv_w = Window.orderBy("t_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_risk = per_t.withColumn(
        "at_risk", F.sum(F.col("repurchased") + F.col("censored")).over(at_risk_w))
    step = F.lit(1.0) - F.col("repurchased").cast("double") / F.col("at_risk").cast("double")
    return with_risk.select(
        "t_days", F.col("at_risk").cast("bigint"), "repurchased", "censored",
        F.product(step).over(surv_w).alias("survival"))


def winback_candidates(orders: DataFrame, as_of, factor: float = 2.0,
                       min_days: int = 3) -> DataFrame:
    """Regular customers whose recency exceeds ``factor`` times their median purchase gap."""
    days = purchase_days(orders, as_of)
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.percentile(F.col("gap").cast("double"), 0.5).alias("median_gap_days"),
        F.max("day").alias("last_day"),
        money(F.sum("revenue")).alias("revenue"))
    per = per.withColumn("recency_days", F.datediff(date_lit(as_of), "last_day").cast("int"))
    return (per.where((F.col("purchase_days") >= min_days)
                      & (F.col("recency_days") > F.lit(factor) * F.col("median_gap_days")))
            .select("customer_id", "purchase_days", "median_gap_days", "recency_days", "revenue"))


def new_vs_returning_revenue(orders: DataFrame, as_of, first_month,
                             last_month=None) -> DataFrame:
    """Monthly revenue from first-purchase-day orders, later orders and guests."""
    last_month = last_month or last_complete_month(as_of)
    before = orders.where(F.col("order_ts") < ts_lit(as_of))
    days = (before.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", F.to_date("order_ts").alias("day"))
            .agg(F.sum("total_amount").alias("revenue"))
            .withColumn("first_day", F.min("day").over(Window.partitionBy("customer_id"))))
    ident = days.groupBy(month_start("day").alias("month")).agg(
        F.count_distinct(F.when(F.col("day") == F.col("first_day"), F.col("customer_id")))
        .alias("new_customers"),
        F.sum(F.when(F.col("day") == F.col("first_day"), F.col("revenue"))).alias("new_revenue"),
        F.count_distinct(F.when(F.col("day") != F.col("first_day"), F.col("customer_id")))
        .alias("returning_customers"),
        F.sum(F.when(F.col("day") != F.col("first_day"), F.col("revenue")))
        .alias("returning_revenue"))
    guests = (before.where(F.col("customer_id").isNull())
              .groupBy(month_start("order_ts").alias("month"))
              .agg(F.sum("total_amount").alias("guest_revenue")))
    cal = month_calendar(orders.sparkSession, first_month, last_month, "month")
    out = F.broadcast(cal).join(ident, "month", "left").join(guests, "month", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    return out.select(
        "month",
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        money(F.coalesce(money("new_revenue"), zero)).alias("new_revenue"),
        F.coalesce("returning_customers", F.lit(0)).cast("bigint").alias("returning_customers"),
        money(F.coalesce(money("returning_revenue"), zero)).alias("returning_revenue"),
        money(F.coalesce(money("guest_revenue"), zero)).alias("guest_revenue"))


def segment_migration(orders: DataFrame, before, after, bins: int = 5) -> DataFrame:
    """How customers moved between RFM segments from one cutoff to a later one.

    Each customer is scored at both cutoffs with :func:`rfm_segments`;
    customers whose first order falls between them come from ``(new)``.
    ``share`` is the part of the from-segment that moved to each to-segment.
    """
    a = rfm_segments(orders, before, bins).select("customer_id", F.col("segment").alias("from_segment"))
    b = rfm_segments(orders, after, bins).select("customer_id", F.col("segment").alias("to_segment"))
    moves = (b.join(a, "customer_id", "left")
             .select(F.coalesce("from_segment", F.lit("(new)")).alias("from_segment"), "to_segment"))
    agg = moves.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("from_segment")
    return agg.withColumn("share", ratio("customers", F.sum("customers").over(w)))
