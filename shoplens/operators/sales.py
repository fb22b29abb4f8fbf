"""Sales and stagnation: KPIs, growth, stalls and what explains them.

Monthly series are built by aggregating orders per month (map-side combined)
and left-joining a broadcast calendar, so every period has a row and windows
over the series run on a few dozen rows. Line-level reports aggregate valid
lines by their grouping keys first and only then join or window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money, ratio
from shoplens.functions.joins import join_null_safe, with_one_row
from shoplens.functions.periods import (
    date_lit, day_calendar, month_calendar, month_index, month_start, ts_lit,
)
from shoplens.functions.ranking import running_total_desc



def _zero(scale: int):
    return F.lit(0).cast(f"decimal(38,{scale})")


def _month_bounds(first_month, last_month):
    return ts_lit(first_month), ts_lit(_next_month(last_month))


def _next_month(d: dt.date) -> dt.date:
    return (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def sales_kpis(orders: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Monthly revenue, orders, buyers, average order value and per-buyer figures.

    Guest orders count in revenue and orders but not in buyers; months without
    orders are zero rows.
    """
    lo, hi = _month_bounds(first_month, last_month)
    per = (orders.where((F.col("order_ts") >= lo) & (F.col("order_ts") < hi))
           .groupBy(month_start("order_ts").alias("month"))
           .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
                F.count_distinct("customer_id").alias("buyers"),
                F.count("customer_id").alias("identified_orders")))
    cal = month_calendar(orders.sparkSession, first_month, last_month, "month")
    out = F.broadcast(cal).join(per, "month", "left")
    return out.select(
        "month", money(F.coalesce(money("revenue"), _zero(2))).alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        ratio("revenue", "orders").alias("aov"),
        ratio("revenue", "buyers").alias("revenue_per_buyer"),
        ratio("identified_orders", "buyers").alias("orders_per_buyer"))


def _series_window(by: Sequence[str] = ()):
    return Window.partitionBy(*by).orderBy("month") if by else Window.orderBy("month")


def sales_growth(kpis: DataFrame) -> DataFrame:
    """Month-on-month and year-on-year growth and a three-month trailing mean.

    ``kpis`` is a calendar-complete monthly series; a figure is null until its
    history lies inside the series, and a growth is null on a zero base.
    """
    w = _series_window()
    n = F.row_number().over(w)
    prev1, prev12 = F.lag("revenue", 1).over(w), F.lag("revenue", 12).over(w)
    mean3 = F.avg(F.col("revenue").cast("double")).over(w.rowsBetween(-2, 0))
    return kpis.select(
        "month", "revenue",
        (ratio("revenue", prev1) - 1).alias("mom_growth"),
        (ratio("revenue", prev12) - 1).alias("yoy_growth"),
        F.when(n >= 3, mean3).alias("trailing_mean_3"))


def trailing_windows(kpis: DataFrame, window: int = 12, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``t_rev`` (revenue of the ``window`` months ending here) and ``p_rev``
    (the ``window`` months before those), null until both are inside the series.
    With ``by``, each group is its own calendar-complete series."""
    w = _series_window(by)
    n = F.row_number().over(w)
    t = F.sum("revenue").over(w.rowsBetween(-(window - 1), 0))
    p = F.sum("revenue").over(w.rowsBetween(-(2 * window - 1), -window))
    return kpis.select("*", F.when(n >= 2 * window, t).alias("t_rev"),
                       F.when(n >= 2 * window, p).alias("p_rev"))


def stagnation_periods(kpis: DataFrame, window: int = 12, max_growth: float = 0.01,
                       min_run: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Runs of months whose trailing-``window`` revenue grew at most ``max_growth``.

    Declines count. Both windows must be full and the earlier one positive.
    The threshold is compared exactly in decimal. Runs are found by the
    difference between a month's index and its rank among flagged months.
    """
    by = list(by)
    tw = trailing_windows(kpis, window, by)
    factor = F.lit(str(1 + max_growth)).cast("decimal(10,6)")
    flagged = tw.where((F.col("p_rev") > 0) & (F.col("t_rev") <= F.col("p_rev") * factor))
    grp = month_index("month") - F.row_number().over(_series_window(by))
    runs = (flagged.withColumn("_grp", grp).groupBy(*by, "_grp")
            .agg(F.min("month").alias("start_month"), F.max("month").alias("end_month"),
                 F.count(F.lit(1)).cast("int").alias("months"),
                 F.max_by(ratio("t_rev", "p_rev") - 1, "month").alias("growth_at_end")))
    return runs.where(F.col("months") >= min_run).select(
        *by, "start_month", "end_month", "months", "growth_at_end")


def monthly_net_by(lines: DataFrame, by: Sequence[str], first_month: dt.date,
                   last_month: dt.date) -> DataFrame:
    """Calendar-complete monthly line net (as ``revenue``) per group; null groups kept.

    Groups (e.g. categories) are few, so each is crossed with the calendar by
    exploding a month sequence per group rather than by a join.
    """
    by = list(by)
    d = F.col("order_date")
    per = (lines.where((d >= date_lit(first_month)) & (d < date_lit(_next_month(last_month))))
           .groupBy(*by, month_start("order_date").alias("month"))
           .agg(F.sum("net").alias("revenue")))
    groups = lines.select(*by).distinct().withColumn(
        "month", F.explode(F.sequence(date_lit(first_month), date_lit(last_month),
                                      F.expr("interval 1 month"))))
    out = join_null_safe(groups, per, [*by, "month"], "left")
    return out.select(*by, "month", F.coalesce(money("revenue", 6), _zero(6)).alias("revenue"))


def _bfa(buyers, orders, revenue):
    """Buyers, orders per buyer and average order value as doubles."""
    return (buyers.cast("double"), ratio(orders, buyers), ratio(revenue, orders))


def decompose_effects(b0, f0, a0, b1, f1, a1):
    """Buyer, frequency and order-value effects that sum to the revenue change."""
    return ((b1 - b0) * f0 * a0, b1 * (f1 - f0) * a0, b1 * f1 * (a1 - a0))


def revenue_drivers(orders: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Split each month's identified revenue change into buyer, frequency and AOV effects."""
    ident = orders.where(F.col("customer_id").isNotNull())
    kpis = sales_kpis(ident, first_month, last_month)
    w = _series_window()
    b1 = F.col("buyers").cast("double")
    o1 = F.col("orders").cast("double")
    r1 = F.col("revenue").cast("double")
    s = kpis.select("month", "buyers", b1.alias("b1"), ratio(o1, b1).alias("f1"),
                    ratio(r1, o1).alias("a1"), r1.alias("r1"))
    s = s.select("*", *[F.lag(c).over(w).alias(c.replace("1", "0"))
                        for c in ("b1", "f1", "a1", "r1")],
                 F.row_number().over(w).alias("_n"))
    both = (F.col("b0") > 0) & (F.col("b1") > 0)
    be, fe, ae = decompose_effects(F.col("b0"), F.col("f0"), F.col("a0"),
                                   F.col("b1"), F.col("f1"), F.col("a1"))
    return s.where(F.col("_n") > 1).select(
        "month", "buyers", F.col("f1").alias("orders_per_buyer"), F.col("a1").alias("aov"),
        F.when(both, be).alias("buyer_effect"), F.when(both, fe).alias("frequency_effect"),
        F.when(both, ae).alias("aov_effect"), (F.col("r1") - F.col("r0")).alias("revenue_change"))


def revenue_bridge(orders: DataFrame, as_of, first_month: dt.date,
                   last_month: dt.date) -> DataFrame:
    """Explain each month's revenue change by customer movement.

    Parts: new, resurrected, expansion, contraction, churned and the change in
    guest revenue. They sum exactly to the change in all revenue. Customer
    months carry the previous active month via ``lag`` (per customer, over at
    most one row per month), so no self-join over the order history is needed.
    """
    before = orders.where(F.col("order_ts") < ts_lit(as_of))
    cm = (before.where(F.col("customer_id").isNotNull())
          .groupBy("customer_id", month_start("order_ts").alias("month"))
          .agg(F.sum("total_amount").alias("r1")))
    w = Window.partitionBy("customer_id").orderBy("month")
    idx = month_index("month")
    cm = cm.select("*", F.lag(idx).over(w).alias("prev_idx"), F.lag("r1").over(w).alias("prev_r"),
                   F.lead(idx).over(w).alias("next_idx"))
    adjacent = F.col("prev_idx") == idx - 1
    diff = F.col("r1") - F.col("prev_r")
    moves = cm.groupBy("month").agg(
        F.sum(F.when(F.col("prev_idx").isNull(), F.col("r1"))).alias("new_revenue"),
        F.sum(F.when(F.col("prev_idx") < idx - 1, F.col("r1"))).alias("resurrected"),
        F.sum(F.when(adjacent & (diff > 0), diff)).alias("expansion"),
        F.sum(F.when(adjacent & (diff < 0), diff)).alias("contraction"))
    churn = (cm.where(F.col("next_idx").isNull() | (F.col("next_idx") > idx + 1))
             .groupBy(F.add_months("month", 1).alias("month"))
             .agg((-F.sum("r1")).alias("churned")))
    totals = (before.groupBy(month_start("order_ts").alias("month"))
              .agg(F.sum("total_amount").alias("all_rev"),
                   F.sum(F.when(F.col("customer_id").isNull(), F.col("total_amount")))
                   .alias("guest_rev")))
    prev_first = (first_month.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    cal = month_calendar(orders.sparkSession, prev_first, last_month, "month")
    series = F.broadcast(cal).join(totals, "month", "left").select(
        "month", F.coalesce(money("all_rev"), _zero(2)).alias("all_rev"),
        F.coalesce(money("guest_rev"), _zero(2)).alias("guest_rev"))
    sw = _series_window()
    series = series.select(
        "month", (F.col("all_rev") - F.lag("all_rev").over(sw)).alias("total_change"),
        (F.col("guest_rev") - F.lag("guest_rev").over(sw)).alias("guest_change"))
    out = (series.where(F.col("month") >= date_lit(first_month))
           .join(moves, "month", "left").join(churn, "month", "left"))
    parts = ["new_revenue", "resurrected", "expansion", "contraction", "churned"]
    return out.select("month", *[money(F.coalesce(money(p), _zero(2))).alias(p) for p in parts],
                      money("guest_change").alias("guest_change"),
                      money("total_change").alias("total_change"))


def sales_breakdown(lines: DataFrame) -> DataFrame:
    """Net revenue, units and orders by category and brand with subtotals and a total.

    ``level`` (from ``grouping_id``) tells a subtotal from a null value in the data.
    """
    agg = (lines.rollup("category", "brand")
           .agg(F.sum("net").alias("revenue"), F.sum("quantity").alias("units"),
                F.count_distinct("order_id").alias("orders"),
                F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "brand").when(F.col("_gid") == 1, "category")
             .otherwise("total"))
    total = lines.agg(F.sum("net").alias("_total"))
    return with_one_row(agg, total).select(
        level.alias("level"), "category", "brand", money("revenue", 6).alias("revenue"),
        F.col("units").cast("bigint"), F.col("orders").cast("bigint"),
        ratio("revenue", "_total").alias("revenue_share"))


def price_volume_mix(lines: DataFrame, base: tuple, current: tuple,
                     item: str = "category") -> DataFrame:
    """Split the net revenue change between two date ranges into volume, mix,
    price, new-item and lost-item effects.

    ``base`` and ``current`` are half-open ``(start, end)`` date ranges on
    ``order_date``. A null item is an item of its own.
    """
    d = F.col("order_date")
    in_base = (d >= date_lit(base[0])) & (d < date_lit(base[1]))
    in_cur = (d >= date_lit(current[0])) & (d < date_lit(current[1]))
    per = (lines.where(in_base | in_cur).groupBy(item)
           .agg(F.sum(F.when(in_base, F.col("quantity"))).cast("double").alias("q0"),
                F.sum(F.when(in_cur, F.col("quantity"))).cast("double").alias("q1"),
                F.sum(F.when(in_base, F.col("net"))).alias("n0"),
                F.sum(F.when(in_cur, F.col("net"))).alias("n1")))
    both = F.col("n0").isNotNull() & F.col("n1").isNotNull()
    p0 = F.col("n0").cast("double") / F.col("q0")
    p1 = F.col("n1").cast("double") / F.col("q1")
    s = per.agg(
        F.sum(F.when(both, F.col("q0"))).alias("Q0"), F.sum(F.when(both, F.col("q1"))).alias("Q1"),
        F.sum(F.when(both, F.col("n0"))).cast("double").alias("N0"),
        F.sum(F.when(both, F.col("q1") * p0)).alias("sum_q1p0"),
        F.sum(F.when(both, F.col("q1") * (p1 - p0))).alias("price"),
        F.sum(F.when(F.col("n0").isNull(), F.col("n1"))).cast("double").alias("new_items"),
        F.sum(F.when(F.col("n1").isNull(), F.col("n0"))).cast("double").alias("lost"),
        (F.coalesce(F.sum("n1"), _zero(6)) - F.coalesce(F.sum("n0"), _zero(6))).cast("double")
        .alias("total_change"))
    P0 = F.col("N0") / F.col("Q0")
    z = F.lit(0.0)
    return s.select(
        F.coalesce((F.col("Q1") - F.col("Q0")) * P0, z).alias("volume"),
        F.coalesce(F.col("sum_q1p0") - F.col("Q1") * P0, z).alias("mix"),
        F.coalesce("price", z).alias("price"),
        F.coalesce("new_items", z).alias("new_items"),
        F.coalesce(-F.col("lost"), z).alias("lost_items"),
        "total_change")


def abc_classes(lines: DataFrame, item: str = "product_id",
                cuts: Sequence[float] = (0.8, 0.95)) -> DataFrame:
    """Classify items A, B or C by the cumulative revenue share of higher-ranked items.

    Items are ranked by net revenue descending, then id ascending. Thresholds
    compare exactly: ``sum_before < cut * total`` in decimal.
    """
    per = lines.groupBy(item).agg(money(F.sum("net"), 6).alias("revenue"))
    ranked = running_total_desc(per, "revenue", item, prefix="_")
    a_cut = F.lit(str(cuts[0])).cast("decimal(10,6)")
    b_cut = F.lit(str(cuts[1])).cast("decimal(10,6)")
    before, total = F.col("_sum_before"), F.col("_total")
    cls = (F.when(before < total * a_cut, "A").when(before < total * b_cut, "B").otherwise("C"))
    return ranked.select(item, "revenue", F.col("_rank").alias("rank"),
                         ratio(before, total).alias("share_before"), cls.alias("abc_class"))


def seasonality(kpis: DataFrame) -> DataFrame:
    """Monthly seasonal index from a centred 2x12 moving average, scaled to mean 1."""
    w = _series_window()
    n = F.row_number().over(w)
    total = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing))
    rev = F.col("revenue").cast("double")
    m1 = F.avg(rev).over(w.rowsBetween(-6, 5))
    m2 = F.avg(rev).over(w.rowsBetween(-5, 6))
    centred = (m1 + m2) / 2
    r = kpis.select("month", F.when((n > 6) & (n <= total - 6), ratio(rev, centred)).alias("ratio"))
    per = (r.groupBy(F.month("month").alias("month_of_year"))
           .agg(F.count("ratio").alias("ratios"), F.avg("ratio").alias("raw")))
    mean_raw = per.agg(F.avg("raw").alias("_mean"))
    return with_one_row(per, mean_raw).select(
        F.col("month_of_year").cast("int"), F.col("ratios").cast("bigint"),
        (F.col("raw") / F.col("_mean")).alias("seasonal_index"))


def growth_turning_point(net: DataFrame, seasons: DataFrame, by: str = "category", margin: int = 6) -> DataFrame:
    """The month in which growth bent most, for the whole shop and for each value of ``by``.

    ``net`` is a result of :func:`monthly_net_by` and ``seasons`` one of :func:`seasonality`. A
    series of monthly net over seasonal index is fitted by two lines that meet in a month with
    at least ``margin`` months on either side; the month with the least squared error is
    ``turning_month``, of equal ones the earliest. ``growth_before`` and ``growth_after`` are the lines'
    slopes per year as shares of the mean month. All three are null for a series that is the
    same in all months, and where a seasonal index is null or zero.

    Every fit follows from the variances and covariances of month, series and bend, so one
    aggregation over (series, bend) serves them all.
    """
    shop = net.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    series = shop.select(F.lit("total").alias("level"), F.lit(None).cast("string").alias(by), "month", "revenue").union(
        net.select(F.lit(by).alias("level"), by, "month", "revenue"))
    index = seasons.select(F.col("month_of_year").alias("_season"), F.nullif("seasonal_index", F.lit(0.0)).alias("_index"))
    own = Window.partitionBy("level", by)
    series = (series.join(index, F.month("month") == F.col("_season"), "left")
              .withColumn("y", F.col("revenue").cast("double") / F.col("_index"))
              .withColumn("t", (F.row_number().over(own.orderBy("month")) - 1).cast("double"))
              .withColumn("_n", F.count(F.lit(1)).over(own)))
    bends = series.where(F.col("_n") > 2 * margin).select(
        "*", F.explode(F.sequence(F.lit(margin), (F.col("_n") - margin - 1).cast("int"))).alias("bend"))
    after = F.greatest(F.lit(0.0), F.col("t") - F.col("bend"))
    sums = bends.withColumn("u", after).groupBy("level", by, "bend").agg(
        F.var_pop("t").alias("tt"), F.var_pop("u").alias("uu"), F.covar_pop("t", "u").alias("tu"), F.covar_pop("t", "y").alias("ty"),
        F.covar_pop("u", "y").alias("uy"), F.var_pop("y").alias("yy"), F.avg("y").alias("mean"),
        ((F.min("y") != F.max("y")) & (F.count("y") == F.count(F.lit(1)))).alias("moves"),
        F.min(F.when(F.col("t") == F.col("bend"), F.col("month"))).alias("month"))
    scale = F.col("tt") * F.col("uu") - F.col("tu") * F.col("tu")
    fits = (sums.withColumn("g", (F.col("uu") * F.col("ty") - F.col("tu") * F.col("uy")) / scale)
            .withColumn("h", (F.col("tt") * F.col("uy") - F.col("tu") * F.col("ty")) / scale))
    # Errors that differ by rounding alone are equal: the earliest of them counts.
    error = F.round(1 - (F.col("g") * F.col("ty") + F.col("h") * F.col("uy")) / F.nullif("yy", F.lit(0.0)), 12)
    best = fits.groupBy("level", by).agg(F.bool_and("moves").alias("moves"), F.min_by(
        F.struct("month", "g", "h", "mean"), F.struct(error.alias("error"), "bend")).alias("fit"))

    def if_moving(value: Column) -> Column:
        return F.when(F.col("moves"), value)

    return best.select("level", by, if_moving(F.col("fit.month")).alias("turning_month"),
                       if_moving(ratio(12 * F.col("fit.g"), "fit.mean")).alias("growth_before"),
                       if_moving(ratio(12 * (F.col("fit.g") + F.col("fit.h")), "fit.mean")).alias("growth_after"))


def stagnation_diagnosis(runs: DataFrame, orders: DataFrame, lines: DataFrame,
                         window: int = 12) -> DataFrame:
    """For each stagnation run: buyer, frequency and AOV effects of the last
    ``window`` months against the ``window`` before, and the category whose net fell most.

    Runs are few, so each is expanded into its 2 x ``window`` months and joined
    to monthly aggregates on an equality key instead of a range condition.
    """
    months = runs.select(
        "start_month", "end_month",
        F.explode(F.sequence(F.lit(0), F.lit(2 * window - 1))).alias("_k"))
    months = months.select(
        "start_month", "end_month",
        F.add_months("end_month", -F.col("_k")).alias("month"),
        F.when(F.col("_k") < window, 1).otherwise(0).alias("win"))
    months = F.broadcast(months)
    cust = (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", month_start("order_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("o"), F.sum("total_amount").alias("r")))
    per_win = (cust.join(months, "month")
               .groupBy("start_month", "end_month", "win", "customer_id")
               .agg(F.sum("o").alias("o"), F.sum("r").alias("r"))
               .groupBy("start_month", "end_month", "win")
               .agg(F.count(F.lit(1)).alias("b"), F.sum("o").alias("o"), F.sum("r").alias("r")))
    wide = per_win.groupBy("start_month", "end_month").agg(
        *[F.max(F.when(F.col("win") == i, F.col(c))).alias(f"{c}{i}")
          for i in (0, 1) for c in ("b", "o", "r")])
    b0, f0, a0 = _bfa(F.coalesce("b0", F.lit(0)), F.col("o0"), F.col("r0"))
    b1, f1, a1 = _bfa(F.coalesce("b1", F.lit(0)), F.col("o1"), F.col("r1"))
    be, fe, ae = decompose_effects(b0, f0, a0, b1, f1, a1)
    effects = wide.select(
        "start_month", "end_month",
        (F.coalesce(F.col("r1").cast("double"), F.lit(0.0))
         - F.coalesce(F.col("r0").cast("double"), F.lit(0.0))).alias("revenue_change"),
        be.alias("buyer_effect"), fe.alias("frequency_effect"), ae.alias("aov_effect"))
    cat = (lines.where(F.col("category").isNotNull())
           .groupBy("category", month_start("order_date").alias("month"))
           .agg(F.sum("net").alias("net"))
           .join(months, "month")
           .groupBy("start_month", "category")
           .agg((F.coalesce(F.sum(F.when(F.col("win") == 1, F.col("net"))), _zero(6))
                 - F.coalesce(F.sum(F.when(F.col("win") == 0, F.col("net"))), _zero(6)))
                .alias("change"))
           .where(F.col("change") < 0))
    worst = cat.groupBy("start_month").agg(
        F.min_by(F.struct("category", "change"), F.struct("change", "category")).alias("w"))
    return (runs.select("start_month", "end_month")
            .join(effects, ["start_month", "end_month"], "left")
            .join(worst, "start_month", "left")
            .select("start_month", "end_month", "revenue_change", "buyer_effect",
                    "frequency_effect", "aov_effect",
                    F.col("w.category").alias("worst_category"),
                    F.col("w.change").cast("double").alias("worst_category_change")))


def daily_revenue(orders: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Revenue per day for every day of the range, 0 on days without orders."""
    per = (orders.where((F.col("order_ts") >= ts_lit(first_day))
                        & (F.col("order_ts") < ts_lit(last_day + dt.timedelta(days=1))))
           .groupBy(F.to_date("order_ts").alias("order_date"))
           .agg(F.sum("total_amount").alias("revenue")))
    cal = day_calendar(orders.sparkSession, first_day, last_day, "order_date")
    return F.broadcast(cal).join(per, "order_date", "left").select(
        "order_date", F.coalesce(money("revenue"), _zero(2)).alias("revenue"))


def revenue_anomalies(orders: DataFrame, first_day: dt.date, last_day: dt.date,
                      lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` sample standard deviations
    from the mean of the previous ``lookback`` days."""
    daily = daily_revenue(orders, first_day, last_day)
    w = Window.orderBy("order_date")
    prev = w.rowsBetween(-lookback, -1)
    rev = F.col("revenue").cast("double")
    s = daily.select("order_date", "revenue", F.row_number().over(w).alias("_n"),
                     F.avg(rev).over(prev).alias("trailing_mean"),
                     F.stddev_samp(rev).over(prev).alias("trailing_std"))
    s = s.where(F.col("_n") > lookback).select(
        "order_date", "revenue", "trailing_mean", "trailing_std",
        F.when(F.col("trailing_std") != 0,
               (F.col("revenue").cast("double") - F.col("trailing_mean")) / F.col("trailing_std"))
        .alias("z"))
    return s.where(F.abs("z") > threshold)


def brand_growth_ranking(lines: DataFrame, base_year: int, current_year: int) -> DataFrame:
    """Brands ranked by change in net sales between two years, largest fall first."""
    y = F.year("order_date")
    per = (lines.where(y.isin(base_year, current_year)).groupBy("brand")
           .agg(F.coalesce(F.sum(F.when(y == base_year, F.col("net"))), _zero(6)).alias("n0"),
                F.coalesce(F.sum(F.when(y == current_year, F.col("net"))), _zero(6)).alias("n1")))
    per = per.select("brand", money("n0", 6).alias(f"net_{base_year}"),
                     money("n1", 6).alias(f"net_{current_year}"),
                     money(F.col("n1") - F.col("n0"), 6).alias("change"),
                     (ratio("n1", "n0") - 1).alias("growth"))
    total = per.agg(F.sum("change").alias("_total"))
    w = Window.orderBy(F.asc("change"), F.asc_nulls_last("brand"))
    return with_one_row(per, total).select(
        "brand", f"net_{base_year}", f"net_{current_year}", "change", "growth",
        ratio("change", "_total").alias("share_of_change"),
        F.row_number().over(w).cast("int").alias("rank"))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many orders contain each number of units, with shares and cumulative shares."""
    per_order = lines.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    dist = per_order.groupBy("units").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.orderBy("units").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = dist.agg(F.sum("orders").alias("_total"))
    return with_one_row(dist, total).select(
        "units", "orders", ratio("orders", "_total").alias("share"),
        ratio(F.sum("orders").over(w), "_total").alias("cumulative_share"))


def net_sales_after_returns(lines: DataFrame, returns: DataFrame, orders: DataFrame,
                            first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Monthly line net sales, refunds attributed to the order month, and net after refunds."""
    net = lines.groupBy(month_start("order_date").alias("month")).agg(F.sum("net").alias("net"))
    refunded = returns.where((F.lower(F.trim("status")) == "refunded")
                             & F.col("refund_amount").isNotNull())
    refunds = (refunded.join(orders.select("order_id", "order_ts"), "order_id")
               .groupBy(month_start("order_ts").alias("month"))
               .agg(F.sum("refund_amount").alias("refunds")))
    cal = month_calendar(lines.sparkSession, first_month, last_month, "month")
    out = F.broadcast(cal).join(net, "month", "left").join(refunds, "month", "left")
    ns = F.coalesce(money("net", 6), _zero(6))
    rf = F.coalesce(money("refunds"), _zero(2))
    return out.select("month", money(ns, 6).alias("net_sales"), money(rf).alias("refunds"),
                      money(ns - rf, 6).alias("net_after_returns"))


def kpis_for_groups(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Monthly orders, buyers and revenue per group (null groups kept)."""
    return (orders.groupBy(month_start("order_ts").alias("month"), *by)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("customer_id").alias("buyers"),
                 money(F.sum("total_amount")).alias("revenue")))


__all__ = [
    "abc_classes", "basket_size_distribution", "brand_growth_ranking", "daily_revenue",
    "join_null_safe", "kpis_for_groups", "net_sales_after_returns", "price_volume_mix",
    "revenue_anomalies", "revenue_bridge", "revenue_drivers", "sales_breakdown",
    "sales_growth", "sales_kpis", "seasonality", "stagnation_diagnosis",
    "stagnation_periods", "trailing_windows",
]
