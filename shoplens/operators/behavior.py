"""Customer behaviour on the clickstream: visits, activity, funnels and paths.

Inputs are valid events (``event_id, visitor_id, event_time, event_type, ...``)
and, where stated, sessionised events from :func:`sessionize`. Event order is
``(event_time, event_id)``. Per-session and per-visitor figures are plain
aggregates (partially aggregated before the shuffle), so a crawler's volume
is spread over the map side instead of landing in one reducer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from shoplens.functions.columns import ratio
from shoplens.functions.joins import join_null_safe, with_one_row
from shoplens.functions.periods import day_calendar
from shoplens.functions.ranking import grouped_exact_quantiles
from shoplens.operators.timeline import sessionize

__all__ = [
    "activity_heatmap", "active_users", "bot_visitors", "cart_abandonment",
    "device_conversion", "funnel", "product_conversion", "session_summary", "sessionize",
    "source_conversion", "top_paths", "top_search_terms", "transitions",
]


def seconds_between(start, end):
    """Wall-clock seconds from ``start`` to ``end`` with microsecond precision."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(1e6)


def session_summary(sessions: DataFrame) -> DataFrame:
    """One row per visit: start, end, length, events, entry and exit, bounce,
    purchases, conversion, acquisition source and device of the first event."""
    agg = sessions.groupBy("visitor_id", "session_no").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.min_by("event_type", "seq").alias("entry_type"),
        F.max_by("event_type", "seq").alias("exit_type"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.min_by("utm_source", "seq").alias("entry_utm_source"),
        F.min_by("device", "seq").alias("device"))
    return agg.select(
        "visitor_id", "session_no", "session_start", "session_end",
        seconds_between("session_start", "session_end").alias("duration_seconds"),
        "events", "entry_type", "exit_type", (F.col("events") == 1).alias("bounce"),
        "purchases", (F.col("purchases") > 0).alias("converted"), "entry_utm_source", "device")


def active_users(events: DataFrame, first_day: dt.date, last_day: dt.date,
                 windows: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct active visitors in trailing windows ending on each day, with stickiness.

    Exact without exploding every visitor-day into every window it touches:
    each visitor-day opens an interval that runs until the window expires or
    the visitor's next active day, whichever is first. Those intervals are
    disjoint per visitor, so a running sum of +1/-1 boundaries over the
    calendar counts distinct visitors.
    """
    vd = events.select("visitor_id", F.to_date("event_time").alias("day")).distinct()
    w = Window.partitionBy("visitor_id").orderBy("day")
    vd = vd.withColumn("_next", F.lead("day").over(w))
    cal = day_calendar(events.sparkSession, first_day, last_day, "event_date")
    out = F.broadcast(cal)
    names = []
    for width in windows:
        end = F.date_add("day", width)
        close = F.when(F.col("_next").isNotNull() & (F.col("_next") < end), F.col("_next")) \
            .otherwise(end)
        deltas = (vd.select(F.col("day").alias("event_date"), F.lit(1).alias("d"))
                  .unionByName(vd.select(close.alias("event_date"), F.lit(-1).alias("d")))
                  .groupBy("event_date").agg(F.sum("d").alias(f"_d{width}")))
        out = out.join(deltas, "event_date", "left")
        names.append(width)
    run = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.sum(F.coalesce(F.col(f"_d{width}"), F.lit(0))).over(run).cast("bigint")
            .alias(f"_a{width}") for width in names]
    out = out.select("event_date", *cols)
    labels = {1: "dau", 7: "wau", 30: "mau"}
    sel = [F.col(f"_a{width}").alias(labels.get(width, f"active_{width}d")) for width in names]
    res = out.select("event_date", *sel)
    shortest, longest = labels.get(min(names)), labels.get(max(names))
    return res.withColumn("stickiness", ratio(shortest, longest))


def activity_heatmap(events: DataFrame) -> DataFrame:
    """Events and distinct visitors by weekday (Monday = 0) and hour, all 168 cells."""
    cells = events.select(F.expr("weekday(event_time)").cast("int").alias("weekday"),
                          F.hour("event_time").cast("int").alias("hour"), "visitor_id")
    agg = cells.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("visitor_id").alias("visitors"))
    spark = events.sparkSession
    grid = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    return F.broadcast(grid).join(agg, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"))


def funnel(events: DataFrame, steps: Sequence[str], within_seconds: int) -> DataFrame:
    """Ordered funnel: visitors reaching each step within a horizon from entry.

    A visitor enters at its first step-1 event; each next step is its earliest
    event of that type after the previous step's event and at most
    ``within_seconds`` after entry. Each step is one aggregate and one
    equi-join on visitor against the one-row-per-visitor table of the step
    before, so no pairs of events are built.
    """
    order = F.struct("event_time", "event_id")
    entered = (events.where(F.col("event_type") == steps[0]).groupBy("visitor_id")
               .agg(F.min(order).alias("r")).select(
                   "visitor_id", F.col("r.event_time").alias("entry_t"), F.col("r").alias("r1")))
    horizon = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
    # Step k is computed from the visitors that reached step k - 1 only, so
    # each step reads the previous one once; one join per step assembles them.
    reached = [entered]
    for k, step in enumerate(steps[1:], start=2):
        cand = events.where(F.col("event_type") == step).select(
            "visitor_id", F.struct("event_time", "event_id").alias("c"))
        prev = reached[-1].select("visitor_id", "entry_t", F.col(f"r{k - 1}").alias("p"))
        in_time = (F.col("c") > F.col("p")) & (F.col("c.event_time") <= F.col("entry_t") + horizon)
        reached.append(cand.join(prev, "visitor_id").where(in_time)
                       .groupBy("visitor_id", "entry_t").agg(F.min("c").alias(f"r{k}")))
    reach = entered
    for k, nxt in enumerate(reached[1:], start=2):
        reach = reach.join(nxt.select("visitor_id", f"r{k}"), "visitor_id", "left")
    per_step = []
    for k, step in enumerate(steps, start=1):
        secs = seconds_between("entry_t", f"r{k}.event_time")
        per_step.append(F.struct(
            F.lit(k).alias("step"), F.lit(step).alias("event_type"),
            F.col(f"r{k}").isNotNull().alias("hit"), secs.alias("secs")))
    rows = reach.select(F.explode(F.array(*per_step)).alias("s")).select("s.*")
    medians = grouped_exact_quantiles(rows.where("hit"), ["step", "event_type"], "secs", [0.5],
                                      count_out="visitors")
    agg = medians.select("step", "event_type", "visitors",
                         F.col("q")[0].alias("median_seconds"))
    w = Window.orderBy("step")
    first = F.first("visitors").over(w.rowsBetween(Window.unboundedPreceding,
                                                   Window.unboundedFollowing))
    steps_df = events.sparkSession.createDataFrame(
        [(k, s) for k, s in enumerate(steps, start=1)], "step int, event_type string")
    agg = F.broadcast(steps_df).join(agg, ["step", "event_type"], "left")
    return agg.select(
        F.col("step").cast("int"), "event_type",
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        F.when(F.col("step") > 1, ratio("visitors", F.lag("visitors").over(w)))
        .alias("step_conversion"),
        ratio("visitors", first).alias("overall_conversion"),
        F.when(F.col("step") == 1, F.when(F.col("visitors") > 0, F.lit(0.0)))
        .otherwise(F.col("median_seconds")).alias("median_seconds"))


def transitions(sessions: DataFrame) -> DataFrame:
    """Count and probability of each next event type within a visit, exit included."""
    pairs = sessions.select(F.col("event_type").alias("from_type"),
                            F.coalesce("next_type", F.lit("(exit)")).alias("to_type"))
    agg = pairs.groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("transitions"))
    w = Window.partitionBy("from_type")
    return agg.withColumn("probability", ratio("transitions", F.sum("transitions").over(w)))


def top_paths(sessions: DataFrame, depth: int = 3, k: int = 20) -> DataFrame:
    """The ``k`` most common opening paths (first ``depth`` event types) of visits.

    Only the first ``depth`` events of each visit are collected, so the
    per-visit list is bounded however long a visit is.
    """
    heads = (sessions.where(F.col("seq") <= depth)
             .groupBy("visitor_id", "session_no")
             .agg(F.array_sort(F.collect_list(F.struct("seq", "event_type"))).alias("p")))
    paths = heads.select(F.concat_ws(" > ", F.transform("p", lambda x: x["event_type"]))
                         .alias("path"))
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    total = counts.agg(F.sum("sessions").alias("_total"))
    top = counts.orderBy(F.desc("sessions"), F.asc("path")).limit(k)
    w = Window.orderBy(F.desc("sessions"), F.asc("path"))
    return with_one_row(top, total).select(
        F.row_number().over(w).cast("int").alias("rank"), "path", "sessions",
        ratio("sessions", "_total").alias("share"))


def cart_abandonment(sessions: DataFrame, intent: str = "add_to_cart",
                     goal: str = "purchase") -> DataFrame:
    """Visits with an add to cart, how many end without a purchase after the
    first add to cart, and the rate, by the device of the visit's first event."""
    per = sessions.groupBy("visitor_id", "session_no").agg(
        F.min(F.when(F.col("event_type") == intent, F.col("seq"))).alias("first_cart"),
        F.max(F.when(F.col("event_type") == goal, F.col("seq"))).alias("last_goal"),
        F.min_by("device", "seq").alias("device"))
    carts = per.where(F.col("first_cart").isNotNull())
    abandoned = F.col("last_goal").isNull() | (F.col("last_goal") < F.col("first_cart"))
    agg = carts.groupBy("device").agg(F.count(F.lit(1)).alias("cart_sessions"),
                                      F.count_if(abandoned).alias("abandoned"))
    return agg.withColumn("abandonment_rate", ratio("abandoned", "cart_sessions"))


def bot_visitors(events: DataFrame, marker: str = "bot") -> DataFrame:
    """Visitors whose declared user agent contains ``marker`` (any case), with volume."""
    ua = F.col("attrs").getItem("ua")
    per_ua = (events.groupBy("visitor_id", ua.alias("ua"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"),
                   F.max("event_time").alias("last")))
    is_bot = F.coalesce(F.lower("ua").contains(marker.lower()), F.lit(False))
    per = per_ua.groupBy("visitor_id").agg(
        F.sum("n").alias("events"), F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"), F.max(is_bot).alias("is_bot"),
        F.min_by(F.when(F.col("ua").isNotNull(), F.col("ua")),
                 F.when(F.col("ua").isNotNull(), F.struct(-F.col("n"), F.col("ua"))))
        .alias("user_agent"))
    total = events.agg(F.count(F.lit(1)).alias("_total"))
    return with_one_row(per.where("is_bot"), total).select(
        "visitor_id", F.col("events").cast("bigint"), ratio("events", "_total").alias("share"),
        "first_seen", "last_seen", "user_agent")


def product_conversion(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: views, distinct viewers, add-to-carts, units sold and view-to-cart rate."""
    ev = events.where(F.col("product_id").isNotNull()
                      & F.col("event_type").isin("product_view", "add_to_cart"))
    e = ev.groupBy("product_id").agg(
        F.count_if(F.col("event_type") == "product_view").alias("views"),
        F.count_distinct(F.when(F.col("event_type") == "product_view", F.col("visitor_id")))
        .alias("viewers"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carts"))
    u = lines.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    j = e.join(u, "product_id", "full")
    z = F.lit(0).cast("bigint")
    return j.select(
        "product_id", F.coalesce("views", z).alias("views"),
        F.coalesce("viewers", z).alias("viewers"), F.coalesce("carts", z).alias("carts"),
        F.coalesce(F.col("units_sold").cast("bigint"), z).alias("units_sold"),
        ratio(F.coalesce("carts", z), "views").alias("view_to_cart"))


@pandas_udf(StringType())
def normalize_search_term(text: pd.Series) -> pd.Series:
    """Unicode NFKC, case-folded, trimmed, inner white space collapsed; empty -> null."""
    import unicodedata

    def one(s):
        if s is None:
            return None
        t = " ".join(unicodedata.normalize("NFKC", s).casefold().split())
        return t or None

    return text.map(one, na_action="ignore")


def top_search_terms(events: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most searched normalised terms with visitors and zero-result searches.

    Unicode NFKC normalisation has no built-in Spark expression, so the term
    is normalised by a vectorised (Arrow-batched) pandas UDF over the search
    events only; counting and ranking stay in Spark.
    """
    searches = (events.where(F.col("event_type") == "search")
                .select("visitor_id", normalize_search_term("search_query").alias("term"),
                        F.col("attrs").getItem("results").alias("results")))
    zero = F.coalesce(F.col("results").try_cast("bigint") == 0, F.lit(False))
    agg = (searches.where(F.col("term").isNotNull()).groupBy("term")
           .agg(F.count(F.lit(1)).alias("searches"),
                F.count_distinct("visitor_id").alias("visitors"),
                F.count_if(zero).alias("zero_results")))
    top = agg.orderBy(F.desc("searches"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("searches"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "searches",
                      "visitors", "zero_results")


def device_conversion(summary: DataFrame) -> DataFrame:
    """Visit conversion, bounce and median duration by device (null its own group)."""
    rates = summary.groupBy("device").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("converted"),
        ratio(F.count_if("converted"), F.count(F.lit(1))).alias("conversion_rate"),
        ratio(F.count_if("bounce"), F.count(F.lit(1))).alias("bounce_rate"))
    medians = grouped_exact_quantiles(summary, ["device"], "duration_seconds", [0.5])
    return join_null_safe(rates, medians, ["device"], "left").select(
        *rates.columns, F.col("q")[0].alias("median_duration_seconds"))


def source_conversion(summary: DataFrame) -> DataFrame:
    """Visits, visitors, conversion, bounce and purchases by the source that started the visit."""
    src = F.coalesce("entry_utm_source", F.lit("(direct)")).alias("source")
    return summary.groupBy(src).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("visitor_id").alias("visitors"),
        F.count_if("converted").alias("converted"),
        ratio(F.count_if("converted"), F.count(F.lit(1))).alias("conversion_rate"),
        ratio(F.count_if("bounce"), F.count(F.lit(1))).alias("bounce_rate"),
        F.sum("purchases").cast("bigint").alias("purchases"))
