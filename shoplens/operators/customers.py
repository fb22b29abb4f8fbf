"""Customer accounts: profile history, current profiles, duplicates, identities.

Profile changes are folded per customer with windows over that customer's
change rows only (bounded by how often one account changes), never over the
whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money, norm_key
from shoplens.functions.graph import connected_components
from shoplens.functions.periods import month_start
from shoplens.functions.ranking import grouped_exact_quantiles

TRACKED = ("email", "city", "loyalty_tier", "marketing_opt_in")

HISTORY_COLUMNS = ("customer_id", "version", "email", "city", "loyalty_tier",
                   "marketing_opt_in", "valid_from", "valid_to", "is_current")


def split_profile_updates(shoppers: DataFrame, updates: DataFrame
                          ) -> tuple[DataFrame, DataFrame]:
    """Change-feed rows of known customers (exact repeats once) and the quarantined rest."""
    known = shoppers.select("customer_id")
    good = updates.distinct().join(known, "customer_id", "left_semi")
    bad = updates.join(known, "customer_id", "left_anti").withColumn(
        "reject_reason", F.lit("unknown_customer"))
    return good, bad


def _profile_steps(shoppers: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per customer and effective time with the profile in force after it.

    Updates at one ``changed_at`` apply together (greatest value wins); updates
    at or before signup amend the first version; rows after a deletion are dropped.
    """
    snap = shoppers.select(
        "customer_id", "signup_at", "email", F.col("address.city").alias("city"),
        "loyalty_tier", "marketing_opt_in", F.lit(False).alias("is_deleted"),
        F.col("signup_at").alias("eff"), F.lit(0).alias("kind"),
        F.col("signup_at").alias("changed_at"))
    grouped = updates.groupBy("customer_id", "changed_at").agg(
        *[F.max(c).alias(c) for c in TRACKED], F.max("is_deleted").alias("is_deleted"))
    upd = grouped.join(shoppers.select("customer_id", "signup_at"), "customer_id").select(
        "customer_id", "signup_at", *TRACKED, F.coalesce("is_deleted", F.lit(False))
        .alias("is_deleted"), F.greatest("changed_at", "signup_at").alias("eff"),
        F.lit(1).alias("kind"), "changed_at")
    rows = snap.unionByName(upd)
    w = Window.partitionBy("customer_id").orderBy("eff", "kind", "changed_at")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "customer_id", "signup_at", "eff", "kind", "changed_at", "is_deleted",
        F.coalesce(F.max(F.col("is_deleted").cast("int")).over(before), F.lit(0))
        .alias("_del_before"),
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in TRACKED])
    rows = rows.where(F.col("_del_before") == 0)
    state = F.struct(*TRACKED)
    rows = rows.withColumn("_state", state).withColumn("_prev", F.lag("_state").over(w))
    changed = (F.col("kind") == 1) & ~F.col("_state").eqNullSafe(F.col("_prev"))
    return rows.groupBy("customer_id", "eff").agg(
        F.max_by("_state", F.struct("kind", "changed_at")).alias("_state"),
        F.max(F.col("is_deleted").cast("int")).alias("_del"),
        F.max(F.when(changed, F.col("changed_at"))).alias("_last_change"),
        F.min("signup_at").alias("signup_at"))


def shopper_history(shoppers: DataFrame, updates: DataFrame) -> DataFrame:
    """Type-2 history of tracked profile fields, one row per customer and version."""
    steps = _profile_steps(shoppers, updates)
    w = Window.partitionBy("customer_id").orderBy("eff")
    steps = steps.select("*", F.lag("_state").over(w).alias("_prev"),
                         F.row_number().over(w).alias("_n"))
    first = F.col("_n") == 1
    starts = first | ((F.col("_del") == 0) & ~F.col("_state").eqNullSafe(F.col("_prev")))
    marks = steps.where(starts | (F.col("_del") == 1))
    wm = Window.partitionBy("customer_id").orderBy("eff")
    marks = marks.select(
        "*", F.lead("eff").over(wm).alias("_next"),
        F.sum(F.when(starts, 1).otherwise(0)).over(
            wm.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("version"))
    valid_to = F.when(first & (F.col("_del") == 1), F.col("eff")).otherwise(F.col("_next"))
    out = marks.where(starts).select(
        "customer_id", F.col("version").cast("int"), "_state.*",
        F.col("eff").alias("valid_from"), valid_to.alias("valid_to"),
        F.coalesce("_last_change", "eff").alias("_updated_at"))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def shopper_current(shoppers: DataFrame, updates: DataFrame) -> DataFrame:
    """Current profile of every open account: the open version of its history."""
    return open_profiles(shopper_history(shoppers, updates))


def open_profiles(history: DataFrame) -> DataFrame:
    """Profiles in force, from a result of :func:`shopper_history`."""
    return history.where("is_current").select(
        "customer_id", "email", norm_key("email").alias("email_key"), "city", "loyalty_tier",
        "marketing_opt_in", F.col("_updated_at").alias("updated_at"))


def shopper_dedup(shoppers: DataFrame) -> DataFrame:
    """Accounts sharing an e-mail key, with the group size and the primary account."""
    keyed = shoppers.select("customer_id", "signup_at", norm_key("email").alias("email_key")) \
        .where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    groups = keyed.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min_by("customer_id", F.struct("signup_at", "customer_id")).alias("primary_customer_id"))
    return (keyed.join(groups.where(F.col("group_size") >= 2), "email_key")
            .select("customer_id", "email_key", "group_size", "primary_customer_id"))


def identity_components(edges: DataFrame, visitors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Connected components of the visitor-customer graph.

    Labels are ``(kind, id)`` with customers (kind 0) before visitors (kind 1),
    so a component's label is its smallest customer when it has one.
    Returns (visitor labels, customer labels).
    """
    def node(kind: int, column: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(column).cast("bigint").alias("id"))

    linked = connected_components(edges.select(node(0, "customer_id").alias("a"), node(1, "visitor_id").alias("b"))
                                  .where("a.id is not null and b.id is not null"))
    found = linked.select("node.kind", "node.id", F.col("component").alias("label"))
    of_visitors = found.where("kind = 1").select(F.col("id").alias("visitor_id"), "label")
    every = visitors.select("visitor_id").distinct().join(of_visitors, "visitor_id", "left")
    return (every.select("visitor_id", F.coalesce("label", node(1, "visitor_id")).alias("label")),
            found.where("kind = 0").select(F.col("id").alias("customer_id"), "label"))


def identity_stitching(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Link visitor cookies and customer accounts into persons (connected components)."""
    pairs = (events.select("visitor_id", "customer_id")
             .unionByName(orders.select("visitor_id", "customer_id")))
    edges = pairs.where(F.col("visitor_id").isNotNull() & F.col("customer_id").isNotNull())
    visitors = pairs.where(F.col("visitor_id").isNotNull()).select("visitor_id")
    vl, cl = identity_components(edges, visitors)
    vc = vl.groupBy("label").agg(F.count(F.lit(1)).alias("visitors"))
    cc = cl.groupBy("label").agg(F.count(F.lit(1)).alias("customers"))
    return (vl.join(vc, "label").join(cc, "label", "left").select(
        "visitor_id",
        F.when(F.col("label.kind") == 0, F.col("label.id")).alias("person_id"),
        F.col("visitors").cast("bigint"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))


def first_purchase_journey(events: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """How people reach their first order, by the marketing source of their first visit.

    A person is a set of cookies and accounts that logins and orders link; visits on all of
    their devices count. ``sessions`` has one row per visit (see ``session_summary``). The journey is
    the visits that began by the moment of the person's first order. Per ``source`` of the
    opening visit (``(direct)`` without one, ``(no visit)`` for people without a journey): buyers,
    the medians of visits and of days from the opening visit to the order, and the share of
    buyers with one visit. Orders without any id are left out.
    """
    def label(kind: int, column: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(column).cast("bigint").alias("id"))

    known = orders.where("visitor_id is not null or customer_id is not null").select("order_id", "order_ts", "visitor_id", "customer_id")
    ids = events.select("visitor_id", "customer_id").unionByName(known.select("visitor_id", "customer_id"))
    people = identity_components(ids.where("visitor_id is not null and customer_id is not null"), ids.where("visitor_id is not null"))
    of_visitor, of_customer = people[0].toDF("visitor_id", "_v"), people[1].toDF("customer_id", "_c")
    # One id settles the person, as both ids of an order are linked.
    placed = (known.join(of_visitor, "visitor_id", "left").join(of_customer, "customer_id", "left")
              .withColumn("person", F.coalesce("_v", "_c", label(0, "customer_id"))))
    first = placed.groupBy("person").agg(F.min(F.struct("order_ts", "order_id")).alias("o")).select("person", F.col("o.order_ts").alias("order_ts"))

    visits = (sessions.select("visitor_id", "session_start", "entry_utm_source")
              .join(of_visitor.join(first, F.col("_v") == F.col("person")).select("visitor_id", "person", "order_ts"), "visitor_id")
              .where(F.col("session_start") <= F.col("order_ts")))
    journeys = visits.groupBy("person").agg(
        F.count(F.lit(1)).alias("visits"), F.min(F.struct("session_start", "visitor_id", "entry_utm_source")).alias("opening"))
    days = F.expr("timestampdiff(MICROSECOND, opening.session_start, order_ts)") / F.lit(86400e6)
    source = F.when(F.col("visits").isNull(), "(no visit)").otherwise(F.coalesce("opening.entry_utm_source", F.lit("(direct)")))
    buyers = first.join(journeys, "person", "left").select(source.alias("source"), "visits", days.alias("days"))
    found = buyers.groupBy("source").agg(F.count(F.lit(1)).alias("buyers"), F.avg((F.col("visits") == 1).cast("double")).alias("single_visit_share"))
    for value in ("visits", "days"):
        found = found.join(grouped_exact_quantiles(buyers, ["source"], value, [0.5], out=f"_{value}"), "source", "left")
    return found.select("source", "buyers", F.col("_visits")[0].alias("median_visits"), F.col("_days")[0].alias("median_days"),
                        "single_visit_share")


def customer_profiles(shoppers: DataFrame, orders: DataFrame, lines: DataFrame,
                      returns: DataFrame, events: DataFrame) -> DataFrame:
    """One row per account joining orders, returns, web activity and top brand.

    Every source is aggregated to one row per customer before the joins.
    """
    o = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"),
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"))
    r = (returns.join(orders.select("order_id", "customer_id"), "order_id")
         .where(F.col("customer_id").isNotNull())
         .groupBy("customer_id").agg(
             F.count(F.lit(1)).alias("returns"),
             F.sum(F.when(norm_key("status") == "refunded", F.col("refund_amount")))
             .alias("refunded")))
    ev = events.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("event_time").alias("last_event_time"))
    tb = (lines.where(F.col("customer_id").isNotNull() & F.col("brand").isNotNull())
          .groupBy("customer_id", "brand").agg(F.sum("net").alias("net"))
          .groupBy("customer_id")
          .agg(F.min_by("brand", F.struct(-F.col("net"), F.col("brand"))).alias("top_brand")))
    j = (shoppers.select("customer_id", "signup_at").join(o, "customer_id", "left")
         .join(r, "customer_id", "left").join(ev, "customer_id", "left")
         .join(tb, "customer_id", "left"))
    z = F.lit(0).cast("bigint")
    return j.select(
        "customer_id", "signup_at", F.coalesce("orders", z).alias("orders"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"), "first_order_ts",
        "last_order_ts", F.coalesce("returns", z).alias("returns"),
        money(F.coalesce("refunded", F.lit(0))).alias("refunded"),
        F.coalesce("events", z).alias("events"), "last_event_time", "top_brand")


def sales_by_loyalty_tier(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly orders, buyers and revenue by the tier each customer held when ordering."""
    v = history.select("customer_id", "loyalty_tier", "valid_from", "valid_to")
    ident = orders.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_ts", "total_amount")
    cond = ((ident["customer_id"] == v["customer_id"]) & (v["valid_from"] <= ident["order_ts"])
            & (v["valid_to"].isNull() | (ident["order_ts"] < v["valid_to"])))
    tiered = ident.join(v, cond, "left").select(
        ident["order_id"], ident["customer_id"], ident["order_ts"], ident["total_amount"],
        F.coalesce(v["loyalty_tier"], F.lit("(unknown)")).alias("loyalty_tier"))
    guests = orders.where(F.col("customer_id").isNull()).select(
        "order_id", "customer_id", "order_ts", "total_amount",
        F.lit("(guest)").alias("loyalty_tier"))
    allo = tiered.unionByName(guests)
    return allo.groupBy(month_start("order_ts").alias("month"), "loyalty_tier").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("buyers"),
        money(F.sum("total_amount")).alias("revenue"))
