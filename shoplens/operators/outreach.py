"""Whom to write to, and about what: lists for mails that bring customers back.

Each list has one row per customer and reason. :func:`plan_mailing` merges lists into one
mail per person and holds a control group back, so that the effect of the mails can be
measured.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.periods import date_lit, ts_lit

# Categories that are used up and bought again.
CONSUMABLES = ("skincare", "makeup", "fragrance", "haircare")


def has_email() -> Column:
    """Whether a profile has an address to write to."""
    return F.col("email_key").isNotNull() & (F.col("email_key") != "")


def left_in_carts(events: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                  profiles: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Products that contactable customers put in their carts in the last ``days`` and did not buy.

    A product counts as left when the customer's latest cart event for it added it and no
    order placed since contains it. Products discontinued by ``as_of`` are not listed, nor
    are customers who have opted out, closed their account or have no e-mail address.
    """
    since = as_of - dt.timedelta(days=days)
    # A product whose latest cart event is older is not listed, so older events change nothing.
    carts = (events.where(F.col("event_type").isin("add_to_cart", "remove_from_cart") & (F.col("event_time") >= ts_lit(since))
                          & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("customer_id", "product_id")
             .agg(F.max(F.struct("event_time", "event_id", "event_type")).alias("last"))
             .where("last.event_type = 'add_to_cart'")
             .select("customer_id", "product_id", F.col("last.event_time").alias("added_at")))
    recent = orders.where(F.col("order_ts") >= ts_lit(since)).select("order_id", "customer_id", "order_ts")
    bought = (lines.where(F.col("order_date") >= date_lit(since)).select("order_id", "customer_id", "product_id")
              .join(recent, ["order_id", "customer_id"])
              .groupBy("customer_id", "product_id").agg(F.max("order_ts").alias("bought_at")))
    on_sale = (products.where(F.col("discontinued_on").isNull() | (F.col("discontinued_on") > date_lit(as_of)))
               .select("product_id", "product_name", "list_price"))
    reachable = profiles.where(F.col("marketing_opt_in") & has_email()).select("customer_id", "email_key")
    return (carts.join(bought, ["customer_id", "product_id"], "left")
            .where(F.col("bought_at").isNull() | (F.col("bought_at") < F.col("added_at")))
            .join(reachable, "customer_id").join(on_sale, "product_id")
            .select("customer_id", "product_id", "email_key", "added_at", "product_name", "list_price"))


def replenishment_due(lines: DataFrame, products: DataFrame, as_of: dt.date, until: dt.date,
                      categories: Sequence[str] = CONSUMABLES) -> DataFrame:
    """Customers whose next purchase of a subcategory falls due from ``as_of`` to before ``until``.

    How long a subcategory lasts is the median over customers of each one's own median gap
    between purchase days, so frequent buyers do not outweigh the others. It also dates the
    next purchase of customers who bought only once. Subcategories that nobody bought again
    have no rows.
    """
    kinds = products.where(F.col("subcategory").isNotNull()).select("product_id", "subcategory")
    key = ["customer_id", "subcategory"]
    days = (lines.where(F.col("customer_id").isNotNull() & (F.col("order_date") < date_lit(as_of))
                        & F.col("category").isin(*categories))
            .select("customer_id", "product_id", "order_date").join(kinds, "product_id")
            .select(*key, "order_date").distinct())
    previous = F.lag("order_date").over(Window.partitionBy(*key).orderBy("order_date"))
    buyers = (days.withColumn("gap", F.datediff("order_date", previous)).groupBy(*key)
              .agg(F.count("*").alias("purchase_days"), F.max("order_date").alias("last_purchase"),
                   F.percentile(F.col("gap").cast("double"), 0.5).alias("gap")))
    # Gaps are whole or half days, so counting equal ones leaves few rows per subcategory.
    typical = (buyers.where("gap is not null").groupBy("subcategory", "gap").agg(F.count("*").alias("n"))
               .groupBy("subcategory").agg(F.percentile("gap", 0.5, F.col("n")).alias("typical_gap_days")))
    due = F.date_add("last_purchase", F.ceil("typical_gap_days").cast("int"))
    return (buyers.drop("gap").join(typical, "subcategory").withColumn("due_date", due)
            .where((F.col("due_date") >= date_lit(as_of)) & (F.col("due_date") < date_lit(until)))
            .select(*key, "purchase_days", "last_purchase", "typical_gap_days", "due_date"))


def plan_mailing(profiles: DataFrame, carts: DataFrame, due: DataFrame, lapsed: DataFrame,
                 control_percent: int = 10) -> DataFrame:
    """One mail per person, about the first of the three lists that names any of their accounts.

    A person is everyone behind one e-mail address. They are written to when one of their
    accounts has opted in and none has opted out. The control group depends on the address
    alone, so people stay in it from one mailing to the next.
    """
    persons = profiles.where(has_email())
    willing = (persons.groupBy("email_key").agg(F.bool_or("marketing_opt_in").alias("yes"), F.bool_and("marketing_opt_in").alias("all"))
               .where(F.col("yes") & F.col("all")).select("email_key"))
    accounts = persons.select("customer_id", "email_key").join(willing, "email_key")
    messages = [(carts, "cart", F.col("product_name")), (due, "replenish", F.col("subcategory")),
                (lapsed, "winback", F.lit(None).cast("string"))]
    reasons = None
    for order, (rows, message, item) in enumerate(messages):
        named = rows.select("customer_id", F.lit(order).alias("order"), F.lit(message).alias("message"), item.alias("item"))
        reasons = named if reasons is None else reasons.union(named)
    held_back = F.pmod(F.xxhash64(F.lit("control group"), "email_key"), F.lit(100)) < control_percent
    return (reasons.join(accounts, "customer_id").groupBy("email_key", "order", "message")
            .agg(F.sort_array(F.collect_set("item")).alias("items"))
            .groupBy("email_key").agg(F.min_by(F.struct("message", "items"), "order").alias("mail"))
            .select("email_key", "mail.message", "mail.items", held_back.alias("held_back")))
