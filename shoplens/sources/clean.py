"""Cleaning rules that turn raw store exports into valid rows and a quarantine.

Each ``clean_*`` function returns ``(valid, quarantine)``. The quarantine keeps
the raw columns plus ``reject_reason`` so a bad load can be inspected and
replayed. Both are lazy DataFrames over the same source; Spark prunes the
columns each one needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import net_money, norm_code, norm_key
from shoplens.functions.periods import ts_lit

# The nine clickstream event types the store's collector defines.
EVENT_TYPES = (
    "page_view", "product_view", "search", "add_to_cart", "remove_from_cart",
    "login", "sign_up", "begin_checkout", "purchase",
)

# Sales and clickstream data are trusted inside this half-open span.
DATA_START = dt.date(2022, 1, 1)
DATA_END = dt.date(2025, 1, 1)

CLEAN_EVENT_COLUMNS = (
    "event_id", "visitor_id", "customer_id", "event_time", "event_type", "product_id",
    "order_id", "page_url", "utm_source", "device", "search_query", "attrs",
    "received_at", "event_date",
)


def event_reject_reason(start: dt.date = DATA_START, end: dt.date = DATA_END):
    """Why a raw clickstream row is invalid, or null when it is valid."""
    t = F.col("event_time")
    etype = norm_key("event_type")
    lo, hi = ts_lit(start), ts_lit(end)
    return (F.when(t.isNull(), F.lit("null_time"))
            .when((t < lo) | (t >= hi), F.lit("out_of_span"))
            .when(etype.isNull() | ~etype.isin(*EVENT_TYPES), F.lit("bad_type")))


def event_is_valid(start: dt.date = DATA_START, end: dt.date = DATA_END):
    """The negation of :func:`event_reject_reason` as plain conjuncts Parquet can push down."""
    t = F.col("event_time")
    lo, hi = ts_lit(start), ts_lit(end)
    return t.isNotNull() & (t >= lo) & (t < hi) & norm_key("event_type").isin(*EVENT_TYPES)


# A JSON number that is a value, after anything but numbers outside of strings.
JSON_NUMBER = (r'(?s)\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
               r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)")
NUMBER_MARK = "\uf8ff"


def parse_attrs(payload="payload"):
    """Payload JSON object as ``map<string,string>``; null unless it is a JSON object.

    String values are unquoted and other values keep their JSON text. Numbers are parsed
    as marked strings, so that ``1.50`` stays ``1.50``, also inside nested values.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    marked = F.regexp_replace(text, F.lit(JSON_NUMBER), F.lit(f'$1"{NUMBER_MARK}$2"'))
    # Inside brackets, anything after the object makes the whole text invalid.
    found = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), "array<map<string,string>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    number = F.lit(f'^{NUMBER_MARK}|"{NUMBER_MARK}([^"]*+)"')

    def attrs(objects: Column) -> Column:
        return F.when(F.size(objects) == 1, F.transform_values(
            objects[0], lambda k, v: F.coalesce(F.regexp_replace(v, number, F.lit("$1")), F.lit("null"))))

    # As the argument of a function the text is parsed once, not once for each mention.
    return F.transform(F.array(found), attrs)[0]


def clean_web_events(raw: DataFrame, start: dt.date = DATA_START,
                     end: dt.date = DATA_END) -> tuple[DataFrame, DataFrame]:
    """Valid, deduplicated clickstream events and the quarantined rows.

    Of the valid copies of an ``event_id`` the earliest received one is kept; copies
    received at the same time are the same event, and should a value differ all the same,
    the smallest is taken. Each column is an aggregate of its own, so a report reads,
    sorts and shuffles only the columns that it uses.
    """
    tagged = raw.withColumn("reject_reason", event_reject_reason(start, end))
    quarantine = tagged.where(F.col("reject_reason").isNotNull())
    good = (raw.where(event_is_valid(start, end)).withColumn("reject_reason", F.lit(None))
            .withColumn("event_type", norm_key("event_type")))
    payload_cols = [c for c in good.columns
                    if c not in ("event_id", "reject_reason", "referrer")]
    received = F.coalesce("received_at", ts_lit(dt.date(9999, 1, 1)))
    kept = good.groupBy("event_id").agg(*[F.min_by(c, F.struct(received, c)).alias(c) for c in payload_cols])
    valid = kept.select(
        "event_id", "visitor_id", "customer_id", "event_time", "event_type", "product_id",
        "order_id", "page_url", "utm_source", "device", "search_query",
        parse_attrs("payload").alias("attrs"), "received_at",
        F.to_date("event_time").alias("event_date"))
    return valid, quarantine


def valid_events(raw: DataFrame) -> DataFrame:
    """Only the valid, deduplicated events of :func:`clean_web_events`."""
    return clean_web_events(raw)[0]


def order_reject_reason():
    """Why a raw order is invalid: a negative total or money fields that do not add up."""
    total = F.col("total_amount")
    expected = F.col("subtotal") - F.col("discount_total") + F.col("shipping_fee")
    adds_up = F.coalesce(total == expected, F.lit(False))
    return (F.when(F.coalesce(total < 0, F.lit(False)), F.lit("negative_total"))
            .when(~adds_up, F.lit("total_mismatch")))


def clean_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid orders with normalised codes, and the quarantined ones."""
    tagged = raw.withColumn("reject_reason", order_reject_reason())
    quarantine = tagged.where(F.col("reject_reason").isNotNull())
    valid = tagged.where(F.col("reject_reason").isNull()).select(
        "order_id", "customer_id", "visitor_id", "order_ts",
        F.to_date("order_ts").alias("order_date"), "channel",
        norm_key("status").alias("status"), norm_code("coupon_code").alias("coupon_code"),
        "subtotal", "discount_total", "shipping_fee", "total_amount", "payment_method",
        F.trim("ship_city").alias("ship_city"))
    return valid, quarantine


CLEAN_LINE_COLUMNS = (
    "order_id", "line_no", "order_date", "customer_id", "product_id", "brand", "category",
    "quantity", "unit_price", "discount_rate", "promo_id", "gross", "net",
)


def clean_order_lines(lines: DataFrame, orders: DataFrame,
                      products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid order lines enriched with order date, customer, brand and category.

    Repeated copies of one ``(order_id, line_no)`` count once. Lines whose order
    is unknown, whose quantity is not positive or whose product is null are
    quarantined. ``gross`` and ``net`` are exact decimals.
    """
    once = lines.dropDuplicates(["order_id", "line_no"])
    order_side = orders.select(
        "order_id", F.to_date("order_ts").alias("order_date"), "customer_id",
        F.lit(True).alias("_order_known"))
    product_side = products.select(
        "product_id", norm_key("brand").alias("brand"), "category")
    joined = (once.join(order_side, "order_id", "left")
              .join(product_side, "product_id", "left"))
    reason = (F.when(F.col("_order_known").isNull(), F.lit("orphan"))
              .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
              .when(F.col("product_id").isNull(), F.lit("null_product")))
    tagged = joined.withColumn("reject_reason", reason)
    quarantine = tagged.where(F.col("reject_reason").isNotNull()).select(
        *lines.columns, "reject_reason")
    gross = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(23,2)")
    valid = (tagged.where(F.col("reject_reason").isNull())
             .withColumn("gross", gross)
             .withColumn("net", net_money("gross", "discount_rate"))
             .select(*CLEAN_LINE_COLUMNS))
    return valid, quarantine


def valid_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Only the valid lines of :func:`clean_order_lines`."""
    return clean_order_lines(lines, orders, products)[0]
