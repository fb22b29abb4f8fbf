"""Data-quality checks on the raw store tables, for monitoring each load.

Each table is scanned once for all of its row-level checks (conditional
counts in one aggregate); checks against other tables are anti-joins on
keys. Every check yields a row, zero counts included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import norm_key
from shoplens.functions.joins import with_one_row
from shoplens.sources.clean import DATA_END, DATA_START, EVENT_TYPES, parse_attrs
from shoplens.functions.periods import ts_lit


def _rows(table: str, counts: DataFrame, checks: list[str], total: str = "_rows") -> DataFrame:
    """Unpivot one row of check counts into (table_name, check_name, violations, table_rows)."""
    entries = [F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("violations"))
               for c in checks]
    return counts.select(F.lit(table).alias("table_name"), F.explode(F.array(*entries)).alias("e"),
                         F.col(total).cast("bigint").alias("table_rows")).select(
        "table_name", "e.check_name", "e.violations", "table_rows")


def _anti_count(df: DataFrame, keys: list[str], parent: DataFrame, name: str,
                where=None) -> DataFrame:
    rows = df if where is None else df.where(where)
    return rows.join(parent.select(*keys).distinct(), keys, "left_anti").agg(
        F.count(F.lit(1)).alias(name))


def data_quality_audit(web_events: DataFrame, shop_orders: DataFrame, order_lines: DataFrame,
                       order_updates: DataFrame, return_requests: DataFrame,
                       shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Rule violations per table and check, with each table's row count."""
    t = F.col("event_time")
    we = web_events.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(t.isNull()).alias("null_time"),
        F.count_if((t < ts_lit(DATA_START)) | (t >= ts_lit(DATA_END))).alias("out_of_span"),
        F.count_if(F.coalesce(~norm_key("event_type").isin(*EVENT_TYPES), F.lit(True)))
        .alias("bad_type"),
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("extra_copy"),
        F.count_if(parse_attrs("payload").isNull()).alias("bad_payload"),
        F.count_if(F.col("received_at") > t + F.expr("INTERVAL 24 HOURS")).alias("late"))
    web = _rows("web_events", we, ["null_time", "out_of_span", "bad_type", "extra_copy",
                                   "bad_payload", "late"])

    expected = F.col("subtotal") - F.col("discount_total") + F.col("shipping_fee")
    so = shop_orders.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.coalesce(F.col("total_amount") != expected, F.lit(True)))
        .alias("total_mismatch"))
    unknown_cust = _anti_count(shop_orders, ["customer_id"], shoppers, "unknown_customer",
                               F.col("customer_id").isNotNull())
    orders_rows = _rows("shop_orders", with_one_row(so, unknown_cust),
                        ["negative_total", "total_mismatch", "unknown_customer"])

    ol = order_lines.agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.count(F.lit(1)) - F.count_distinct("order_id", "line_no")).alias("extra_copy"),
        F.count_if(F.col("quantity") <= 0).alias("bad_quantity"),
        F.count_if(F.col("product_id").isNull()).alias("null_product"))
    orphan = _anti_count(order_lines, ["order_id"], shop_orders, "orphan")
    unknown_prod = _anti_count(order_lines, ["product_id"], products, "unknown_product",
                               F.col("product_id").isNotNull())
    lines_rows = _rows("order_lines", with_one_row(with_one_row(ol, orphan), unknown_prod),
                       ["extra_copy", "orphan", "bad_quantity", "null_product", "unknown_product"])

    ou = order_updates.agg(F.count(F.lit(1)).alias("_rows"))
    unknown_o = _anti_count(order_updates, ["order_id"], shop_orders, "unknown_order")
    upd_rows = _rows("order_updates", with_one_row(ou, unknown_o), ["unknown_order"])

    rr = return_requests.agg(F.count(F.lit(1)).alias("_rows"))
    unknown_r = _anti_count(return_requests, ["order_id"], shop_orders, "unknown_order")
    line_qty = (order_lines.dropDuplicates(["order_id", "line_no"])
                .select("order_id", "line_no", F.col("quantity").alias("_line_qty")))
    too_many = (return_requests.join(line_qty, ["order_id", "line_no"])
                .agg(F.count_if(F.col("quantity") > F.col("_line_qty")).alias("too_many")))
    ret_rows = _rows("return_requests", with_one_row(with_one_row(rr, unknown_r), too_many),
                     ["unknown_order", "too_many"])
    return reduce(DataFrame.unionByName, [web, orders_rows, lines_rows, upd_rows, ret_rows])
