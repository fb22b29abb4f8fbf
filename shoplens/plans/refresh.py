"""Runs that write several store tables at once and account for every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import behavior
from shoplens.plans import maintain
from shoplens.plans.store import Store
from shoplens.sources.clean import event_is_valid
from shoplens.sources.tables import read_current, replace_table


# Nightly refresh ----------------------------------------------------------------

def refresh_store(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Refresh the cleaned tables below ``root`` from the raw exports, and what reports build on.

    Writes ``events``, ``orders``, ``lines``, ``order_status``, ``shopper_history`` and ``shoppers``, each
    with its rejected rows and their reasons in ``<table>_rejected``, and builds
    ``daily_sales`` and ``visits`` from the written tables. Each is a new version, so readers never
    see half a run, and a rerun replaces rather than adds.

    Returns one row per raw table: its rows are rejected, loaded, or repeat a loaded one. Rejected
    and loaded rows are counted in the written tables where these hold raw rows, and repeats in the
    raw table; the run fails if they do not add up to ``source_rows``.
    """
    def at(name: str) -> str:
        return f"{root}/{name}"

    maintain.load_web_events(spark, data_dir, at("events"), at("events_rejected"))
    maintain.load_orders(spark, data_dir, at("orders"), at("orders_rejected"))
    maintain.load_order_lines(spark, data_dir, at("lines"), at("lines_rejected"))
    maintain.write_order_status(spark, data_dir, at("order_status"), at("order_status_rejected"))
    maintain.write_shoppers(spark, data_dir, at("shopper_history"), at("shoppers"), at("shoppers_rejected"))

    store = Store(spark, data_dir, clean_events_table=at("events"))
    events, lines = store.valid_events(), read_current(spark, at("lines"), store.clean_lines()[0].schema)
    replace_table(maintain.daily_sales(lines), at("daily_sales"))
    replace_table(behavior.session_summary(behavior.sessionize(events)), at("visits"))

    def rejected(name: str) -> DataFrame:
        return read_current(spark, at(f"{name}_rejected"))

    def copies(rows: DataFrame, keys: list[str]) -> tuple[int, int]:
        """Sets of rows that share all keys, and the further rows in them."""
        found = rows.groupBy(*keys).count().agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("count") - 1), F.lit(0))).first()
        return found[0], found[1]

    raw_lines, keys = store.raw("order_lines"), ["order_id", "line_no"]
    bad_lines = raw_lines.join(rejected("lines").select(*keys), keys, "left_semi")  # rejected once for all copies
    good_lines = raw_lines.join(rejected("lines").select(*keys), keys, "left_anti")
    counts = [
        ("web_events", rejected("events").count(), copies(store.raw("web_events").where(event_is_valid()), ["event_id"])[1], events.count()),
        ("shop_orders", rejected("orders").count(), 0, read_current(spark, at("orders"), store.clean_orders()[0].schema).count()),
        ("order_lines", bad_lines.count(), copies(good_lines, keys)[1], lines.count())]
    for name, table, parent, key in (("order_updates", "order_status", "shop_orders", "order_id"),
                                     ("shopper_updates", "shoppers", "shoppers", "customer_id")):
        known = store.raw(name).join(store.raw(parent).select(key), key, "left_semi")
        loaded, repeats = copies(known, known.columns)
        counts.append((name, rejected(table).count(), repeats, loaded))

    rows = [(name, store.raw(name).count(), *parts) for name, *parts in counts]
    for name, source, *parts in rows:
        if source != sum(parts):
            raise ValueError(f"{name} has {source} rows, but {parts} were rejected, repeated and loaded")
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, rejected bigint, repeats bigint, loaded bigint")


# Erasure ------------------------------------------------------------------------

def erase_closed_accounts(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the store's tables below ``root`` without what closed accounts left in them.

    An account is closed once any update says so. Its profile and updates go, and so do its clicks:
    those made while logged in, and anonymous ones of a cookie that some click or order ties to a
    closed account. Orders found in the same way stay without both ids, so that sales totals
    hold, and their lines without gift notes. Invalid and repeated rows are treated alike.

    Returns the rows of each table before and after, those ``removed``, and those kept in which a
    value was ``cleared``. The run fails if a closed account or a change in revenue is found in
    the written tables; remove earlier versions once it has succeeded.
    """
    store = Store(spark, data_dir)
    updates, orders, events, lines = (store.raw(n) for n in ("shopper_updates", "shop_orders", "web_events", "order_lines"))
    # Kept in memory only: a list of erased people must not outlive the run on disk.
    closed = updates.where("is_deleted and customer_id is not null").select("customer_id").distinct().persist()
    ids = orders.select("customer_id", "visitor_id").union(events.select("customer_id", "visitor_id")).where("visitor_id is not null")
    cookies = ids.join(closed, "customer_id", "left_semi").select("visitor_id").distinct().persist()

    def marked(rows: DataFrame) -> DataFrame:
        """Rows with ``personal``: whether they belong to a closed account."""
        own = closed.select("customer_id", F.lit(True).alias("_own"))
        seen = cookies.select("visitor_id", F.lit(True).alias("_seen"))
        personal = F.col("_own").isNotNull() | (F.col("customer_id").isNull() & F.col("_seen").isNotNull())
        return rows.join(own, "customer_id", "left").join(seen, "visitor_id", "left").select(*rows.columns, personal.alias("personal"))

    def without(column: str, when: str):
        return F.when(~F.col(when), F.col(column)).alias(column)

    of_closed = marked(orders)
    noted = of_closed.where("personal").select("order_id", F.lit(True).alias("_personal")).distinct()
    own_lines = lines.join(noted, "order_id", "left").select(*lines.columns, F.col("_personal").isNotNull().alias("personal"))
    kept = {
        "shoppers": store.raw("shoppers").join(closed, "customer_id", "left_anti").select(*store.raw("shoppers").columns),
        "shopper_updates": updates.join(closed, "customer_id", "left_anti").select(*updates.columns),
        "shop_orders": of_closed.select(*(without(c, "personal") if c in ("customer_id", "visitor_id") else c for c in orders.columns)),
        "order_lines": own_lines.select(*(without(c, "personal") if c == "gift_note" else c for c in lines.columns)),
        "web_events": marked(events).where(~F.col("personal")).select(*events.columns)}
    cleared = {"shop_orders": of_closed.where("personal").count(), "order_lines": own_lines.where("personal and gift_note is not null").count()}

    rows, written = [], {}
    for name, table in kept.items():
        replace_table(table, f"{root}/{name}")
        written[name] = read_current(spark, f"{root}/{name}", store.raw(name).schema)
        before, after = store.raw(name).count(), written[name].count()
        rows.append((name, before, before - after, cleared.get(name, 0), after))
        if "customer_id" in table.columns and not written[name].join(closed, "customer_id", "left_semi").isEmpty():
            raise ValueError(f"{name} still names closed accounts")
    revenue = [t.agg(F.sum("total_amount")).first()[0] for t in (orders, written["shop_orders"])]
    if revenue[0] != revenue[1] or any(name in cleared and removed for name, _, removed, _, _ in rows):
        raise ValueError(f"orders or revenue changed: {revenue}")
    closed.unpersist()
    cookies.unpersist()
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, removed bigint, cleared bigint, rows_after bigint")
