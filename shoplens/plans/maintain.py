"""Table-maintenance jobs: partitioned loads, incremental rebuilds and exports.

Every job here writes to paths given by the caller and is safe to rerun: full
loads and exports write a new version of the table, the daily sales table replaces
exactly the dates it rebuilds, incremental jobs record finished days in marker
files written after each batch commits, and state tables are written as new
snapshots so an interrupted batch never leaves a half-merged table behind.
Written tables also cut the lineage of long incremental chains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import money
from shoplens.functions.periods import month_start, ts_lit
from shoplens.operators import audit, customers
from shoplens.operators import orders as order_ops
from shoplens.plans.store import Store
from shoplens.sources import fs
from shoplens.sources.clean import valid_lines
from shoplens.sources.tables import current_version, read_current, replace_table, write_table


# Loads ------------------------------------------------------------------------

def load_web_events(spark: SparkSession, data_dir: str, table: str, quarantine: str) -> None:
    """Write valid events partitioned by ``event_date`` and invalid rows with a reason."""
    valid, bad = Store(spark, data_dir).clean_events()
    # Rebalancing gives each date few files, and splits a date that is too large for one task.
    replace_table(valid.hint("rebalance", "event_date"), table, partition_by=["event_date"])
    replace_table(bad, quarantine)


def load_orders(spark: SparkSession, data_dir: str, table: str, quarantine: str) -> None:
    """Write valid orders partitioned by order month and quarantine the rest."""
    _load_by_month(*Store(spark, data_dir).clean_orders(), table, quarantine)


def load_order_lines(spark: SparkSession, data_dir: str, table: str, quarantine: str) -> None:
    """Write valid lines partitioned by order month and quarantine the rest."""
    _load_by_month(*Store(spark, data_dir).clean_lines(), table, quarantine)


def _load_by_month(valid: DataFrame, bad: DataFrame, table: str, quarantine: str) -> None:
    by_month = valid.withColumn("order_month", month_start("order_date")).hint("rebalance", "order_month")
    replace_table(by_month, table, partition_by=["order_month"])
    replace_table(bad, quarantine)


# Daily sales table ------------------------------------------------------------

DAILY_SALES_COLUMNS = ("order_date", "brand", "category", "orders", "lines", "units", "gross",
                       "discount_cost", "net", "buyers")


def daily_sales(lines: DataFrame) -> DataFrame:
    """One row per order date, brand and category of valid lines."""
    agg = lines.groupBy("order_date", "brand", "category").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"), money(F.sum("gross")).alias("gross"),
        money(F.sum("net"), 6).alias("net"), F.count_distinct("customer_id").alias("buyers"))
    return agg.select("order_date", "brand", "category", "orders", "lines", "units", "gross",
                      money(F.col("gross") - F.col("net"), 6).alias("discount_cost"), "net",
                      "buyers")


def _done_days(spark: SparkSession, marker_dir: str) -> set[str]:
    """Days listed in the batch markers written after each committed batch."""
    done: set[str] = set()
    for name in fs.list_names(spark, marker_dir):
        if name.startswith("batch="):
            done.update((fs.read_text(spark, f"{marker_dir}/{name}") or "").split())
    return done


def build_daily_sales(spark: SparkSession, data_dir: str, table: str, first_day: dt.date | None = None,
                      last_day: dt.date | None = None, batch_days: int = 31, rebuild: bool = False) -> None:
    """Rebuild the daily sales table for ``[first_day, last_day]`` in date batches.

    Without bounds every day that has orders is built.

    Each batch replaces only its own date partitions, then marks its days as
    finished. A restart skips finished days and resumes at the first
    unfinished one; ``rebuild=True`` redoes the whole range.
    """
    markers = f"{table.rstrip('/')}/_progress"
    done = set() if rebuild else _done_days(spark, markers)
    store = Store(spark, data_dir)
    found = store.orders.select(F.to_date("order_ts").alias("day")).where("day is not null").distinct().orderBy("day")
    # A rebuilt day may have lost all its orders since.
    days = sorted({r.day for r in found.collect()} | {dt.date.fromisoformat(d) for d in _done_days(spark, markers)})
    todo = [d for d in days if d.isoformat() not in done
            and (first_day is None or d >= first_day) and (last_day is None or d <= last_day)]
    for i in range(0, len(todo), batch_days):
        chunk = todo[i:i + batch_days]
        part = _lines_of_days(store, chunk)
        # The daily table is small per date: one file per date partition.
        out = daily_sales(part)
        # A row without orders stands for each date, so that a date without lines is replaced too.
        dates = spark.createDataFrame([(d,) for d in chunk], "order_date date").withColumn("orders", F.lit(0).cast("bigint"))
        out = out.unionByName(dates, allowMissingColumns=True).repartition("order_date")
        write_table(out, table, partition_by=["order_date"], mode="overwrite")
        fs.write_text(spark, f"{markers}/batch={chunk[0].isoformat()}_{chunk[-1].isoformat()}",
                      "\n".join(d.isoformat() for d in chunk))


def _lines_of_days(store: Store, days: list[dt.date]) -> DataFrame:
    """Valid lines of orders placed on ``days``, cleaned from those orders only.

    The order timestamp range reaches the Parquet scan, and lines are cut to
    the batch's orders before de-duplication and enrichment, so a batch
    shuffles its own lines rather than the whole history.
    """
    orders = store.orders.where(
        (F.col("order_ts") >= ts_lit(days[0]))
        & (F.col("order_ts") < ts_lit(days[-1] + dt.timedelta(days=1)))
        & F.to_date("order_ts").isin(*days))
    lines = store.raw("order_lines").join(orders.select("order_id"), "order_id", "left_semi")
    return valid_lines(lines, orders, store.raw("products"))


def read_daily_sales(spark: SparkSession, table: str) -> DataFrame:
    """The daily sales table without the rows that stand for its dates."""
    return spark.read.parquet(table).where("orders > 0").select(*DAILY_SALES_COLUMNS)


# Per-customer metrics merged day by day ----------------------------------------------

METRIC_COLUMNS = ("customer_id", "orders", "revenue", "first_order_ts", "last_order_ts",
                  "active_days")


def day_metrics(orders: DataFrame) -> DataFrame:
    """Per-customer metrics of one batch of identified orders."""
    return (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), money(F.sum("total_amount")).alias("revenue"),
                 F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"),
                 F.count_distinct(F.to_date("order_ts")).alias("active_days")))


def merge_metrics(state: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merge metrics of new, not yet counted days into the running state by customer."""
    if state is None:
        return new.select(*METRIC_COLUMNS)
    both = state.select(*METRIC_COLUMNS).unionByName(new.select(*METRIC_COLUMNS))
    return both.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"), money(F.sum("revenue")).alias("revenue"),
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.sum("active_days").alias("active_days"))


def _snapshots(spark: SparkSession, root: str) -> list[str]:
    """Committed snapshot names (``upto=YYYY-MM-DD``), oldest first."""
    names = [n for n in fs.list_names(spark, f"{root}/snapshots") if n.startswith("upto=")]
    return [n for n in names if fs.exists(spark, f"{root}/snapshots/{n}/_SUCCESS")]


def run_customer_metrics(spark: SparkSession, data_dir: str, root: str, last_day: dt.date,
                         batch_days: int = 31) -> str:
    """Merge each day's orders into per-customer metrics, in date order, resumable.

    The state after each batch is written as a snapshot named by the last day
    it contains; only committed snapshots (``_SUCCESS`` present) count. A
    restart resumes after the last finished day, and days already merged are
    never merged again, so reruns change nothing. Returns the final snapshot path.
    """
    orders = Store(spark, data_dir).orders.where(F.col("customer_id").isNotNull())
    snaps = _snapshots(spark, root)
    state_path = f"{root}/snapshots/{snaps[-1]}" if snaps else None
    finished = dt.date.fromisoformat(snaps[-1][len("upto="):]) if snaps else None
    if finished is None:
        first = orders.agg(F.min(F.to_date("order_ts")).alias("d")).first()["d"]
        if first is None:
            raise ValueError("no identified orders to merge")
        start = first
    else:
        start = finished + dt.timedelta(days=1)
    while start <= last_day:
        end = min(start + dt.timedelta(days=batch_days - 1), last_day)
        batch = orders.where((F.col("order_ts") >= ts_lit(start))
                             & (F.col("order_ts") < ts_lit(end + dt.timedelta(days=1))))
        state = spark.read.parquet(state_path) if state_path else None
        merged = merge_metrics(state, day_metrics(batch))
        state_path = f"{root}/snapshots/upto={end.isoformat()}"
        merged.write.mode("overwrite").parquet(state_path)
        start = end + dt.timedelta(days=1)
    if state_path is None:
        raise ValueError("nothing merged")
    return state_path


# Exports and snapshots ---------------------------------------------------------

def export_winback(spark: SparkSession, data_dir: str, out: str, as_of=dt.date(2025, 1, 1)) -> None:
    """Write the contactable win-back list as CSV with a header, one folder per loyalty tier.

    The export becomes the new current version of ``out``.
    """
    from shoplens.plans.jobs import winback_export_rows
    rows = winback_export_rows(Store(spark, data_dir), as_of)
    replace_table(rows, out, fmt="csv", partition_by=["loyalty_tier"])


def read_winback_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported win-back list back with its declared types."""
    schema = ("customer_id bigint, email_key string, recency_days int, median_gap_days double, "
              "revenue decimal(38,2), loyalty_tier string")
    df = (spark.read.format("csv").option("header", "true").option("mode", "FAILFAST")
          .schema(schema).load(current_version(spark, path)))
    return df.select("customer_id", "email_key", "loyalty_tier", "recency_days",
                     "median_gap_days", "revenue")


def export_mailing(plan: DataFrame, out: str) -> None:
    """Write a mailing plan below ``out``, each part replacing the one before.

    ``plan`` has every planned person, ``mails`` what to send, without the control group,
    and ``held_back`` the control group's addresses.
    """
    spark = plan.sparkSession
    replace_table(plan, f"{out}/plan")
    written = read_current(spark, f"{out}/plan", plan.schema)
    replace_table(written.where(~F.col("held_back")).drop("held_back"), f"{out}/mails")
    replace_table(written.where("held_back").select("email_key"), f"{out}/held_back")


def append_audit(spark: SparkSession, data_dir: str, audit_table: str,
                 run_at: dt.datetime | None = None) -> None:
    """Append this load's data-quality counts with the run time to an audit table."""
    store = Store(spark, data_dir)
    run_at = run_at or dt.datetime.now().replace(microsecond=0)
    counts = audit.data_quality_audit(
        store.raw("web_events"), store.orders, store.raw("order_lines"),
        store.raw("order_updates"), store.raw("return_requests"), store.raw("shoppers"),
        store.raw("products"))
    counts.withColumn("run_at", ts_lit(run_at)).write.mode("append").parquet(audit_table)


def write_order_status(spark: SparkSession, data_dir: str, table: str, quarantine: str) -> None:
    """Write the status of every order, and the status updates of unknown orders.

    The result depends on the feed's rows alone, so running again with the same feed
    gives the same table. ``streaming.orders`` applies only rows that are new.
    """
    store = Store(spark, data_dir)
    status, unknown = order_ops.merge_order_updates(store.orders, store.raw("order_updates"))
    replace_table(status, table)
    replace_table(unknown, quarantine)


def write_shoppers(spark: SparkSession, data_dir: str, history: str, current: str, quarantine: str) -> None:
    """Write profile versions, current profiles, and the updates of unknown customers."""
    store = Store(spark, data_dir)
    shoppers = store.raw("shoppers")
    known, unknown = customers.split_profile_updates(shoppers, store.raw("shopper_updates"))
    replace_table(customers.shopper_history(shoppers, known).select(*customers.HISTORY_COLUMNS), history)
    replace_table(customers.shopper_current(shoppers, known), current)
    replace_table(unknown, quarantine)


def write_customer_profiles(spark: SparkSession, data_dir: str, table: str) -> None:
    """Replace the customer profile table."""
    store = Store(spark, data_dir)
    prof = customers.customer_profiles(store.raw("shoppers"), store.orders, store.valid_lines(),
                                       store.raw("return_requests"), store.valid_events())
    replace_table(prof, table)


__all__ = [
    "append_audit", "build_daily_sales", "daily_sales", "export_winback", "load_order_lines",
    "load_orders", "load_web_events", "merge_metrics", "read_daily_sales",
    "read_winback_export", "run_customer_metrics", "write_customer_profiles", "write_order_status", "write_shoppers",
]
