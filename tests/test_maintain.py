"""Maintained tables: partial runs, restarts and reruns give the full-run result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplens.plans import maintain
from shoplens.plans.reference_sql import reference_sql
from shoplens.sources.tables import current_version, read_current, replace_table
from tests.compare import assert_same, normalise


def test_daily_sales_resumes_and_reruns(spark, sf_small, tmp_path):
    table = str(tmp_path / "daily")
    first, last = dt.date(2022, 1, 1), dt.date(2024, 12, 31)
    maintain.build_daily_sales(spark, sf_small, table, first, dt.date(2022, 6, 30), batch_days=90)
    maintain.build_daily_sales(spark, sf_small, table, first, last, batch_days=400)
    assert_same(maintain.read_daily_sales(spark, table), sf_small, reference_sql("daily_sales_table"))
    before = normalise([tuple(r) for r in maintain.read_daily_sales(spark, table).collect()])
    maintain.build_daily_sales(spark, sf_small, table, dt.date(2023, 3, 1), dt.date(2023, 3, 31),
                               rebuild=True)
    after = normalise([tuple(r) for r in maintain.read_daily_sales(spark, table).collect()])
    assert before == after


def test_customer_metrics_restart_equals_full_recompute(spark, sf_small, tmp_path):
    root = str(tmp_path / "metrics")
    maintain.run_customer_metrics(spark, sf_small, root, dt.date(2023, 5, 17), batch_days=45)
    last = maintain.run_customer_metrics(spark, sf_small, root, dt.date(2025, 12, 31),
                                         batch_days=200)
    again = maintain.run_customer_metrics(spark, sf_small, root, dt.date(2025, 12, 31))
    assert again == last
    got = spark.read.parquet(last).select(*maintain.METRIC_COLUMNS)
    assert_same(got, sf_small, reference_sql("customer_metrics_incremental"))


def test_winback_export_round_trip(spark, sf_small, tmp_path):
    out = str(tmp_path / "winback")
    maintain.export_winback(spark, sf_small, out)
    maintain.export_winback(spark, sf_small, out)
    tiers = [n for n in os.listdir(current_version(spark, out)) if n.startswith("loyalty_tier=")]
    assert tiers
    assert_same(maintain.read_winback_export(spark, out), sf_small,
                reference_sql("export_winback_list"))


def test_audit_appends_one_run_per_call(spark, sf_small, tmp_path):
    table = str(tmp_path / "audit")
    maintain.append_audit(spark, sf_small, table, dt.datetime(2025, 1, 2, 3, 0))
    maintain.append_audit(spark, sf_small, table, dt.datetime(2025, 1, 3, 3, 0))
    runs = spark.read.parquet(table).groupBy("run_at").count().collect()
    assert sorted(r["count"] for r in runs) == [17, 17]


def test_loads_write_partitioned_tables_and_quarantine(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    ev, q = str(tmp_path / "events"), str(tmp_path / "events_q")
    maintain.load_web_events(spark, odd, ev, q)
    maintain.load_web_events(spark, odd, ev, q)
    assert any(n.startswith("event_date=") for n in os.listdir(current_version(spark, ev)))
    assert_same(read_current(spark, ev).select(
        "event_id", "visitor_id", "customer_id", "event_time", "event_type", "product_id",
        "order_id", "page_url", "utm_source", "device", "search_query", "attrs", "received_at",
        "event_date"), odd, reference_sql("ingest_web_events"))
    reasons = {r["reject_reason"] for r in read_current(spark, q).select("reject_reason").collect()}
    assert reasons <= {"null_time", "out_of_span", "bad_type"} and reasons
    lines, lq = str(tmp_path / "lines"), str(tmp_path / "lines_q")
    maintain.load_order_lines(spark, odd, lines, lq)
    assert_same(read_current(spark, lines).drop("order_month"), odd, reference_sql("ingest_order_lines"))
    assert read_current(spark, lq).where(F.col("reject_reason").isNull()).isEmpty()


def test_a_new_version_hides_groups_that_are_gone(spark, tmp_path):
    path = str(tmp_path / "list")
    replace_table(spark.createDataFrame([(1, "gold"), (2, "basic")], "id int, tier string"), path, partition_by=["tier"])
    replace_table(spark.createDataFrame([(2, "basic")], "id int, tier string"), path, partition_by=["tier"])
    assert [tuple(r) for r in read_current(spark, path).collect()] == [(2, "basic")]


def test_rebuilt_day_without_orders_disappears(spark, sf_small, tmp_path):
    day, table = dt.date(2023, 3, 5), str(tmp_path / "daily")
    maintain.build_daily_sales(spark, sf_small, table, day, day + dt.timedelta(days=1))
    fewer = tmp_path / "fewer"
    fewer.mkdir()
    for name in ("order_lines", "products"):
        (fewer / f"{name}.parquet").symlink_to(f"{sf_small}/{name}.parquet")
    (spark.read.parquet(f"{sf_small}/shop_orders.parquet").where(F.to_date("order_ts") != day)
     .write.parquet(str(fewer / "shop_orders.parquet")))
    days = maintain.read_daily_sales(spark, table).select("order_date").distinct()
    assert days.count() == 2
    maintain.build_daily_sales(spark, str(fewer), table, day, day, rebuild=True)
    spark.catalog.refreshByPath(table)
    assert [r.order_date for r in maintain.read_daily_sales(spark, table).select("order_date").distinct().collect()] == [
        day + dt.timedelta(days=1)]
