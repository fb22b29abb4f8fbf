"""Streams stopped and restarted part-way give the same final tables as batch."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shoplens.operators import orders as order_ops
from shoplens.plans import jobs
from shoplens.plans.reference_sql import reference_sql
from shoplens.session import shared_root
from shoplens.sources.tables import read_store_table
from shoplens.streaming import events as stream_events
from shoplens.streaming import orders as stream_orders
from shoplens.streaming import sessions as stream_sessions
from tests.compare import assert_same


def split_files(src_dir, table, out_dir, parts, sort_by=None):
    """Write a table as ``parts`` files in arrival order (by ``sort_by`` or file order)."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if sort_by:
        t = t.take(pc.sort_indices(t, sort_keys=[(sort_by, "ascending")]))
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def feed(paths, source):
    """Deliver files in order; the file source takes files by modification time."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        target = shutil.copy(p, source)
        stamp = 1_700_000_000 + int(os.path.basename(p)[5:8])
        os.utime(target, (stamp, stamp))


@pytest.fixture()
def staged(tmp_path):
    return tmp_path


def test_event_stream_restart_matches_batch_rule(spark, sf_small, staged):
    files = split_files(sf_small, "web_events", str(staged), 6, "received_at")
    source, root = str(staged / "src"), str(staged / "run")
    feed(files[:3], source)
    stream_events.stream_web_events(spark, source, f"{root}/table", f"{root}/q", root)
    feed(files[3:], source)
    stream_events.stream_web_events(spark, source, f"{root}/table", f"{root}/q", root)
    got = stream_events.read_stream_events(spark, f"{root}/table")
    assert_same(got, sf_small, reference_sql("stream_web_events"))


def test_status_stream_restart_matches_merge(spark, sf_small, staged):
    files = split_files(sf_small, "order_updates", str(staged), 5)
    source, root = str(staged / "src"), str(staged / "run")
    orders = read_store_table(spark, sf_small, "shop_orders")
    feed(files[:2], source)
    stream_orders.stream_order_updates(spark, orders, source, root)
    feed(files[2:], source)
    stream_orders.stream_order_updates(spark, orders, source, root)
    got = stream_orders.order_status_from_stream(spark, orders, root)
    assert_same(got.select(*order_ops.STATUS_COLUMNS), sf_small,
                reference_sql("merge_order_updates"))


def test_kpi_stream_restart_matches_batch(spark, sf_small, staged):
    files = split_files(sf_small, "shop_orders", str(staged), 4)
    source, root = str(staged / "src"), str(staged / "run")
    feed(files[:1], source)
    stream_orders.stream_order_kpis(spark, source, root)
    feed(files[1:], source)
    stream_orders.stream_order_kpis(spark, source, root)
    assert_same(stream_orders.hourly_kpis_from_stream(spark, root), sf_small,
                reference_sql("stream_order_kpis"))


def test_session_stream_restart_matches_batch(spark, data_root, staged):
    small = os.path.join(data_root, "sf0.001")
    files = split_files(small, "web_events", str(staged), 4, "received_at")
    source, root = str(staged / "src"), str(staged / "run")
    feed(files[:2], source)
    stream_sessions.stream_sessions(spark, source, root)
    feed(files[2:], source)
    stream_sessions.stream_sessions(spark, source, root)
    got = stream_sessions.final_sessions(spark, root)
    assert_same(got, small, reference_sql("stream_sessions"))


@pytest.mark.parametrize("report, table, sort_by", [
    ("stream_sessions", "web_events", "received_at"), ("stream_web_events", "web_events", "received_at"),
    ("stream_order_updates", "order_updates", None), ("stream_order_kpis", "shop_orders", None)])
def test_backlog_in_many_files_takes_one_batch(spark, data_root, staged, report, table, sort_by):
    """Every micro-batch has its own price, so small files of an export are taken together."""
    small, data = os.path.join(data_root, "sf0.001"), str(staged / "data")
    feed(split_files(small, table, str(staged), 5, sort_by), f"{data}/{table}.parquet")
    if table != "shop_orders":
        shutil.copy(os.path.join(small, "shop_orders.parquet"), data)
    runs = f"{shared_root(spark)}/shoplens/{report}"
    before = set(os.listdir(runs)) if os.path.exists(runs) else set()
    query = "merge_order_updates" if table == "order_updates" else report
    assert_same(getattr(jobs, report)(spark, data), small, reference_sql(query))
    run, = set(os.listdir(runs)) - before
    assert [n for n in os.listdir(f"{runs}/{run}/checkpoint/commits") if n.isdigit()] == ["0"]
