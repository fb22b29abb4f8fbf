"""Feeds merged piece by piece give the full result and rewrite only what they touch."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import customers, orders
from shoplens.plans import feeds, refresh
from shoplens.plans.store import Store
from shoplens.sources.schemas import struct_type
from shoplens.sources.tables import read_current
from tests.compare import normalise

D = dt.datetime


def same(a, b):
    return normalise(map(tuple, a.collect())) == normalise(map(tuple, b.select(*a.columns).collect()))


def test_pieces_in_any_order_give_the_full_result(spark, data_root, tmp_path):
    store = Store(spark, f"{data_root}/sf0.001")
    shoppers, placed = store.raw("shoppers"), store.orders
    status, profiles = store.raw("order_updates"), store.raw("shopper_updates")
    for late in (True, False):
        for rows, parent, merge, root in ((status, placed, feeds.merge_status_feed, "status"), (profiles, shoppers, feeds.merge_profile_feed, "profiles")):
            piece = rows.where((rows.changed_at >= D(2024, 1, 1)) == late)
            assert merge(parent, piece, str(tmp_path / root))
            assert merge(parent, piece.union(piece), str(tmp_path / root)) == []
    assert same(orders.merge_order_updates(placed, status)[0], feeds.read_order_status(placed, status, str(tmp_path / "status")))
    known = customers.split_profile_updates(shoppers, profiles)[0]
    assert same(customers.shopper_history(shoppers, known), feeds.read_profile_versions(shoppers, profiles, str(tmp_path / "profiles")))


def test_only_touched_months_are_rewritten(spark, tmp_path):
    placed = spark.createDataFrame([(1, "placed", D(2024, 1, 5)), (2, "placed", D(2024, 2, 5))], "order_id bigint, status string, order_ts timestamp_ntz")
    kind, root = "order_id bigint, status string, changed_at timestamp_ntz, source string, tracking_no string", str(tmp_path)
    first = [(1, "Paid", D(2024, 1, 6), "shop", None), (2, "paid", D(2024, 2, 6), "shop", None), (9, "paid", D(2024, 2, 6), "shop", None)]
    assert feeds.merge_status_feed(placed, spark.createDataFrame(first, kind), root) == ["2024-01", "2024-02"]
    before = feeds._folders(spark, root)
    late = [*first, (2, "shipped", D(2024, 2, 5, 12), "shop", None)]
    updates = spark.createDataFrame(late, kind)
    assert feeds.merge_status_feed(placed, updates, root) == ["2024-02"]
    assert feeds._folders(spark, root)["2024-01"] == before["2024-01"]
    found = {r.order_id: (r.status, r.shipped_at) for r in feeds.read_order_status(placed, updates, root).collect()}
    assert found == {1: ("paid", None), 2: ("paid", D(2024, 2, 5, 12))}
    more = placed.union(spark.createDataFrame([(9, "placed", D(2024, 2, 1))], placed.schema))  # the unknown order arrives
    assert feeds.merge_status_feed(more, updates, root) == ["2024-02"]
    assert {r.status for r in feeds.read_order_status(more, updates, root).collect()} == {"paid"}


@pytest.fixture(scope="module")
def refreshed(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    return root, refresh.refresh_store(spark, f"{data_root}/odd", root)


def test_refresh_can_run_again(spark, data_root, refreshed):
    root, counts = refreshed
    before = read_current(spark, f"{root}/daily_sales")
    assert same(counts, refresh.refresh_store(spark, f"{data_root}/odd", root))
    assert same(before, read_current(spark, f"{root}/daily_sales"))


def test_erasure_reaches_cookies_and_keeps_sales(spark, tmp_path):
    """Account 1 is closed; cookies 10 and 30 are known to be its own. All rows are made up."""
    tables = {
        "shoppers": [{"customer_id": 1}, {"customer_id": 2}],
        "shopper_updates": [{"customer_id": 1, "is_deleted": True}, {"customer_id": 2, "is_deleted": False}, {"customer_id": 8, "is_deleted": True}],
        "web_events": [{"event_id": i, "visitor_id": v, "customer_id": c} for i, (v, c) in enumerate([(10, 1), (10, None), (10, 2), (20, None), (30, None)])],
        "shop_orders": [{"order_id": i, "visitor_id": v, "customer_id": c, "total_amount": Decimal(i)}
                        for i, (v, c) in enumerate([(30, 1), (10, None), (20, 2), (None, None), (20, None)], 1)],
        "order_lines": [{"order_id": i, "line_no": n, "gift_note": note} for i in range(1, 6) for n, note in ((1, "for Anna"), (2, None))]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, struct_type(name)).write.parquet(f"{tmp_path}/raw/{name}.parquet")
    found = {r.table_name: r[1:] for r in refresh.erase_closed_accounts(spark, f"{tmp_path}/raw", f"{tmp_path}/new").collect()}
    assert found == {"shoppers": (2, 1, 0, 1), "shopper_updates": (3, 2, 0, 1), "web_events": (5, 3, 0, 2), "shop_orders": (5, 0, 2, 5), "order_lines": (10, 0, 2, 10)}
    kept = {r.order_id: (r.visitor_id, r.customer_id) for r in read_current(spark, f"{tmp_path}/new/shop_orders").collect()}
    assert kept == {1: (None, None), 2: (None, None), 3: (20, 2), 4: (None, None), 5: (20, None)}
    assert sorted(r.event_id for r in read_current(spark, f"{tmp_path}/new/web_events").collect()) == [2, 3]
