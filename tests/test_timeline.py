"""The visitor timeline, split into slices, equals a single ordered pass per visitor."""

import datetime as dt
import random

import pandas as pd

from shoplens.operators.attribution import attribute_conversions
from shoplens.operators.timeline import sessionize, time_slice
from tests.fixtures import EVENT_SCHEMA


def brute_force(rows, gap=dt.timedelta(minutes=30)):
    df = pd.DataFrame(rows, columns=["event_id", "visitor_id", "event_time", "event_type"])
    out = {}
    for _, g in df.sort_values(["visitor_id", "event_time", "event_id"]).groupby("visitor_id"):
        recs = list(g.itertuples(index=False))
        session, seq, prev = 0, 0, None
        for i, r in enumerate(recs):
            if prev is None or r.event_time - prev > gap:
                session, seq = session + 1, 0
            seq += 1
            nxt = recs[i + 1] if i + 1 < len(recs) else None
            same = nxt is not None and nxt.event_time - r.event_time <= gap
            out[r.event_id] = (session, seq, nxt.event_type if same else None)
            prev = r.event_time
    return out


def make_rows(seed=3):
    rnd = random.Random(seed)
    rows, eid = [], 0
    start = dt.datetime(2024, 3, 1, 22, 0)
    # A hot visitor with many events over several days, including exact 30-minute gaps,
    # tied times and gaps that cross midnight.
    t = start
    for _ in range(600):
        eid += 1
        rows.append((eid, 1, t, rnd.choice(["page_view", "product_view", "search"])))
        step = rnd.choice([0, 5, 60, 1800, 1801, 3600 * 5])
        t = t + dt.timedelta(seconds=step)
    for v in range(2, 40):
        t = start + dt.timedelta(minutes=rnd.randint(0, 3000))
        for _ in range(rnd.randint(1, 12)):
            eid += 1
            rows.append((eid, v, t, rnd.choice(["page_view", "add_to_cart", "purchase"])))
            t = t + dt.timedelta(seconds=rnd.choice([0, 30, 1800, 1799, 1801, 7200]))
    rnd.shuffle(rows)
    return rows


def test_sessionize_matches_single_pass(spark):
    rows = make_rows()
    data = [(i, v, None, t, e, None, None, None, None, None, t) for i, v, t, e in rows]
    df = spark.createDataFrame(data, EVENT_SCHEMA).repartition(7)
    for seconds in (600, 3600, 86400):
        got = {r["event_id"]: (r["session_no"], r["seq"], r["next_type"])
               for r in sessionize(df, slice_seconds=seconds).collect()}
        assert got == brute_force(rows)


def test_a_busy_visitor_fills_many_slices(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [(i, 1, start + dt.timedelta(seconds=8 * i), "page_view") for i in range(10_000)]
    df = spark.createDataFrame([(i, v, None, t, e, None, None, None, None, None, t) for i, v, t, e in rows], EVENT_SCHEMA)
    largest = df.groupBy(time_slice("event_time", 3600)).count().agg({"count": "max"}).first()[0]
    assert largest == 450
    last = sessionize(df).orderBy("event_id").tail(1)[0]
    assert (last.session_no, last.seq, last.next_type) == (1, 10_000, None)


def test_a_purchase_takes_the_latest_touch_before_it(spark):
    rnd = random.Random(11)
    start = dt.datetime(2024, 3, 1, 20)
    events = [(i, rnd.choice([1, 1, 1, 2, 3]), start + dt.timedelta(minutes=rnd.randint(0, 6000)),
               rnd.choice(["purchase", "page_view"]), rnd.choice([None, None, "mail", "ads"])) for i in range(400)]
    df = spark.createDataFrame(events, "event_id long, visitor_id long, event_time timestamp_ntz, event_type string, "
                                       "utm_source string").selectExpr("*", "event_id AS order_id")
    expected = {}
    for i, v, t, kind, _ in events:
        if kind == "purchase":
            earlier = [(u, j, s) for j, w, u, _, s in events
                       if w == v and s and (u, j) < (t, i) and u >= t - dt.timedelta(days=1)]
            u, j, s = max(earlier, default=(None, None, None))
            expected[i] = (j, s, u and (t - u).total_seconds())
    found = {r.event_id: (r.touch_event_id, r.utm_source, r.seconds_since_touch) for r in attribute_conversions(df).collect()}
    assert found == expected


def test_sessionize_ignores_input_partitioning(spark):
    rows = make_rows(5)
    data = [(i, v, None, t, e, None, None, None, None, None, t) for i, v, t, e in rows]
    df = spark.createDataFrame(data, EVENT_SCHEMA)
    a = sorted(tuple(r) for r in sessionize(df.repartition(1)).select(
        "event_id", "session_no", "seq", "next_type").collect())
    b = sorted(tuple(r) for r in sessionize(df.repartition(13, "event_type")).select(
        "event_id", "session_no", "seq", "next_type").collect())
    assert a == b
