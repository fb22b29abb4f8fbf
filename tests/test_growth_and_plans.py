"""Turning points, promotion plans, sequences and journeys on made-up tables with known answers."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from shoplens.operators import baskets, behavior, customers, sales
from shoplens.plans import jobs

D = dt.date
MONTHS = [D(2022 + k // 12, k % 12 + 1, 1) for k in range(36)]


def least_squares(y, margin=6):
    """Bend, slope before and slope after by numpy's solver."""
    t, fits = np.arange(len(y)), []
    for b in range(margin, len(y) - margin):
        x = np.stack([np.ones(len(y)), t, np.maximum(0, t - b)], axis=1)
        solved = np.linalg.lstsq(x, y, rcond=None)[0]
        fits.append((round(float(((y - x @ solved) ** 2).sum() / ((y - y.mean()) ** 2).sum()), 12), b, solved))
    _, b, (_, g, h) = min(fits, key=lambda f: f[:2])
    return b, 12 * g / y.mean(), 12 * (g + h) / y.mean()


def turning_points(spark, series, index):
    net = spark.createDataFrame([(c, m, Decimal(f"{v:.6f}")) for c, y in series.items() for m, v in zip(MONTHS, y, strict=True)],
                                "category string, month date, revenue decimal(38,6)")
    seasons = spark.createDataFrame([(k + 1, 2, v) for k, v in enumerate(index)], "month_of_year int, ratios bigint, seasonal_index double")
    return {(r.level, r.category): r[2:] for r in sales.growth_turning_point(net, seasons).collect()}


def test_turning_points(spark):
    draw, t = np.random.default_rng(5), np.arange(36.0)
    index = [1.0, 0.5, 1.5, 0.9, 1.1, 1.0, 1.0, 0.8, 1.2, 1.0, 0.7, 1.3]
    trend = {"bent": 100 + 10 * np.minimum(t, 15), None: 500 + 3 * t, "noisy": 900 + draw.normal(0, 80, 36), "none": 0 * t}
    found = turning_points(spark, {c: y * np.tile(index, 3) for c, y in trend.items()}, index)
    assert found["category", "bent"] == (MONTHS[15], pytest.approx(12 * 10 / trend["bent"].mean()), pytest.approx(0, abs=1e-6))
    assert found["category", None][0] == MONTHS[6]  # a straight line bends nowhere: the earliest month
    assert found["category", "none"] == (None, None, None)
    for key, y in ((("category", "noisy"), trend["noisy"]), (("total", None), sum(trend.values()))):
        b, before, after = least_squares(y)
        assert found[key] == (MONTHS[b], pytest.approx(before, rel=1e-4), pytest.approx(after, rel=1e-4, abs=1e-6))
    for bad in (None, 0.0):
        assert set(turning_points(spark, {"bent": trend["bent"]}, [bad, *index[1:]]).values()) == {(None, None, None)}


def test_turning_points_of_the_store(spark, data_root):
    """The monthly series and seasons of the job itself, solved again by numpy."""
    folder = f"{data_root}/sf0.001"
    net = sales.monthly_net_by(jobs.Store(spark, folder).valid_lines(), ["category"], MONTHS[0], MONTHS[-1]).collect()
    index = {r.month_of_year: r.seasonal_index for r in jobs.seasonality(spark, folder).collect()}
    found = {r.category: r for r in jobs.growth_turning_point(spark, folder).collect() if r.level == "category"}
    assert set(found) == {r.category for r in net}
    for category, r in found.items():
        y = np.array([float(n.revenue) / index[n.month.month] for n in sorted(net, key=lambda n: n.month) if n.category == category])
        b, before, after = least_squares(y)
        assert (r.turning_month, r.growth_before, r.growth_after) == (MONTHS[b], pytest.approx(before), pytest.approx(after))


def test_store_plan(spark, sf_small):
    plan = jobs.promotion_plan(spark, sf_small).toPandas()
    assert plan.promo_id.is_unique and plan.in_plan.any()
    assert plan.discount_cost[plan.in_plan].sum() * 3 <= plan.discount_cost.sum()


def test_sequences_need_later_days(spark):
    lines = spark.createDataFrame([(1, 1, D(2024, 1, 1)), (1, 2, D(2024, 1, 1)), (1, 1, D(2024, 1, 5)), (2, 2, D(2024, 1, 1)),
                                   (2, 2, D(2024, 1, 1)), (None, 1, D(2024, 1, 9)), (3, 9, D(2024, 1, 1))],
                                  "customer_id bigint, product_id bigint, order_date date")
    products = spark.createDataFrame([(1, "ring"), (2, "soap"), (9, None)], "product_id bigint, subcategory string")
    found = {tuple(r.sequence): r[1:] for r in baskets.purchase_sequences(lines, products).collect()}
    assert found == {("ring",): (1, 1, 0.5, None, None), ("soap",): (1, 2, 1.0, None, None),
                     ("ring", "ring"): (2, 1, 0.5, 1.0, 2.0), ("soap", "ring"): (2, 1, 0.5, 0.5, 1.0)}


def test_journeys_cross_devices(spark):
    """One person with a phone and a laptop, one guest without visits, one account that only ordered."""
    def at(day, hour=0):
        return dt.datetime(2024, 3, day, hour)

    kind = "event_id bigint, visitor_id bigint, customer_id bigint, event_time timestamp_ntz, event_type string, utm_source string, device string"
    events = spark.createDataFrame([(1, 10, None, at(1), "page_view", "vk", "phone"), (2, 11, 7, at(2), "login", None, "laptop"),
                                    (3, 10, 7, at(3), "login", None, "phone"), (4, 11, None, at(9), "page_view", None, "laptop"),
                                    (5, 12, None, at(1), "page_view", None, "phone")], kind)
    orders = spark.createDataFrame([(1, 11, 7, at(4, 12)), (2, 10, None, at(8)), (3, None, 8, at(1)), (4, None, None, at(1)), (5, 12, None, at(1))],
                                   "order_id bigint, visitor_id bigint, customer_id bigint, order_ts timestamp_ntz")
    visits = behavior.session_summary(behavior.sessionize(events))
    found = {r.source: r[1:] for r in customers.first_purchase_journey(events, orders, visits).collect()}
    assert found == {"vk": (1, 3.0, 3.5, 0.0), "(direct)": (1, 1.0, 0.0, 1.0), "(no visit)": (1, None, None, None)}


def test_a_giant_visit_is_paired_in_blocks(spark):
    views = [(1, 1, p) for p in range(300)] + [(2, s, p) for s in range(3) for p in (5, 7, 299)]
    sessions = spark.createDataFrame([(*v, "product_view") for v in views], "visitor_id bigint, session_no int, product_id bigint, event_type string")
    found = {block: sorted(map(tuple, baskets.co_viewed_products(sessions, 1, block).collect())) for block in (20, 1000)}
    assert len(found[20]) == 300 * 299 // 2
    assert found[20] == found[1000]
    assert (5, 299, 4) in found[20]
