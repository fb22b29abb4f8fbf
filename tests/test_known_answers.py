"""Analyses on small hand-built tables whose answers are worked out by hand."""

import datetime as dt

import pytest

from shoplens.operators import attribution, behavior, retention, sales
from tests import fixtures

D = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_sessionize_splits_only_on_gaps_longer_than_30_minutes(spark):
    s = behavior.sessionize(fixtures.events(spark))
    got = sorted(rows(s, "event_id", "session_no", "seq"))
    assert got == [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 1, 1), (5, 1, 2), (6, 1, 3),
                   (7, 1, 1), (8, 1, 2), (9, 2, 1), (10, 1, 1)]


def test_funnel_respects_order_ties_and_horizon(spark):
    f = behavior.funnel(fixtures.events(spark), ("product_view", "add_to_cart", "purchase"), 86400)
    assert sorted(rows(f, "step", "visitors")) == [(1, 3), (2, 2), (3, 1)]


def test_cart_abandonment_counts_purchases_after_first_cart_in_session(spark):
    c = behavior.cart_abandonment(behavior.sessionize(fixtures.events(spark)))
    assert rows(c, "device", "cart_sessions", "abandoned") == [("mobile", 3, 2)]


def test_attribution_takes_latest_touch_inside_24_hours(spark):
    a = attribution.attribute_conversions(fixtures.events(spark), 86400)
    assert sorted(rows(a, "event_id", "touch_event_id")) == [(3, 2), (6, 4), (9, None), (10, None)]


def test_transitions_sum_to_one_per_type(spark):
    t = behavior.transitions(behavior.sessionize(fixtures.events(spark))).toPandas()
    assert (t.groupby("from_type").probability.sum() - 1).abs().max() < 1e-12


AS_OF = D(2024, 5, 1)


def test_cohort_retention(spark):
    r = retention.cohort_retention(fixtures.orders(spark), AS_OF)
    got = sorted(rows(r, "cohort_month", "age", "active"))
    assert got == [(D(2024, 1, 1), 0, 3), (D(2024, 1, 1), 1, 2), (D(2024, 1, 1), 2, 0),
                   (D(2024, 1, 1), 3, 1), (D(2024, 2, 1), 0, 1), (D(2024, 2, 1), 1, 0),
                   (D(2024, 2, 1), 2, 0)]


def test_repeat_rate_needs_a_full_observation_window(spark):
    r = retention.repeat_rate(fixtures.orders(spark), AS_OF, 90).first()
    assert (r["eligible"], r["repeaters"]) == (3, 2)


def test_purchase_intervals_count_days_not_orders(spark):
    r = retention.purchase_intervals(fixtures.orders(spark), AS_OF).first()
    assert r["gaps"] == 3 and r["median_days"] == 36.0


def test_lifecycle(spark):
    r = retention.customer_lifecycle(fixtures.orders(spark), AS_OF, D(2024, 1, 1), D(2024, 4, 1))
    got = sorted(rows(r, "month", "new_customers", "retained", "resurrected", "churned"))
    assert got == [(D(2024, 1, 1), 3, 0, 0, 0), (D(2024, 2, 1), 1, 2, 0, 1),
                   (D(2024, 3, 1), 0, 0, 0, 3), (D(2024, 4, 1), 0, 0, 1, 0)]


def test_kaplan_meier_keeps_censored_at_risk(spark):
    r = retention.repurchase_curve(fixtures.orders(spark), AS_OF)
    got = sorted(rows(r, "t_days", "at_risk", "repurchased", "censored", "survival"))
    assert got == [(1, 4, 1, 0, 0.75), (36, 3, 1, 0, 0.5), (76, 2, 0, 1, 0.5),
                   (102, 1, 0, 1, 0.5)]


def test_kpis_and_growth_with_an_empty_month(spark):
    k = sales.sales_kpis(fixtures.orders(spark), D(2024, 1, 1), D(2024, 4, 1))
    g = sorted(rows(sales.sales_growth(k), "month", "revenue", "mom_growth"))
    assert [float(x[1]) for x in g] == [360.0, 190.0, 0.0, 70.0]
    assert g[0][2] is None and g[1][2] == pytest.approx(-0.472222, abs=1e-6)
    assert g[2][2] == -1.0 and g[3][2] is None


def test_revenue_drivers_february(spark):
    r = sales.revenue_drivers(fixtures.orders(spark), D(2024, 1, 1), D(2024, 4, 1))
    feb = [x for x in r.collect() if x["month"] == D(2024, 2, 1)][0]
    assert feb["buyer_effect"] == pytest.approx(0.0)
    assert feb["frequency_effect"] == pytest.approx(120.0)
    assert feb["aov_effect"] == pytest.approx(-290.0)
    assert feb["revenue_change"] == pytest.approx(-170.0)


def test_revenue_bridge_february(spark):
    r = sales.revenue_bridge(fixtures.orders(spark), AS_OF, D(2024, 2, 1), D(2024, 4, 1))
    feb = [x for x in r.collect() if x["month"] == D(2024, 2, 1)][0]
    assert (float(feb["new_revenue"]), float(feb["contraction"]), float(feb["churned"]),
            float(feb["total_change"])) == (120.0, -230.0, -60.0, -170.0)
    parts = ("new_revenue", "resurrected", "expansion", "contraction", "churned", "guest_change")
    for x in r.collect():
        assert sum(x[p] for p in parts) == x["total_change"]


def test_price_volume_mix_by_brand(spark):
    r = sales.price_volume_mix(fixtures.lines(spark), (D(2024, 1, 1), D(2024, 1, 8)),
                               (D(2024, 1, 8), D(2024, 1, 15)), "brand").first()
    assert (r["volume"], r["mix"], r["price"], r["total_change"]) == pytest.approx(
        (110.0, 0.0, -40.0, 70.0))
