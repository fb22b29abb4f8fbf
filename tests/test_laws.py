"""Laws each report promises, checked on the odd folder (nulls, repeats, repeated keys)."""

import os

import pytest

from shoplens.plans import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def pdf(df):
    return df.toPandas()


def test_funnel_never_rises(spark, odd):
    f = pdf(jobs.funnel(spark, odd)).sort_values("step")
    assert (f.visitors.diff().dropna() <= 0).all()


def test_age_zero_retention_is_one(spark, odd):
    r = pdf(jobs.cohort_retention(spark, odd))
    assert (r[r.age == 0].retention == 1.0).all()


def test_lifecycle_adds_up_to_active_customers(spark, odd):
    from pyspark.sql import functions as F
    from shoplens.plans.store import Store
    life = pdf(jobs.customer_lifecycle(spark, odd)).set_index("month")
    active = (Store(spark, odd).orders.where(F.col("customer_id").isNotNull())
              .groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month"))
              .agg(F.count_distinct("customer_id").alias("n")).toPandas().set_index("month"))
    for m, row in life.iterrows():
        n = active.n.get(m, 0)
        assert row.new_customers + row.retained + row.resurrected == n


def test_bridge_parts_sum_exactly(spark, odd):
    b = jobs.revenue_bridge(spark, odd).collect()
    parts = ("new_revenue", "resurrected", "expansion", "contraction", "churned", "guest_change")
    for r in b:
        assert sum(r[p] for p in parts) == r["total_change"]


def test_driver_effects_sum_to_change(spark, odd):
    for r in jobs.revenue_drivers(spark, odd).collect():
        if r["buyer_effect"] is not None:
            total = r["buyer_effect"] + r["frequency_effect"] + r["aov_effect"]
            assert total == pytest.approx(r["revenue_change"], rel=1e-9, abs=1e-6)


def test_price_volume_mix_sums_to_change(spark, odd):
    r = jobs.price_volume_mix(spark, odd).first()
    total = r["volume"] + r["mix"] + r["price"] + r["new_items"] + r["lost_items"]
    assert total == pytest.approx(r["total_change"], rel=1e-9, abs=1e-6)


def test_survival_never_rises(spark, odd):
    s = pdf(jobs.repurchase_curve(spark, odd)).sort_values("t_days")
    assert (s.survival.diff().dropna() <= 1e-15).all()


def test_shares_sum_to_one(spark, odd):
    t = pdf(jobs.transitions(spark, odd))
    assert (t.groupby("from_type").probability.sum() - 1).abs().max() < 1e-9
    b = pdf(jobs.basket_size_distribution(spark, odd))
    assert b.share.sum() == pytest.approx(1.0)


def test_dau_wau_mau_ordered(spark, odd):
    a = pdf(jobs.active_users(spark, odd))
    assert ((a.dau <= a.wau) & (a.wau <= a.mau)).all()


def test_breakdown_rows_sum_to_subtotals(spark, odd):
    b = pdf(jobs.sales_breakdown(spark, odd))
    total = b[b.level == "total"].revenue.iloc[0]
    assert b[b.level == "category"].revenue.sum() == total
    assert b[b.level == "brand"].revenue.sum() == total


def test_frequent_itemset_subsets_are_frequent(spark, odd):
    f = pdf(jobs.frequent_itemsets(spark, odd))
    seen = {tuple(i): o for i, o in zip(f["items"], f.orders)}
    for items, orders in seen.items():
        for drop in range(len(items)):
            sub = items[:drop] + items[drop + 1:]
            if sub:
                assert seen[sub] >= orders


@pytest.mark.parametrize("name", ["top_search_terms", "approx_daily_visitors",
                                  "approx_order_value_quantiles", "heavy_hitter_products",
                                  "sales_forecast", "customer_clusters",
                                  "product_recommendations"])
def test_reports_without_sql_run_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert df.count() >= 0
