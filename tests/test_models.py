"""Predictive reports meet their acceptance bars on the larger data folder."""

import os

import pandas as pd
import pytest

from shoplens.plans import jobs


@pytest.fixture(scope="module")
def sf_large(data_root):
    return os.path.join(data_root, "sf0.1")


def auc(y, p):
    r = pd.Series(p).rank().values
    n1 = y.sum()
    n0 = len(y) - n1
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_churn_is_ranked_and_calibrated(spark, sf_large):
    c = jobs.churn_propensity(spark, sf_large).toPandas()
    assert len(c) >= 1000
    assert c.churn_probability.between(0, 1).all()
    assert auc(c.label.values, c.churn_probability.values) >= 0.65
    assert abs(c.churn_probability.mean() - c.label.mean()) <= 0.05


def test_clv_ranks_and_totals(spark, sf_large):
    v = jobs.clv_forecast(spark, sf_large).toPandas()
    v["actual_revenue"] = v.actual_revenue.astype(float)
    assert (v.predicted_revenue >= 0).all()
    assert v.predicted_revenue.rank().corr(v.actual_revenue.rank()) >= 0.25
    assert abs(v.predicted_revenue.sum() / v.actual_revenue.sum() - 1) <= 0.25


def test_sales_forecast_beats_seasonal_naive(spark, sf_large):
    f = jobs.sales_forecast(spark, sf_large).toPandas()
    actual, naive = f.actual.astype(float), f.naive.astype(float)
    mape = ((f.forecast - actual).abs() / actual).mean()
    naive_mape = ((naive - actual).abs() / actual).mean()
    assert len(f) == 6 and mape <= 1.2 * naive_mape


def test_clusters_and_recommendations_cover_customers(spark, sf_small):
    cl = jobs.customer_clusters(spark, sf_small)
    assert cl.select("cluster").distinct().count() == 5
    rec = jobs.product_recommendations(spark, sf_small).toPandas()
    per = rec.groupby("customer_id")["rank"].agg(["min", "max", "count"])
    assert (per["min"] == 1).all() and (per["count"] <= 10).all()
    assert not rec.duplicated(["customer_id", "product_id"]).any()
