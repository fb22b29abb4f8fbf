"""Physical plans stay JVM-side, avoid cartesian products and push work into the scan."""

import pytest

from shoplens.plans import jobs

LAZY_REPORTS = [
    "ingest_web_events", "ingest_orders", "ingest_order_lines", "cohort_retention",
    "acquisition_channel_retention", "cohort_value", "repeat_rate", "purchase_intervals",
    "rfm_segments", "customer_lifecycle", "repurchase_curve", "winback_candidates",
    "new_vs_returning_revenue", "sales_kpis", "sales_growth", "stagnation_periods",
    "revenue_drivers", "revenue_bridge", "sales_breakdown", "price_volume_mix", "seasonality",
    "stagnation_diagnosis", "revenue_anomalies", "brand_growth_ranking",
    "basket_size_distribution", "net_sales_after_returns", "sessionize", "session_summary",
    "active_users", "activity_heatmap", "funnel", "transitions", "top_paths",
    "cart_abandonment", "bot_visitors", "product_conversion", "device_conversion",
    "source_conversion", "attribute_conversions", "last_touch_channel_revenue",
    "linear_touch_attribution", "discount_bands", "detect_promotions", "promotion_lift",
    "promo_halo", "price_elasticity", "discount_dependence", "best_discount",
    "coupon_performance", "campaign_results", "merge_order_updates", "order_status_as_of",
    "fulfillment_times", "cancellation_rates", "return_rates", "purchase_reconciliation",
    "shopper_history", "shopper_current", "shopper_dedup", "customer_profile_table",
    "sales_by_loyalty_tier", "basket_affinity", "frequent_itemsets", "co_viewed_products",
    "approx_daily_visitors", "approx_order_value_quantiles", "heavy_hitter_products",
    "data_quality_audit", "sales_forecast",
]


def physical(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_no_cartesian_or_python_rows(spark, sf_small, name):
    plan = physical(getattr(jobs, name)(spark, sf_small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython"):
        assert node not in plan, f"{name} plans {node}"


def test_only_search_terms_use_the_vectorised_udf(spark, sf_small):
    plan = physical(jobs.top_search_terms(spark, sf_small))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_cutoff_and_columns_reach_the_orders_scan(spark, sf_small):
    plan = physical(jobs.cohort_retention(spark, sf_small))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "shop_orders" in ln]
    assert scan
    assert "IsNotNull(customer_id)" in scan[0] and "LessThan(order_ts" in scan[0]
    read = scan[0].split("ReadSchema: ")[1]
    assert "total_amount" not in read and "ship_city" not in read


def test_event_validity_is_pushed_to_the_scan(spark, sf_small):
    plan = physical(jobs.activity_heatmap(spark, sf_small))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    pushed = scan.split("PushedFilters: ")[1]
    assert "IsNotNull(event_time)" in pushed and "GreaterThanOrEqual(event_time" in pushed
    assert "referrer" not in scan.split("ReadSchema: ")[1]


def test_reports_read_a_materialised_clean_table_pruned(spark, data_root, tmp_path):
    from shoplens.operators import behavior
    from shoplens.plans import maintain
    from shoplens.plans.store import Store
    odd = f"{data_root}/odd"
    table = str(tmp_path / "events")
    maintain.load_web_events(spark, odd, table, str(tmp_path / "q"))
    store = Store(spark, odd, clean_events_table=table)
    heat = behavior.activity_heatmap(store.valid_events())
    read = [ln for ln in physical(heat).splitlines() if "FileScan parquet" in ln][0]
    schema = read.split("ReadSchema: ")[1]
    assert "payload" not in schema and "attrs" not in schema and "page_url" not in schema
    fresh = behavior.activity_heatmap(Store(spark, odd).valid_events())
    assert sorted(map(tuple, heat.collect())) == sorted(map(tuple, fresh.collect()))
