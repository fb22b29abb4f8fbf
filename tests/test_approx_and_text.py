"""Approximate metrics stay inside their stated error; search terms normalise like Python."""

import unicodedata

from pyspark.sql import functions as F

from shoplens.operators import approx, behavior
from shoplens.plans import jobs
from shoplens.plans.store import Store


def test_daily_visitor_estimates_within_five_percent(spark, sf_small):
    ev = Store(spark, sf_small).valid_events()
    exact = ev.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_distinct("visitor_id").alias("exact"))
    est = approx.approx_daily_visitors(ev).join(exact, "event_date")
    worst = est.select(F.max(F.abs(F.col("visitors_estimate") / F.col("exact") - 1))).first()[0]
    assert worst <= 0.05


def test_order_value_quantiles_within_rank_error(spark, sf_small):
    q = jobs.approx_order_value_quantiles(spark, sf_small).toPandas()
    o = Store(spark, sf_small).orders.select(
        F.trunc(F.to_date("order_ts"), "month").alias("month"),
        F.col("total_amount").cast("double").alias("v")).toPandas()
    for _, r in q.iterrows():
        vals = o[o.month == r["month"]].v
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert (vals < r[col]).mean() <= p + 0.01
            assert (vals <= r[col]).mean() >= p - 0.01


def test_heavy_hitters_exact_threshold(spark, sf_small):
    ev = Store(spark, sf_small).valid_events()
    hh = {r["product_id"]: r["views_estimate"] for r in approx.heavy_hitter_products(ev).collect()}
    views = (ev.where((F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
             .groupBy("product_id").count().toPandas())
    n = views["count"].sum()
    for _, r in views.iterrows():
        if r["count"] > 0.01 * n:
            assert abs(hh[r["product_id"]] - r["count"]) <= 0.001 * n
        if r["count"] < 0.009 * n:
            assert r["product_id"] not in hh


def reference_term(text):
    if text is None:
        return None
    t = " ".join(unicodedata.normalize("NFKC", text).casefold().split())
    return t or None


def test_search_terms_normalise_case_width_and_spaces(spark):
    # Made-up queries: full-width letters, odd case, tabs and empty input.
    samples = ["  Ｌｉｐｓｔｉｃｋ ", "LIPSTICK", "lip\tstick", "  ", None, "ПОМАДА  красная",
               "립스틱", "Straße"]
    df = spark.createDataFrame([(s,) for s in samples], "q string")
    got = [r[0] for r in df.select(behavior.normalize_search_term("q")).collect()]
    assert got == [reference_term(s) for s in samples]


def test_top_search_terms_matches_python_count(spark, sf_small):
    ev = Store(spark, sf_small).valid_events().where(F.col("event_type") == "search")
    pdf = ev.select("visitor_id", "search_query").toPandas()
    pdf["term"] = pdf.search_query.map(reference_term)
    pdf = pdf.dropna(subset=["term"])
    counts = pdf.groupby("term").agg(searches=("term", "size"), visitors=("visitor_id", "nunique"))
    counts = counts.reset_index().sort_values(["searches", "term"], ascending=[False, True],
                                              key=lambda c: c if c.name != "term" else c.map(
                                                  lambda s: s.encode("utf-8")))
    want = [(i + 1, r.term, r.searches, r.visitors) for i, r in
            enumerate(counts.head(50).itertuples())]
    got = [(r["rank"], r["term"], r["searches"], r["visitors"]) for r in
           behavior.top_search_terms(Store(spark, sf_small).valid_events()).collect()]
    assert sorted(got) == sorted(want)
