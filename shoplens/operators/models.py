"""Predictive customer and sales models on Spark MLlib.

Every model is trained on a window that ends before the scoring cutoff:
features at ``cutoff - horizon`` predict what happened in
``[cutoff - horizon, cutoff)``, and the fitted model is applied to features at
``cutoff``. Scoring therefore never sees a customer's own outcome, and all
work (feature aggregation, fitting, scoring) runs as distributed Spark jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.recommendation import ALS
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import money, ratio
from shoplens.functions.joins import with_one_row
from shoplens.functions.periods import date_lit, ts_lit

FEATURES = ("log_recency", "log_tenure", "log_orders", "log_revenue", "orders_90d",
            "orders_180d", "log_revenue_180d", "log_events_90d", "returns")


def _add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + months, 12)
    return dt.date(y, m + 1, 1) if d.day == 1 else dt.date(y, m + 1, d.day)


def customer_features(orders: DataFrame, events: DataFrame, returns: DataFrame,
                      cutoff: dt.date) -> DataFrame:
    """Behaviour features of customers with an order before ``cutoff``, from rows before it."""
    t = ts_lit(cutoff)
    o = orders.where(F.col("customer_id").isNotNull() & (F.col("order_ts") < t))
    age = F.datediff(date_lit(cutoff), F.to_date("order_ts"))
    per = o.groupBy("customer_id").agg(
        F.min(age).alias("recency"), F.max(age).alias("tenure"),
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("revenue"),
        F.count_if(age <= 90).alias("orders_90d"), F.count_if(age <= 180).alias("orders_180d"),
        F.sum(F.when(age <= 180, F.col("total_amount"))).cast("double").alias("revenue_180d"))
    ev = (events.where(F.col("customer_id").isNotNull() & (F.col("event_time") < t)
                       & (F.col("event_time") >= ts_lit(cutoff - dt.timedelta(days=90))))
          .groupBy("customer_id").agg(F.count(F.lit(1)).alias("events_90d")))
    rt = (returns.where(F.col("requested_at") < t)
          .join(o.select("order_id", "customer_id"), "order_id")
          .groupBy("customer_id").agg(F.count(F.lit(1)).alias("returns")))
    j = per.join(ev, "customer_id", "left").join(rt, "customer_id", "left")

    def lg(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))

    return j.select(
        "customer_id", "revenue", "revenue_180d",
        lg("recency").alias("log_recency"), lg("tenure").alias("log_tenure"),
        lg("orders").alias("log_orders"), lg("revenue").alias("log_revenue"),
        F.col("orders_90d").cast("double"), F.col("orders_180d").cast("double"),
        lg("revenue_180d").alias("log_revenue_180d"), lg("events_90d").alias("log_events_90d"),
        F.coalesce("returns", F.lit(0)).cast("double").alias("returns"))


def _outcome(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per customer: orders and revenue in ``[start, end)``."""
    w = orders.where(F.col("customer_id").isNotNull() & (F.col("order_ts") >= ts_lit(start))
                     & (F.col("order_ts") < ts_lit(end)))
    return w.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_next"),
                                        F.sum("total_amount").alias("revenue_next"))


def _labelled(orders, events, returns, cutoff: dt.date, months: int) -> DataFrame:
    feats = customer_features(orders, events, returns, cutoff)
    out = _outcome(orders, cutoff, _add_months(cutoff, months))
    return feats.join(out, "customer_id", "left").select(
        "*", F.when(F.col("n_next").isNull(), 1).otherwise(0).alias("label"),
        F.coalesce(F.col("revenue_next").cast("double"), F.lit(0.0)).alias("target"))


def _churn_model(orders: DataFrame, events: DataFrame, returns: DataFrame, cutoff: dt.date,
                 months: int, lookback: int | None = None):
    """Logistic regression fitted on an earlier window, and its training rows.

    Features are taken ``lookback`` months before ``cutoff`` (default
    ``months``) and the outcome is the ``months`` after that, all before ``cutoff``.
    """
    lookback = months if lookback is None else lookback
    if lookback < months:
        raise ValueError("the training outcome window must end before the cutoff")
    train_at = _add_months(cutoff, -lookback)
    train = _labelled(orders.where(F.col("order_ts") < ts_lit(cutoff)), events, returns,
                      train_at, months)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)])
    return pipe.fit(train), train


def churn_propensity(orders: DataFrame, events: DataFrame, returns: DataFrame,
                     cutoff: dt.date, months: int = 6) -> DataFrame:
    """Probability that a customer places no order in the ``months`` after ``cutoff``.

    A logistic regression on standardised behaviour features is fitted on the
    previous window (features at ``cutoff - months``, outcome before
    ``cutoff``) and applied at ``cutoff``. ``label`` is the observed outcome.
    """
    model, _ = _churn_model(orders, events, returns, cutoff, months)
    scored = model.transform(_labelled(orders, events, returns, cutoff, months))
    return scored.select("customer_id", F.col("label").cast("int"),
                         vector_to_array("probability")[1].alias("churn_probability"))


def _spend_rate(df: DataFrame, months: int) -> DataFrame:
    """Expected spend over ``months`` if active: historical revenue per month of tenure."""
    tenure_months = F.greatest(F.expm1("log_tenure") / F.lit(30.44), F.lit(1.0))
    return df.withColumn("_value", F.greatest(F.col("revenue"), F.lit(0.0)) / tenure_months
                         * F.lit(float(months)))


def clv_forecast(orders: DataFrame, events: DataFrame, returns: DataFrame,
                 cutoff: dt.date, months: int = 6) -> DataFrame:
    """Revenue each customer will bring in the ``months`` after ``cutoff``.

    Expected revenue = P(active) from a churn model x the customer's
    historical spend per month x ``months``, scaled by one factor so that on
    the training window the predicted total equals the observed total. The
    training window is the same season one year earlier, so the scale carries
    the seasonal level of the forecast months. Predictions are never
    negative. ``actual_revenue`` is the observed value.
    """
    model, train = _churn_model(orders, events, returns, cutoff, months, lookback=12)

    def raw(df: DataFrame) -> DataFrame:
        p = vector_to_array("probability")[1]
        return _spend_rate(model.transform(df), months).withColumn(
            "_raw", (F.lit(1.0) - p) * F.col("_value"))

    calib = raw(train).agg(ratio(F.sum("target"), F.sum("_raw")).alias("_scale"))
    scored = raw(_labelled(orders, events, returns, cutoff, months))
    actual = _outcome(orders, cutoff, _add_months(cutoff, months))
    pred = F.greatest(F.col("_raw") * F.coalesce("_scale", F.lit(1.0)), F.lit(0.0))
    return (with_one_row(scored, calib)
            .select("customer_id", pred.alias("predicted_revenue"))
            .join(actual, "customer_id", "left")
            .select("customer_id", "predicted_revenue",
                    money(F.coalesce("revenue_next", F.lit(0))).alias("actual_revenue")))


def sales_forecast(kpis: DataFrame, first: dt.date, last: dt.date,
                   trend_months: int = 6) -> DataFrame:
    """Forecast monthly revenue for ``[first, last]`` from the months before ``first``.

    Seasonal naive scaled by the recent year-on-year trend: the same month a
    year earlier times the ratio of the last ``trend_months`` known months to
    the same months a year before them.
    """
    known = kpis.where(F.col("month") < date_lit(first))
    recent = known.where(F.col("month") >= date_lit(_add_months(first, -trend_months)))
    prior = known.where((F.col("month") >= date_lit(_add_months(first, -12 - trend_months)))
                        & (F.col("month") < date_lit(_add_months(first, -12))))
    trend = with_one_row(recent.agg(F.sum("revenue").alias("r")),
                         prior.agg(F.sum("revenue").alias("p"))).select(
        F.coalesce(ratio("r", "p"), F.lit(1.0)).alias("trend"))
    target = kpis.where((F.col("month") >= date_lit(first)) & (F.col("month") <= date_lit(last)))
    last_year = kpis.select(F.add_months("month", 12).alias("month"),
                            F.col("revenue").alias("naive"))
    j = with_one_row(target.join(last_year, "month", "left"), trend)
    return j.select("month", (F.col("naive").cast("double") * F.col("trend")).alias("forecast"),
                    F.col("revenue").alias("actual"), money("naive").alias("naive"))


def customer_clusters(orders: DataFrame, lines: DataFrame, returns: DataFrame, as_of,
                      k: int = 5, seed: int = 7) -> DataFrame:
    """Behavioural clusters from recency, frequency, spend, discount use and returns (k-means)."""
    t = ts_lit(as_of)
    o = orders.where(F.col("customer_id").isNotNull() & (F.col("order_ts") < t))
    per = o.groupBy("customer_id").agg(
        F.datediff(date_lit(as_of), F.max(F.to_date("order_ts"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), money(F.sum("total_amount")).alias("monetary"))
    disc = (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(ratio(F.sum(F.col("gross") - F.col("net")), F.sum("gross")).alias("discount_share"),
                 F.sum("quantity").alias("_units")))
    ret = (returns.join(o.select("order_id", "customer_id"), "order_id").groupBy("customer_id")
           .agg(F.sum("quantity").alias("_ret_units")))
    j = (per.join(disc, "customer_id", "left").join(ret, "customer_id", "left")
         .select("customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
                 F.coalesce("discount_share", F.lit(0.0)).alias("discount_share"),
                 F.coalesce(ratio("_ret_units", "_units"), F.lit(0.0)).alias("return_rate")))
    feats = j.select("*", F.log1p("recency_days").alias("_r"),
                     F.log1p(F.col("frequency").cast("double")).alias("_f"),
                     F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m", "discount_share", "return_rate"],
                        outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)])
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("cluster").cast("int"), "recency_days", "frequency", "monetary",
        "discount_share", "return_rate")


def product_recommendations(lines: DataFrame, events: DataFrame, k: int = 10,
                            purchase_weight: float = 3.0, seed: int = 7) -> DataFrame:
    """Top ``k`` products per customer from implicit feedback (purchases and product views).

    Alternating least squares on a confidence matrix: a purchased unit counts
    ``purchase_weight``, a product view counts one. Factors are learned and
    ranked distributedly by MLlib.
    """
    bought = (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "product_id")
              .agg((F.sum("quantity") * F.lit(purchase_weight)).alias("w")))
    viewed = (events.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                           & (F.col("event_type") == "product_view"))
              .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("w")))
    inter = (bought.unionByName(viewed).groupBy("customer_id", "product_id")
             .agg(F.sum("w").cast("float").alias("strength")))
    als = ALS(userCol="customer_id", itemCol="product_id", ratingCol="strength",
              implicitPrefs=True, rank=16, maxIter=10, regParam=0.05, alpha=10.0,
              coldStartStrategy="drop", seed=seed)
    model = als.fit(inter.select(F.col("customer_id").cast("int"), F.col("product_id").cast("int"),
                                 "strength"))
    recs = model.recommendForAllUsers(k)
    out = recs.select(F.col("customer_id").cast("bigint"),
                      F.posexplode("recommendations").alias("pos", "rec"))
    return out.select("customer_id", (F.col("pos") + 1).cast("int").alias("rank"),
                      F.col("rec.product_id").cast("bigint").alias("product_id"),
                      F.col("rec.rating").cast("double").alias("score"))


