"""Exact running totals and quantiles without funnelling all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.joins import join_null_safe, with_one_row


def running_total_desc(df: DataFrame, value: str, tiebreak: str, buckets: int = 64,
                       prefix: str = "") -> DataFrame:
    """Rank rows by ``value`` descending then ``tiebreak`` ascending, with running sums.

    Adds ``{prefix}rank`` (1-based), ``{prefix}sum_before`` (sum of ``value`` over
    all higher-ranked rows) and ``{prefix}total``.

    A window without a partition key would sort every row in one task. Instead
    rows are bucketed by value range (bounds from ``approxQuantile``, used only
    to balance buckets; equal values always share a bucket), ranked within
    their bucket, and shifted by the broadcast totals of the buckets before
    them. The answer is exact whatever the bounds are.
    """
    probs = [i / buckets for i in range(1, buckets)]
    as_double = df.select(F.col(value).cast("double").alias("_v")).where("_v is not null")
    bounds = sorted(set(as_double.approxQuantile("_v", probs, 0.001))) if buckets > 1 else []
    v = F.col(value).cast("double")
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(v < F.lit(b), 1).otherwise(0)
    # A bucket number counts the bounds above the value: larger values get
    # smaller numbers, so bucket order is rank order.
    with_bucket = df.withColumn("_bucket", bucket.cast("int"))
    per_bucket = with_bucket.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_s").over(before).alias("_s_before"))
    inner = Window.partitionBy("_bucket").orderBy(F.desc(value), F.asc(tiebreak))
    inner_before = inner.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (with_bucket
              .withColumn("_rn", F.row_number().over(inner))
              .withColumn("_in_before", F.sum(value).over(inner_before))
              .join(F.broadcast(offsets), "_bucket"))
    zero = F.lit(0).cast(df.schema[value].dataType)
    total = df.agg(F.sum(value).alias(f"{prefix}total"))
    out = ranked.select(
        *df.columns,
        (F.col("_n_before") + F.col("_rn")).cast("bigint").alias(f"{prefix}rank"),
        (F.coalesce("_s_before", zero) + F.coalesce("_in_before", zero)).alias(f"{prefix}sum_before"))
    return with_one_row(out, total)


def exact_quantiles(df: DataFrame, value: str, probs, buckets: int = 64) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` as a one-row ``q`` array.

    Same definition as Spark's ``percentile`` (position ``p * (n - 1)``,
    interpolated between the two closest ranks), but without one counter per
    distinct value in a single task: rows are bucketed by value range (bounds
    from ``approxQuantile`` only balance the buckets; equal values share a
    bucket), ranked inside their bucket, shifted by broadcast bucket offsets,
    and only the rows at the target ranks are kept.
    """
    probs = [float(p) for p in probs]
    v = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    step = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(v.approxQuantile("_v", step, 0.001))) if buckets > 1 else []
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(F.col("_v") > F.lit(b), 1).otherwise(0)
    vb = v.withColumn("_bucket", bucket.cast("int"))
    per_bucket = vb.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0))
                                .alias("_off"))
    inner = Window.partitionBy("_bucket").orderBy("_v")
    ranked = (vb.withColumn("_rn", F.row_number().over(inner))
              .join(F.broadcast(offsets), "_bucket")
              .select("_v", (F.col("_off") + F.col("_rn") - 1).alias("_rank")))
    n = F.col("_count")
    ranked = with_one_row(ranked, v.agg(F.count(F.lit(1)).alias("_count")))
    pos = [F.lit(p) * (n - 1) for p in probs]
    lo = [F.floor(x) for x in pos]
    hi = [F.ceil(x) for x in pos]
    wanted = None
    for a, b in zip(lo, hi):
        cond = (F.col("_rank") == a) | (F.col("_rank") == b)
        wanted = cond if wanted is None else wanted | cond
    picked = ranked.where(wanted)
    aggs = []
    for i, (a, b, x) in enumerate(zip(lo, hi, pos)):
        v_lo = F.max(F.when(F.col("_rank") == a, F.col("_v")))
        v_hi = F.max(F.when(F.col("_rank") == b, F.col("_v")))
        frac = F.max(x - a)
        aggs.append((v_lo + frac * (v_hi - v_lo)).alias(f"_q{i}"))
    one = picked.agg(*aggs)
    return one.select(F.array(*[F.col(f"_q{i}") for i in range(len(probs))]).alias("q"))


def grouped_exact_quantiles(df: DataFrame, keys, value: str, probs, buckets: int = 128,
                            out: str = "q", accuracy: int = 100000,
                            count_out: str | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Returns one row per group with at least one non-null value: the keys and an
    ``out`` array holding one quantile per entry of ``probs``, plus the group's
    number of non-null values as ``count_out`` when that is given. The definition is
    Spark's ``percentile`` (position ``p * (n - 1)``, weighted between the two
    closest ranks); a null key is a group of its own.

    Spark's ``percentile`` merges one counter per distinct value of a group in a
    single task, which a continuous measure over a hot group cannot afford.
    Here equal values are counted first, so a value that most rows share is one row.
    Each group's distinct values are then split into ``buckets`` value ranges (bounds
    from ``percentile_approx``, only to balance them; equal values share a
    bucket). Bucket sizes give each bucket's first rank; the few target ranks
    are located in their buckets from that small table, and only the rows of
    those buckets are sorted.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("grouped_exact_quantiles needs at least one key; "
                         "use exact_quantiles for a global quantile")
    probs = [float(p) for p in probs]
    v = (df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
         .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_m")))
    step = [i / buckets for i in range(1, buckets)]
    bounds = v.groupBy(*keys).agg(F.percentile_approx("_v", step, accuracy).alias("_b"),
                                  F.sum("_m").alias("_n"))
    # A bucket number counts the bounds below the value, so bucket order is value order.
    vb = join_null_safe(v, bounds, keys).select(
        *keys, "_v", "_m", "_n", F.size(F.filter("_b", lambda b: F.col("_v") > b)).alias("_bucket"))
    per = vb.groupBy(*keys, "_n", "_bucket").agg(F.sum("_m").alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    pos = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[F.floor(x) for x in pos], *[F.ceil(x) for x in pos]))
    targets = (offsets.withColumn("_rank", F.explode(ranks))
               .where((F.col("_rank") >= F.col("_off"))
                      & (F.col("_rank") < F.col("_off") + F.col("_c"))))
    hot = targets.select(*keys, "_bucket", "_off").distinct()
    cand = join_null_safe(vb, hot, keys + ["_bucket"])
    inner = Window.partitionBy(*keys, "_bucket").orderBy("_v")
    # Each distinct value holds the ranks from _first to _last. Every row carries its
    # group size, so the target ranks are known on the row.
    ranked = (cand.withColumn("_last", F.col("_off") + F.sum("_m").over(inner) - 1)
              .withColumn("_first", F.col("_last") - F.col("_m") + 1))
    picked = ranked.where(F.exists(ranks, lambda r: r.between(F.col("_first"), F.col("_last"))))
    quantiles = []
    for x in pos:
        lo, hi = F.floor(x), F.ceil(x)
        v_lo = F.max(F.when(lo.between(F.col("_first"), F.col("_last")), F.col("_v")))
        v_hi = F.max(F.when(hi.between(F.col("_first"), F.col("_last")), F.col("_v")))
        at = F.max(x)
        quantiles.append(F.when(F.floor(at) == F.ceil(at), v_lo).otherwise(
            (F.ceil(at) - at) * v_lo + (at - F.floor(at)) * v_hi))
    aggs = [F.array(*quantiles).alias(out)]
    if count_out:
        aggs.append(F.max("_n").alias(count_out))
    return picked.groupBy(*keys).agg(*aggs)
