"""Distributed exact ranks and quantiles agree with a single-task brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shoplens.functions.ranking import (exact_quantiles, grouped_exact_quantiles,
                                        running_total_desc)

PROBS = [0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0]


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for g in [None, "a", "b", "c", "d"]:
        for _ in range(rnd.choice([1, 2, 3, 40, 700])):
            x = rnd.choice([None, float(rnd.randint(0, 25)), rnd.random() * 1000, -rnd.random()])
            rows.append((g, x))
    rows.append(("only_nulls", None))
    return rows


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-9) for x, y in zip(a, b))


@pytest.mark.parametrize("seed,buckets", [(1, 4), (2, 16), (3, 128)])
def test_grouped_quantiles_equal_spark_percentile(spark, seed, buckets):
    df = spark.createDataFrame(_rows(seed), "g string, x double")
    mine = {r["g"]: r["q"] for r in grouped_exact_quantiles(df, ["g"], "x", PROBS,
                                                            buckets=buckets).collect()}
    ref = {r["g"]: r["q"] for r in df.groupBy("g").agg(F.percentile("x", PROBS).alias("q"))
           .collect()}
    assert set(mine) == {g for g, q in ref.items() if q is not None}
    for g, q in ref.items():
        if q is not None:
            assert _close(q, mine[g]), g


@pytest.mark.parametrize("seed,buckets", [(6, 4), (7, 128)])
def test_grouped_quantiles_count_non_null_values(spark, seed, buckets):
    df = spark.createDataFrame(_rows(seed), "g string, x double")
    out = grouped_exact_quantiles(df, ["g"], "x", [0.5], buckets=buckets, count_out="n")
    mine = {r["g"]: r["n"] for r in out.collect()}
    ref = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count("x").alias("n")).collect()}
    assert mine == {g: n for g, n in ref.items() if n > 0}


@pytest.mark.parametrize("seed", [4, 5])
def test_global_quantiles_equal_spark_percentile(spark, seed):
    df = spark.createDataFrame(_rows(seed), "g string, x double")
    mine = exact_quantiles(df, "x", PROBS, buckets=8).first()["q"]
    ref = df.agg(F.percentile("x", PROBS)).first()[0]
    assert _close(ref, mine)


def test_running_totals_equal_sorted_cumulative_sum(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice([0, 1, 5, 5, 5, rnd.randint(0, 10_000)])) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r["id"]: (r["rank"], r["sum_before"], r["total"])
           for r in running_total_desc(df, "v", "id", buckets=8).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total = sum(v for _, v in rows)
    before = 0
    for rank, (i, v) in enumerate(ordered, start=1):
        assert got[i] == (rank, before, total)
        before += v
