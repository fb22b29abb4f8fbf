"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Grouping columns such as a device or a channel may be null, and a null
    group is a group of its own. The result keeps one copy of each key.
    """
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], r[f"_r_{k}"]))
    return out.drop(*[f"_r_{k}" for k in keys])


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (totals, cut points) to every row.

    The one-row side is evaluated once as a scalar subquery and its values are
    projected onto each row, so there is no join (and no cross join) in the
    plan. A second row in ``one_row`` is an error at run time.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("_one_row")).scalar()
    out = df.withColumn("_one_row", packed)
    return out.select(*df.columns, *[F.col(f"_one_row.{c}").alias(c) for c in cols])
