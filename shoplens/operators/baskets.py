"""Items bought or viewed together or in turn: brand affinity, frequent itemsets, sequences, co-views.

Pairs are generated only inside one order or visit, and only among items that
can still reach the support threshold (apriori pruning: a pair is never more
frequent than either of its items). Per-group pair generation is a self-join
on the group key. Orders are small; a visit may be very large, so its items are
cut into blocks, and each two blocks are joined on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio
from shoplens.functions.joins import with_one_row


def _pairs(baskets: DataFrame, group: list[str], item: str) -> DataFrame:
    """Unordered pairs ``a < b`` of distinct items sharing a group."""
    a = baskets.select(*group, F.col(item).alias("a"))
    b = baskets.select(*group, F.col(item).alias("b"))
    return a.join(b, group).where(F.col("a") < F.col("b"))


def _pairs_by_block(baskets: DataFrame, group: list[str], item: str, block: int) -> DataFrame:
    """The pairs of :func:`_pairs`, with about ``block`` items on either side of each join key."""
    large = (baskets.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
             .where(F.col("_blocks") > 1))
    sized = baskets.join(large, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    own, every = F.pmod(F.hash(item), F.col("_blocks")), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    a = sized.select(*group, F.col(item).alias("a"), own.alias("_of_a"), every.alias("_of_b"))
    b = sized.select(*group, F.col(item).alias("b"), own.alias("_of_b"), every.alias("_of_a"))
    return a.join(b, [*group, "_of_a", "_of_b"]).where(F.col("a") < F.col("b"))


def basket_affinity(lines: DataFrame, item: str = "brand", min_orders: int = 5) -> DataFrame:
    """Item pairs bought in the same order: support, confidence both ways and lift."""
    baskets = lines.where(F.col(item).isNotNull()).select("order_id", item).distinct()
    n = baskets.agg(F.count_distinct("order_id").alias("_n"))
    per_item = baskets.groupBy(item).agg(F.count(F.lit(1)).alias("_c"))
    frequent = per_item.where(F.col("_c") >= min_orders).select(item)
    kept = baskets.join(frequent, item, "left_semi")
    pairs = (_pairs(kept, ["order_id"], item).groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders))
    ca = per_item.select(F.col(item).alias("a"), F.col("_c").alias("_ca"))
    cb = per_item.select(F.col(item).alias("b"), F.col("_c").alias("_cb"))
    j = with_one_row(pairs.join(ca, "a").join(cb, "b"), n)
    support = ratio("orders", "_n")
    return j.select(
        F.col("a").alias(f"{item}_a"), F.col("b").alias(f"{item}_b"), "orders",
        support.alias("support"), ratio("orders", "_ca").alias("confidence_ab"),
        ratio("orders", "_cb").alias("confidence_ba"),
        (support / (ratio("_ca", "_n") * ratio("_cb", "_n"))).alias("lift"))


def frequent_itemsets(lines: DataFrame, min_support: float = 0.001,
                      item: str = "product_id") -> DataFrame:
    """Sets of one to three items contained in at least ``min_support`` of orders.

    The threshold is compared exactly as ``orders * den >= N * num`` on
    integers. Candidates grow level by level from frequent smaller sets.
    """
    from fractions import Fraction

    frac = Fraction(str(min_support))
    num, den = frac.numerator, frac.denominator
    baskets = lines.select("order_id", item).distinct()
    n = baskets.agg(F.count_distinct("order_id").alias("_n"))

    def frequent(df: DataFrame) -> DataFrame:
        return with_one_row(df, n).where(F.col("orders") * den >= F.col("_n") * num)

    singles = frequent(baskets.groupBy(F.col(item).alias("i1"))
                       .agg(F.count(F.lit(1)).alias("orders")))
    kept = baskets.join(singles.select(F.col("i1").alias(item)), item, "left_semi")
    in_order = kept.select("order_id", F.col(item).alias("i"))
    pair_rows = (in_order.withColumnRenamed("i", "i1")
                 .join(in_order.withColumnRenamed("i", "i2"), "order_id")
                 .where(F.col("i1") < F.col("i2")))
    pairs = frequent(pair_rows.groupBy("i1", "i2").agg(F.count(F.lit(1)).alias("orders")))
    fp = pairs.select("i1", "i2")
    # Triples (i1, i2, i3): (i1, i2) and (i2, i3) frequent pairs in the same order,
    # then (i1, i3) checked against the frequent pairs.
    po = pair_rows.join(fp, ["i1", "i2"], "left_semi")
    left = po.select("order_id", "i1", "i2")
    right = po.select("order_id", F.col("i1").alias("i2"), F.col("i2").alias("i3"))
    trip_rows = left.join(right, ["order_id", "i2"]).join(
        fp.select("i1", F.col("i2").alias("i3")), ["i1", "i3"], "left_semi")
    triples = frequent(trip_rows.groupBy("i1", "i2", "i3").agg(F.count(F.lit(1)).alias("orders")))
    out = (singles.select(F.array("i1").alias("items"), "orders", "_n")
           .unionByName(pairs.select(F.array("i1", "i2").alias("items"), "orders", "_n"))
           .unionByName(triples.select(F.array("i1", "i2", "i3").alias("items"), "orders", "_n")))
    return out.select(F.col("items").cast("array<bigint>"), F.size("items").cast("int")
                      .alias("size"), F.col("orders").cast("bigint"),
                      ratio("orders", "_n").alias("support"))


def purchase_sequences(lines: DataFrame, products: DataFrame, item: str = "subcategory", longest: int = 3) -> DataFrame:
    """Sequences of up to ``longest`` items that some customer bought on successive days.

    Other purchases may lie between, an item may repeat, and purchases of one day are no
    sequence. Lines without a customer and products without the item are left out. Per
    sequence: ``customers`` who bought it, their share of all customers (``support``), of those
    who bought it without its last item (``confidence``), and that share over the last item's own
    support (``lift``).

    Each customer's purchases become one row of items with their days, which grows its own
    sequences: a prefix needs only the earliest day on which it can end, since whatever
    can follow a later end can follow that one. Nothing is joined, and a customer with very
    many orders has no more than one entry per item and day.
    """
    bought = (lines.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id", "order_date")
              .join(products.where(F.col(item).isNotNull()).select("product_id", F.col(item).alias("item")), "product_id")
              .groupBy("customer_id", "item").agg(F.collect_set("order_date").alias("days"))
              .groupBy("customer_id").agg(F.collect_list(F.struct("item", "days")).alias("bought")))
    none = F.array(F.lit(None).cast(bought.schema["bought"].dataType.elementType))
    grown = bought.select("bought", F.array().cast("array<string>").alias("sequence"), F.lit(None).cast("date").alias("end"))
    for size in range(longest):
        # A null ends the sequence; one that has ended meets nothing else.
        onward = F.when(F.size("sequence") == size, F.concat(none, "bought")).otherwise(none) if size else F.col("bought")
        day = F.array_min(F.filter("next.days", lambda d: F.col("end").isNull() | (d > F.col("end"))))
        grown = (grown.select("*", F.explode(onward).alias("next")).withColumn("day", day)
                 .where(F.col("next").isNull() | F.col("day").isNotNull())
                 .select("bought", F.when(F.col("next").isNull(), F.col("sequence"))
                         .otherwise(F.concat("sequence", F.array("next.item"))).alias("sequence"), F.col("day").alias("end")))
    counts = grown.groupBy("sequence").agg(F.count(F.lit(1)).alias("customers"))
    size = F.size("sequence")
    before = counts.select(F.col("sequence").alias("prefix"), F.col("customers").alias("_before"))
    last = counts.where(size == 1).select(F.col("sequence")[0].alias("last"), F.col("customers").alias("_last"))
    j = (counts.withColumn("prefix", F.when(size > 1, F.slice("sequence", 1, size - 1))).withColumn("last", F.element_at("sequence", -1))
         .join(before, "prefix", "left").join(last, "last"))
    j = with_one_row(j, bought.agg(F.count(F.lit(1)).alias("_all")))
    confidence = ratio("customers", "_before")
    return j.select("sequence", size.alias("length"), "customers", ratio("customers", "_all").alias("support"),
                    confidence.alias("confidence"), (confidence / ratio("_last", "_all")).alias("lift"))


def co_viewed_products(sessions: DataFrame, min_sessions: int = 20, block: int = 1000) -> DataFrame:
    """Product pairs viewed in the same visit in at least ``min_sessions`` visits.

    A visit to more than ``block`` products is paired block by block, in many tasks.
    """
    views = (sessions.where((F.col("event_type") == "product_view")
                            & F.col("product_id").isNotNull())
             .select("visitor_id", "session_no", "product_id").distinct())
    popular = (views.groupBy("product_id").agg(F.count(F.lit(1)).alias("_s"))
               .where(F.col("_s") >= min_sessions).select("product_id"))
    kept = views.join(popular, "product_id", "left_semi")
    pairs = (_pairs_by_block(kept, ["visitor_id", "session_no"], "product_id", block).groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("sessions"))
             .where(F.col("sessions") >= min_sessions))
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "sessions")
