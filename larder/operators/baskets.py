"""Market-basket operators: pair co-occurrence and frequent sets.

Pairs come from each order's sorted item array and are summed by task before
they are shuffled. Items below the support threshold are dropped first, so a
basket's pairs are only those that can reach it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(baskets: DataFrame, frequent: DataFrame, order_col: str = "order_id", item_col: str = "product_id") -> DataFrame:
    """``product_a < product_b, pair_orders``: baskets holding both items.

    ``baskets`` holds distinct (order, item) rows; ``frequent`` names the items
    that may pair, once each. An item on fewer baskets than a pair threshold
    cannot be in a pair above it.
    """
    kept = baskets.join(frequent.select(item_col), item_col)
    items = kept.groupBy(order_col).agg(F.array_sort(F.collect_list(item_col)).alias("items"))
    later = lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))
    pairs = items.where(F.size("items") > 1).select(F.explode(F.flatten(F.transform("items", later))).alias("pair"))
    return pairs.groupBy("pair.product_a", "pair.product_b").agg(F.count(F.lit(1)).alias("pair_orders"))


def frequent_itemsets(transactions: DataFrame, min_support: float, items_col: str = "items") -> DataFrame:
    """All item sets on at least ``min_support`` of the transactions.

    Spark ML's parallel FP-growth mines the sets; its count threshold is
    ``ceil(min_support * n)``, so it runs a hair below the requested support
    and the exact test ``freq / n >= min_support`` is applied afterwards.
    Empty transactions count in ``n``.
    """
    model = FPGrowth(itemsCol=items_col, minSupport=max(min_support * (1 - 1e-9), 0.0), minConfidence=1.0).fit(
        transactions
    )
    n = transactions.agg(F.count(F.lit(1))).scalar()
    sets = model.freqItemsets
    return (
        sets.select(
            F.array_sort("items").alias("items"),
            F.size("items").cast("int").alias("size"),
            F.col("freq").alias("order_count"),
        )
        .withColumn("support", F.col("order_count") / n)
        .where(F.col("support") >= F.lit(min_support))
    )
