"""Market-basket reports: product pairs and frequent product sets.

A basket is the set of distinct products on one order, leaving out the
placeholder product; orders holding only the placeholder still count as
baskets in ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import baskets as bk
from larder.plans.rules import StoreRules
from larder.session import cut_lineage

RULES = StoreRules()


def baskets(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """``order_id, items``: each order's distinct products, placeholder left
    out (an order holding only the placeholder has an empty basket).

    The set is built with partial aggregation and is bounded by the
    catalogue, whatever the number of lines on an order.
    """
    keep = F.when(F.col("product_id") != rules.placeholder_product_id, F.col("product_id"))
    return E.groupBy("order_id").agg(F.collect_set(keep).alias("items"))


def product_pair_affinity(E: DataFrame, min_orders: int = 5, rules: StoreRules = RULES) -> DataFrame:
    """Pairs bought together on at least ``min_orders`` orders, with support,
    confidence both ways and lift.

    The baskets are checkpointed once; the basket count, the item counts,
    the frequent items and the pair counts all read that copy.
    """
    b = cut_lineage(baskets(E, rules))
    n = b.agg(F.count(F.lit(1))).scalar()
    items = b.select("order_id", F.explode("items").alias("product_id"))
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = counts.where(F.col("baskets") >= min_orders)
    pairs = bk.pair_counts(items, frequent).where(F.col("pair_orders") >= min_orders)
    ca = counts.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("__na"))
    cb = counts.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("__nb"))
    out = pairs.join(ca, "product_a").join(cb, "product_b")
    support = F.col("pair_orders") / n
    return out.select(
        "product_a",
        "product_b",
        "pair_orders",
        support.alias("support"),
        (F.col("pair_orders") / F.col("__na")).alias("confidence_a_to_b"),
        (F.col("pair_orders") / F.col("__nb")).alias("confidence_b_to_a"),
        (support * n * n / (F.col("__na") * F.col("__nb"))).alias("lift"),
    )


def frequent_itemsets(E: DataFrame, min_support: float = 0.01, rules: StoreRules = RULES) -> DataFrame:
    """Every product set on at least ``min_support`` of all orders."""
    return bk.frequent_itemsets(cut_lineage(baskets(E, rules)), min_support)


def basket_category_pairs(E: DataFrame, min_orders: int = 5, rules: StoreRules = RULES) -> DataFrame:
    """Category pairs bought on the same order, with support and lift: a
    coarser, steadier view than product pairs. Lines without a category or
    of the placeholder product are left out; every order counts in ``n``."""
    keep = F.when(
        (F.col("product_id") != rules.placeholder_product_id) & F.col("category_id").isNotNull(),
        F.col("category_id"),
    )
    b = cut_lineage(E.groupBy("order_id").agg(F.collect_set(keep).alias("items")))
    n = b.agg(F.count(F.lit(1))).scalar()
    items = b.select("order_id", F.explode("items").alias("product_id"))
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = counts.where(F.col("baskets") >= min_orders)
    pairs = bk.pair_counts(items, frequent).where(F.col("pair_orders") >= min_orders)
    ca = counts.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("__na"))
    cb = counts.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("__nb"))
    support = F.col("pair_orders") / n
    return pairs.join(ca, "product_a").join(cb, "product_b").select(
        F.col("product_a").alias("category_a"),
        F.col("product_b").alias("category_b"),
        "pair_orders",
        support.alias("support"),
        (support * n * n / (F.col("__na") * F.col("__nb"))).alias("lift"),
    )
