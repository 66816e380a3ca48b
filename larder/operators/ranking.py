"""Top-k and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

from larder.session import cut_lineage


def top_k(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``; ``order`` must break every tie.

    Spark plans this as a per-task top-n followed by a merge of at most
    ``n`` rows per task (``TakeOrderedAndProject``), never a full sort.
    """
    return df.orderBy(*order).limit(n)


def top_k_with_totals(
    groups: DataFrame, n: int, order: Sequence[Column], eligible: Column, totals: Sequence[str], parts: int = 64
) -> DataFrame:
    """The first ``n`` eligible rows, each with ``all_<column>``: a sum over every row, eligible or not.

    ``groups`` is read once. Rows are ranked and summed in ``parts`` parts by
    hash; only the first ``n`` rows and the sums of each part meet in one task.
    """
    part = Window.partitionBy("__part")
    ranked = (
        groups.withColumn("__part", F.pmod(F.xxhash64(*groups.columns), F.lit(parts)))
        .withColumn("__fits", F.coalesce(eligible, F.lit(False)))
        .withColumn("__place", F.row_number().over(part.orderBy(F.col("__fits").desc(), *order)))
        .withColumns({f"all_{c}": F.sum(c).over(part) for c in totals})
        .where(F.col("__place") <= max(n, 1))
    )
    first = F.col("__place") == 1
    summed = ranked.withColumns({f"all_{c}": F.sum(F.when(first, F.col(f"all_{c}"))).over(Window.partitionBy()) for c in totals})
    return top_k(summed.where("__fits"), n, order).drop("__part", "__fits", "__place")


def top_k_per_group(
    df: DataFrame, n: int, group: Sequence[str], order: Sequence[Column], rank_name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n without gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def rank_below(
    df: DataFrame,
    value: str,
    name: str,
    buckets: int = 256,
    relative_error: float = 0.001,
) -> DataFrame:
    """Add ``name``: how many rows of ``df`` have a strictly smaller ``value``.

    Exact, and distributed: no window spans the whole population.

    1. Distinct values are counted (partial aggregation folds hot values).
    2. Approximate quantiles of the distinct values cut them into
       ``buckets`` value ranges; equal values always share a range.
    3. Inside each range a window counts the rows of smaller values; a
       prefix over the (at most ``buckets``) range totals adds the rows of
       all lower ranges.
    4. The counts join back to the rows on the value; a value held by many
       rows is a skewed key that adaptive skew-join splitting handles.

    NULL values get a NULL count and are not counted below others.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    as_double = values.withColumn("__v", F.col(value).cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = as_double.approxQuantile("__v", probs, relative_error) if buckets > 1 else []
    splits = [float("-inf")] + (sorted(set(cuts)) or [0.0]) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="__v", outputCol="__b", handleInvalid="keep").transform(as_double)
    in_bucket = Window.partitionBy("__b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("__local", F.coalesce(F.sum("__n").over(in_bucket), F.lit(0)))
    totals = bucketed.groupBy("__b").agg(F.sum("__n").alias("__bucket_rows"))
    prefix_w = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.withColumn("__before", F.coalesce(F.sum("__bucket_rows").over(prefix_w), F.lit(0)))
    ranked = local.join(F.broadcast(prefix.select("__b", "__before")), "__b", "inner").select(
        value, (F.col("__before") + F.col("__local")).alias(name)
    )
    return df.join(ranked, value, "left")


def running_total(df: DataFrame, value: str, order: Sequence[Column], rank: str = "rank", total: str = "running") -> DataFrame:
    """Add each row's ``rank`` from 1 in ``order``, and the ``total`` of ``value`` up to and including it.

    ``order`` must break every tie. Rows are sorted over all tasks, each of which
    ranks and sums its own range; the ranges before it are added from one row
    for each. So no task sees all rows.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__sum")).select(
        "__range",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__rows_before"),
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"),
    )
    within = Window.partitionBy("__range").orderBy(*order)
    return (
        ranged.withColumn(rank, F.row_number().over(within))
        .withColumn(total, F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(F.broadcast(ranges), "__range")
        .withColumns({rank: F.col(rank) + F.col("__rows_before"), total: F.coalesce(total, F.lit(0)) + F.col("__before")})
        .drop("__range", "__rows_before", "__before")
    )
