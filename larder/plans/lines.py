"""Order line steps: standardize, orphan removal, amounts, placeholder, pounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import WEIGHT, to_money
from larder.operators.joins import broadcast_if
from larder.operators.rows import parts_for
from larder.plans.rules import StoreRules

LINE_COLUMNS = ["line_id", "order_id", "product_id", "quantity", "line_price_each", "sale_amount", "cost"]


def _typed_lines(lines: DataFrame, *extra: str) -> DataFrame:
    return lines.select(
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        to_money("product_price").alias("line_price_each"),
        to_money("total_price").alias("sale_amount"),
        to_money("cost").alias("cost"),
        *extra,
    )


def standardize_lines(lines: DataFrame, rows: int | None = None) -> DataFrame:
    """Typed, renamed, deduplicated lines that carry an order number.

    Copies of a line share its ``line_id`` and therefore its ``order_id``, so
    lines are hash-partitioned by order once and deduplicated inside those
    partitions; the join with the order headers that follows reuses the same
    partitioning instead of shuffling the lines again. ``rows`` is the number
    of lines, if known.
    """
    typed = _typed_lines(lines.where(F.col("order_id").isNotNull()))
    return typed.repartition(*parts_for(lines.sparkSession, rows), "order_id").dropDuplicates(["order_id", "line_id"])


RAW_LINE_COLUMNS = [
    "line_id", "order_id", "product_id", "quantity", "product_price", "total_price", "cost", "tax", "discount_each"
]


def classify_lines(
    lines: DataFrame, orders_std: DataFrame, anonymous: str | None = None, rows: int | None = None
) -> DataFrame:
    """Every distinct raw line with an order number, its copies, its fate
    (``kept``, ``orphan`` for no header, ``missing_amount``, or
    ``amount_out_of_range`` for one that the money type cannot hold) and its
    order's known ``customer_id``.

    Copies of a line share its ``line_id`` and ``order_id``, so lines are
    hash-partitioned by order once; counting copies and the join with the
    (order-partitioned) headers both reuse that partitioning. Carrying the
    customer here spares later steps another join of lines with orders.
    ``anonymous`` names the customer id of anonymous sales, if the orders
    carry one, so that those lines get a NULL customer. ``rows`` is the number
    of lines, if known.
    """
    parts = parts_for(lines.sparkSession, rows)
    with_order = lines.where(F.col("order_id").isNotNull()).repartition(*parts, "order_id")
    others = [c for c in RAW_LINE_COLUMNS if c not in ("order_id", "line_id")]
    counted = with_order.groupBy("order_id", "line_id").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    )
    customer = F.col("customer_id")
    if anonymous is not None:
        customer = F.when(customer != anonymous, customer)
    headers = orders_std.select("order_id", customer.alias("customer_id"), F.lit(True).alias("__has_header"))
    fate = (
        F.when(F.col("__has_header").isNull(), F.lit("orphan"))
        .when(F.col("total_price").isNull(), F.lit("missing_amount"))
        .when(to_money("total_price").isNull(), F.lit("amount_out_of_range"))
        .otherwise(F.lit("kept"))
    )
    return counted.join(headers, "order_id", "left").select(
        *RAW_LINE_COLUMNS, "customer_id", "copies", fate.alias("fate")
    )


def lines_from_classified(classified: DataFrame, with_customer: bool = False) -> DataFrame:
    """The clean lines (typed), before the placeholder product."""
    kept = classified.where(F.col("fate") == "kept")
    return _typed_lines(kept, "customer_id") if with_customer else _typed_lines(kept)


def quarantine_from_classified(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Raw line rows left out of the line table, with the reason:
    ``missing_order_id``, ``repeated_row``, or its fate."""
    missing = lines.where(F.col("order_id").isNull()).select(*RAW_LINE_COLUMNS).withColumn(
        "reason", F.lit("missing_order_id")
    )
    repeats = (
        classified.where(F.col("copies") > 1)
        .select(*RAW_LINE_COLUMNS, F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("__n"))
        .drop("__n")
        .withColumn("reason", F.lit("repeated_row"))
    )
    dropped = classified.where(F.col("fate") != "kept").select(*RAW_LINE_COLUMNS, F.col("fate").alias("reason"))
    return missing.unionByName(repeats).unionByName(dropped)


def quarantined_lines(lines: DataFrame, orders_std: DataFrame) -> DataFrame:
    """Raw line rows that the line table leaves out, with the reason."""
    return quarantine_from_classified(lines, classify_lines(lines, orders_std))


def unstandard_lines(lines: DataFrame) -> DataFrame:
    """Raw line rows that ``standardize_lines`` drops: those without an order number, and repeats."""
    missing = lines.where(F.col("order_id").isNull()).select(*RAW_LINE_COLUMNS, F.lit("missing_order_id").alias("reason"))
    others = [c for c in RAW_LINE_COLUMNS if c not in ("order_id", "line_id")]
    copies = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "line_id")
        .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .withColumn("copy", F.explode(F.sequence(F.lit(2), F.col("copies"))))
    )
    return missing.unionByName(copies.select(*RAW_LINE_COLUMNS, F.lit("repeated_row").alias("reason")))


def remove_orphan_lines(lines_std: DataFrame, orders_std: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, orphan_order_ids)``: lines whose order exists, and the order
    number of every removed line (one entry per removed line)."""
    headers = orders_std.select("order_id")
    kept = lines_std.join(headers, "order_id", "left_semi").select(*LINE_COLUMNS)
    orphans = lines_std.join(headers, "order_id", "left_anti").select("order_id")
    return kept, orphans


def drop_null_amounts(lines: DataFrame) -> DataFrame:
    """Lines that carry a sale amount; zero and negative amounts stay."""
    return lines.where(F.col("sale_amount").isNotNull())


def unassigned_sales(clean_lines: DataFrame) -> DataFrame:
    """Sales and line count of clean lines without a product; no row if none."""
    return (
        clean_lines.where(F.col("product_id").isNull())
        .groupBy()
        .agg(F.sum("sale_amount").alias("unassigned_sales"), F.count(F.lit(1)).alias("line_count"))
        .where(F.col("line_count") > 0)
    )


def assign_placeholder(lines: DataFrame, rules: StoreRules = StoreRules()) -> DataFrame:
    """Lines without a product get the catch-all product."""
    return lines.withColumn(
        "product_id", F.coalesce(F.col("product_id"), F.lit(rules.placeholder_product_id).cast("bigint"))
    )


def pounds_expression(pricing_type, sale_amount, price_each):
    """Pounds of a line: amount / catalogue price for weighed goods, 0 for
    unit goods, NULL without a usable price or without a product."""
    pounds = F.round(F.try_divide(sale_amount, price_each), 4).try_cast(WEIGHT)
    return (
        F.when(pricing_type == "PerPound", pounds)
        .when(pricing_type == "Each", F.lit(0).cast(WEIGHT))
        .otherwise(F.lit(None).cast(WEIGHT))
    )


def pounds_sold(lines: DataFrame, products: DataFrame, small: bool = True) -> DataFrame:
    """``line_id, pounds_sold`` from the line amount and the catalogue price.

    The catalogue price is used, never the line's own price.
    """
    prices = products.select("product_id", "pricing_type", "price_each")
    joined = lines.join(broadcast_if(prices, small), "product_id", "left")
    return joined.select(
        "line_id", pounds_expression(F.col("pricing_type"), F.col("sale_amount"), F.col("price_each")).alias("pounds_sold")
    )
