"""Customer steps: derive, classify, anonymous customer, cohorts.

The anonymous customer holds over a third of all orders, so it is never a
join or shuffle key here: anonymous orders are filtered out before grouping
by customer, and the anonymous row of the dimension is a constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import month_end, quarter_label
from larder.operators.joins import broadcast_if
from larder.plans.rules import StoreRules
from larder.sources.tables import literal_table

CUSTOMER_COLUMNS = ["customer_id", "customer_type", "cohort_month", "cohort_quarter"]


def derive_customers(orders_std: DataFrame) -> DataFrame:
    """Distinct non-NULL loyalty numbers seen on orders."""
    return orders_std.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def wholesale_products(
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    rules: StoreRules = StoreRules(),
) -> DataFrame:
    """Products whose category marks a wholesale buyer, minus excluded ones."""
    cats = categories.where(F.col("category").isin(list(rules.wholesale_categories))).select("category_id")
    subs = subcategories.join(cats, "category_id", "left_semi").select("subcategory_id")
    prods = products.join(subs, "subcategory_id", "left_semi")
    if rules.wholesale_excluded_products:
        prods = prods.where(~F.col("product_id").isin(list(rules.wholesale_excluded_products)))
    return prods.select("product_id")


def wholesale_customers(
    clean_lines: DataFrame,
    orders_std: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    rules: StoreRules = StoreRules(),
    small: bool = True,
) -> DataFrame:
    """Customers whose spend on some single wholesale product exceeds the threshold.

    Lines are first cut to wholesale products with a broadcast semi join
    (the product set is a slice of the catalogue), so only that slice meets
    the orders.
    """
    ws = wholesale_products(products, subcategories, categories, rules)
    lines = clean_lines.join(broadcast_if(ws, small), "product_id", "left_semi")
    known = orders_std.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return wholesale_from_lines(lines.join(known, "order_id", "inner"), products, subcategories, categories, rules, small)


def wholesale_from_lines(
    lines: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    rules: StoreRules = StoreRules(),
    small: bool = True,
) -> DataFrame:
    """The same test over clean lines that already carry their order's
    known ``customer_id`` (NULL for anonymous sales).

    Sums per (customer, product) are pre-aggregated per task before the
    shuffle, so a heavy account costs one row per task and product.
    """
    ws = wholesale_products(products, subcategories, categories, rules)
    spend = (
        lines.where(F.col("customer_id").isNotNull())
        .join(broadcast_if(ws, small), "product_id", "left_semi")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("sale_amount").alias("spend"))
    )
    return spend.where(F.col("spend") > F.lit(rules.wholesale_threshold)).select("customer_id").distinct()


def classify_customers(customers: DataFrame, wholesale_ids: DataFrame, rules: StoreRules = StoreRules()) -> DataFrame:
    """``customer_id, customer_type``: Wholesale for listed ids, else Retail."""
    flagged = wholesale_ids.select("customer_id").distinct().withColumn("__ws", F.lit(True))
    return customers.join(flagged, "customer_id", "left").select(
        "customer_id",
        F.when(F.col("__ws"), F.lit(rules.wholesale)).otherwise(F.lit(rules.retail)).alias("customer_type"),
    )


def cohort_columns(first_date, rules: StoreRules = StoreRules()):
    """Cohort month (month end) and quarter label of a first order date."""
    return (
        month_end(first_date).alias("cohort_month"),
        F.coalesce(quarter_label(first_date), F.lit(rules.undated_cohort)).alias("cohort_quarter"),
    )


def first_order_dates(orders: DataFrame) -> DataFrame:
    """``customer_id, first_date`` per known customer, NULL if no dated order.

    The min is pre-aggregated per task, so a customer with a huge share of
    orders still costs one row per task in the shuffle.
    """
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_date"))
    )


def assign_cohorts(
    customers: DataFrame, orders: DataFrame, rules: StoreRules = StoreRules(), clear: bool = True
) -> DataFrame:
    """``customer_id, cohort_month, cohort_quarter`` from each first order date.

    ``orders`` are all headers after ``unknown_customer``. With ``clear``
    the anonymous customer's cohort is removed (``clear_anonymous_cohort``);
    its orders are then left out before grouping, as they cannot matter.
    """
    if clear:
        orders = orders.where(F.col("customer_id") != rules.anonymous_customer)
    firsts = first_order_dates(orders)
    cohorts = customers.select("customer_id").join(firsts, "customer_id", "left").select(
        "customer_id", *cohort_columns(F.col("first_date"), rules)
    )
    return clear_anonymous_cohort(cohorts, rules) if clear else cohorts


def clear_anonymous_cohort(customers: DataFrame, rules: StoreRules = StoreRules()) -> DataFrame:
    """Cohort columns set to NULL for the anonymous customer."""
    anon = F.col("customer_id") == rules.anonymous_customer
    return customers.withColumns(
        {
            "cohort_month": F.when(~anon | anon.isNull(), F.col("cohort_month")),
            "cohort_quarter": F.when(~anon | anon.isNull(), F.col("cohort_quarter")),
        }
    )


def anonymous_customer_row(spark, rules: StoreRules = StoreRules()) -> DataFrame:
    """The dimension row of the anonymous customer: Retail, no cohort."""
    return literal_table(
        spark,
        [(rules.anonymous_customer, rules.retail, None, None)],
        "customer_id string, customer_type string, cohort_month date, cohort_quarter string",
    )


def build_customer_dimension(
    orders_std: DataFrame, wholesale_ids: DataFrame, rules: StoreRules = StoreRules()
) -> DataFrame:
    """Customer dimension: type and cohort per customer, plus the anonymous one.

    Deriving the customers and finding their first order date is one
    aggregate over the orders; the wholesale flag is a join on the
    aggregate's own partitioning.
    """
    firsts = first_order_dates(orders_std)
    flagged = wholesale_ids.select("customer_id").distinct().withColumn("__ws", F.lit(True))
    known = firsts.join(flagged, "customer_id", "left").select(
        "customer_id",
        F.when(F.col("__ws"), F.lit(rules.wholesale)).otherwise(F.lit(rules.retail)).alias("customer_type"),
        *cohort_columns(F.col("first_date"), rules),
    )
    return known.unionByName(anonymous_customer_row(orders_std.sparkSession, rules))
