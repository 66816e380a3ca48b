"""Product, category and basket analytics over the enriched sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import SUM_MONEY, month_end, ratio, weekday_name
from larder.operators.ranking import running_total, top_k_per_group
from larder.operators.rows import parts_for
from larder.plans.rules import StoreRules

RULES = StoreRules()


def product_abc_class(E: DataFrame, a_cut: float = 0.8, b_cut: float = 0.95) -> DataFrame:
    """Pareto classes A, B and C by place on the cumulative sales curve.

    Products rank by sales (ties by id). A product is A while the share of
    sales ranked above it is below ``a_cut``, B below ``b_cut``, else C.
    """
    g = E.groupBy("product_id").agg(F.sum("sale_amount").alias("sales"))
    ranked = running_total(g, "sales", [F.col("sales").desc(), F.col("product_id").asc()], "sales_rank", "__cum")
    total = ranked.agg(F.max_by("__cum", "sales_rank")).scalar()
    prior = F.try_divide(F.col("__cum") - F.col("sales"), total)
    return ranked.select(
        "product_id",
        "sales",
        F.col("sales_rank").cast("int"),
        ratio("__cum", total).alias("cum_share"),
        F.when(prior < a_cut, "A").when(prior < b_cut, "B").otherwise("C").alias("abc_class"),
    )


def top_products_per_category(E: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products inside each category."""
    g = (
        E.where(F.col("category").isNotNull())
        .groupBy("category", "product_id")
        .agg(F.sum("sale_amount").alias("sales"), F.max("product_name").alias("product_name"))
    )
    top = top_k_per_group(
        g, n, ["category"], [F.col("sales").desc(), F.col("product_id").asc()], rank_name="sales_rank"
    )
    return top.select("category", F.col("sales_rank").cast("int"), "product_id", "product_name", "sales")


def gross_margin_by_category(E: DataFrame) -> DataFrame:
    """Gross margin per category over the lines that carry a cost."""
    costed = F.col("cost").isNotNull()
    g = E.groupBy("category").agg(
        F.sum("sale_amount").alias("sales"),
        F.sum(F.when(costed, F.col("sale_amount"))).alias("costed_sales"),
        F.sum("cost").alias("cost"),
    )
    margin = (F.col("costed_sales") - F.col("cost")).cast(SUM_MONEY)
    return g.select(
        "category",
        "sales",
        "costed_sales",
        "cost",
        margin.alias("gross_margin"),
        ratio(margin, "costed_sales").alias("margin_pct"),
        ratio("costed_sales", "sales").alias("cost_coverage"),
    )


def local_product_share(E: DataFrame) -> DataFrame:
    """Monthly sales of local products and their share of all sales."""
    zero = F.lit(0).cast(SUM_MONEY)
    g = (
        E.where(F.col("order_date").isNotNull())
        .groupBy(month_end("order_date").alias("month"))
        .agg(
            F.sum("sale_amount").alias("sales"),
            F.coalesce(F.sum(F.when(F.col("local_product"), F.col("sale_amount"))), zero).alias("local_sales"),
        )
    )
    return g.withColumn("local_share", ratio("local_sales", "sales"))


def pricing_type_mix(E: DataFrame) -> DataFrame:
    """Monthly sales, lines and pounds of weighed against counted products."""
    return (
        E.where(F.col("order_date").isNotNull())
        .groupBy(month_end("order_date").alias("month"), "pricing_type")
        .agg(
            F.sum("sale_amount").alias("sales"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("pounds_sold").alias("pounds"),
        )
    )


def category_yoy_growth(E: DataFrame) -> DataFrame:
    """Yearly sales per category with growth against the previous calendar year."""
    g = (
        E.where(F.col("category").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("category", F.year("order_date").alias("year"))
        .agg(F.sum("sale_amount").alias("sales"))
    )
    prior = g.select("category", (F.col("year") + 1).alias("year"), F.col("sales").alias("prior_year_sales"))
    out = g.join(prior, ["category", "year"], "left")
    return out.select(
        "category",
        "year",
        "sales",
        "prior_year_sales",
        (ratio("sales", "prior_year_sales") - F.lit(1.0)).alias("yoy_growth"),
    )


def basket_size_distribution(E: DataFrame) -> DataFrame:
    """Orders and sales by number of lines per order, per customer type."""
    per_order = E.groupBy("order_id", "customer_type").agg(
        F.count(F.lit(1)).cast("int").alias("basket_lines"), F.sum("sale_amount").alias("__sales")
    )
    return per_order.groupBy("customer_type", "basket_lines").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("__sales").cast(SUM_MONEY).alias("sales")
    )


def hourly_sales_profile(E: DataFrame) -> DataFrame:
    """Orders and sales by weekday and hour, with orders per trading day."""
    timed = E.where(F.col("order_datetime").isNotNull()).withColumn("day_of_week", weekday_name("order_date"))
    g = timed.groupBy("day_of_week", F.hour("order_datetime").alias("hour")).agg(
        F.countDistinct("order_id").alias("orders"), F.sum("sale_amount").alias("sales")
    )
    days = timed.groupBy("day_of_week").agg(F.countDistinct("order_date").alias("trading_days"))
    out = g.join(F.broadcast(days), "day_of_week", "left")
    return out.select(
        "day_of_week",
        F.col("hour").cast("int"),
        "orders",
        "sales",
        "trading_days",
        ratio("orders", "trading_days").alias("avg_orders_per_day"),
    )


def sales_per_sqft_monthly(E: DataFrame, locations: DataFrame) -> DataFrame:
    """Annualised sales per square foot by site and month.

    Days in the period run from the month's first to its last sale at the
    site, inclusive, so the partial months around the move between sites
    are scaled by the days actually traded. Undated lines are left out.
    """
    g = (
        E.where(F.col("order_date").isNotNull())
        .groupBy("location_id", month_end("order_date").alias("month"))
        .agg(
            F.sum("sale_amount").alias("sales"),
            (F.datediff(F.max("order_date"), F.min("order_date")) + 1).alias("days_in_period"),
        )
    )
    sites = F.broadcast(locations.select("location_id", "sqft"))
    annualized = F.try_multiply(ratio("sales", "days_in_period"), F.lit(365.0))
    return g.join(sites, "location_id", "left").select(
        "location_id",
        "month",
        "sales",
        "days_in_period",
        annualized.alias("annualized_sales"),
        "sqft",
        F.try_divide(annualized, F.col("sqft").cast("double")).alias("sales_per_sqft"),
    )


def category_mix_by_site(E: DataFrame) -> DataFrame:
    """Each category's share of each site's sales, to compare assortments.

    The per-site denominator is a window over the aggregated (site,
    category) rows, one partition per site, never over lines.
    """
    g = E.groupBy("location_id", "category").agg(F.sum("sale_amount").alias("sales"))
    site_total = F.sum("sales").over(Window.partitionBy("location_id"))
    return g.select("location_id", "category", "sales", ratio(F.col("sales"), site_total).alias("share_of_site"))


def refund_rate_by_product(E: DataFrame) -> DataFrame:
    """Returns per product: lines and value sold back, as shares of the
    product's lines and of its gross (non-negative) sales."""
    is_return = F.col("sale_amount") < 0
    g = E.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(is_return, 1).otherwise(0)).cast("bigint").alias("return_lines"),
        F.coalesce(F.sum(F.when(~is_return, F.col("sale_amount"))), F.lit(0).cast(SUM_MONEY)).alias("gross_sales"),
        F.coalesce(-F.sum(F.when(is_return, F.col("sale_amount"))), F.lit(0).cast(SUM_MONEY))
        .cast(SUM_MONEY)
        .alias("returned_value"),
    )
    return g.select(
        "product_id",
        "product_name",
        "lines",
        "return_lines",
        "gross_sales",
        "returned_value",
        ratio("return_lines", "lines").alias("return_line_share"),
        ratio("returned_value", "gross_sales").alias("return_value_share"),
    )


def product_price_history(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Periods in which each product had one price, recovered from its sales lines.

    A day's price is the one on most of the day's lines, the lowest if several are
    equally frequent. A period ends the day before the price changes; the last
    one is open. Lines are counted per day first, so windows hold days, not lines.
    """
    priced = E.where(
        F.col("order_date").isNotNull()
        & F.col("line_price_each").isNotNull()
        & (F.col("product_id") != rules.placeholder_product_id)
    )
    counts = priced.groupBy("product_id", "order_date", "line_price_each").agg(F.count(F.lit(1)).alias("n"))
    days = counts.groupBy("product_id", "order_date").agg(
        F.min(F.struct(-F.col("n"), F.col("line_price_each").alias("price")))["price"].alias("price"), F.sum("n").alias("n")
    )
    in_order = Window.partitionBy("product_id").orderBy("order_date")
    changed = F.coalesce(F.col("price") != F.lag("price").over(in_order), F.lit(True)).cast("int")
    days = days.withColumn("__changed", changed).withColumn("__period", F.sum("__changed").over(in_order))
    periods = days.groupBy("product_id", "__period").agg(
        F.min("order_date").alias("valid_from"), F.min("price").alias("price"), F.sum("n").alias("line_count")
    )
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return periods.select("product_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "price", "line_count")


def price_change_effect(lines: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """How often and how much of a product was bought before and after each change of its price.

    ``history`` has the periods of ``product_price_history``. Orders with the product are
    taken as a share of all orders on the same days, so the store's own growth cancels
    out. Orders are counted per day first: an order has one date, so days add up.
    """
    if parts := parts_for(lines.sparkSession, lines.count()):
        lines = lines.repartition(*parts, "order_id")
    dated = lines.join(orders.where("order_date is not null").select("order_id", "order_date"), "order_id")
    per_order = dated.groupBy("product_id", "order_date", "order_id").agg(F.sum("quantity").alias("quantity"))
    bought = per_order.groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("quantity"))
    # One row a day.
    trading = dated.groupBy("order_date").agg(F.countDistinct("order_id").alias("n"))
    trading = trading.select("order_date", F.sum("n").over(Window.orderBy("order_date")).alias("so_far"), "n")
    before = trading.select(F.col("order_date").alias("valid_from"), (F.col("so_far") - F.col("n")).alias("before"))

    starts = history.select("product_id", F.col("valid_from").alias("order_date"), F.col("valid_from"))
    so_far = Window.partitionBy("product_id").orderBy("order_date")
    placed = bought.join(starts, ["product_id", "order_date"], "left").withColumn("valid_from", F.last("valid_from", ignorenulls=True).over(so_far))
    sums = placed.groupBy("product_id", "valid_from").agg(F.sum("orders").alias("orders"), F.sum("quantity").alias("quantity"))

    # A period starts on a trading day and ends where the next one starts, or with the last day.
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    periods = history.select("product_id", "valid_from", "price").join(sums, ["product_id", "valid_from"]).join(before, "valid_from")
    all_orders = F.coalesce(F.lead("before").over(in_order), trading.agg(F.sum("n")).scalar()) - F.col("before")
    periods = periods.select(
        "product_id", "valid_from", "price", ratio("orders", all_orders).alias("share"), ratio("quantity", "orders").alias("quantity")
    )
    changes = periods.select(
        "product_id",
        F.col("valid_from").alias("changed_on"),
        *(c for name in ("price", "share", "quantity") for c in (F.lag(name).over(in_order).alias(f"old_{name}"), F.col(name).alias(f"new_{name}"))),
    )
    return changes.where("old_price is not null")


def pounds_at_day_price(lines: DataFrame, orders: DataFrame, history: DataFrame, products: DataFrame) -> DataFrame:
    """Pounds of each line, from the product's price on the day of the order.

    ``history`` has the periods of ``product_price_history``. Prices are carried forward
    over the days on which a product was sold, one row a day, and lines then find
    theirs by product and day. Where no period holds the day, the catalogue's price counts.
    """
    dated = lines.join(orders.select("order_id", "order_date"), "order_id", "left")
    days = dated.where("order_date is not null").select("product_id", "order_date").distinct()
    starts = history.select("product_id", F.col("valid_from").alias("order_date"), F.col("price").alias("day_price"))
    so_far = Window.partitionBy("product_id").orderBy("order_date")
    prices = days.join(starts, ["product_id", "order_date"], "left").withColumn("day_price", F.last("day_price", ignorenulls=True).over(so_far))
    priced = dated.join(prices, ["product_id", "order_date"], "left").join(products.select("product_id", "pricing_type", "price_each"), "product_id", "left")
    priced = priced.withColumn("day_price", F.coalesce("day_price", "price_each").cast("decimal(8,2)"))
    pounds = F.round(F.try_divide("sale_amount", "day_price"), 4)
    return priced.select(
        "line_id",
        "product_id",
        "day_price",
        F.when(F.col("pricing_type") == "PerPound", pounds).when(F.col("pricing_type") == "Each", 0).cast("decimal(18,4)").alias("pounds"),
    )
