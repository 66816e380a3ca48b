"""Exploration and lifetime-revenue reports over the enriched sales lines.

Every report takes ``E``, the DataFrame of ``enrich_sales_lines``. *Sales*
is the sum of ``sale_amount``, *orders* the distinct ``order_id`` count,
and a month is represented by its last day. Shares are fractions.

Store-wide denominators are summed over a report's own groups before any
group is left out, so shares need no second read of the fact. Windows run
over aggregated series (one row per month, day or group), never over fact
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import (
    SUM_MONEY,
    days_in_month,
    decimal_change,
    month_end,
    ratio,
    weekday_name,
    weekday_number,
)
from larder.operators.cubes import cube_by_member
from larder.operators.ranking import top_k, top_k_with_totals
from larder.operators.rows import parts_for
from larder.operators.windows import lag_by_rows, trailing_mean
from larder.plans.rules import StoreRules
from larder.session import cut_lineage

RULES = StoreRules()


def _sales() -> Column:
    return F.sum("sale_amount")


def _pounds() -> Column:
    return F.sum("pounds_sold")


def _orders() -> Column:
    return F.countDistinct("order_id")


def _all_groups(column: str) -> Column:
    """Sum of ``column`` over all groups of a report that has only a few."""
    return F.sum(column).over(Window.partitionBy())


# ------------------------------------------------------------------ summary


def annual_summary(E: DataFrame) -> DataFrame:
    """Yearly totals plus a grand total row with its own distinct counts.

    The fact is read once: each order, customer and product keeps a bit for every
    year it appears in (bits repeat after 64 years). Keys with equal bits are counted
    together, so years and total come from a table of few rows. The total row
    exists even without any line.
    """
    key = lambda kind, column, *figures: F.struct(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("key"), *figures)
    sums = {"sales": F.col("sale_amount"), "pounds_sold": F.col("pounds_sold"), "lines": F.lit(1)}
    figures = [c.alias(name) for name, c in sums.items()]
    none = [F.when(F.lit(False), c).alias(name) for name, c in sums.items()]
    year = F.year("order_date").alias("year")
    keys = E.select(year, F.inline(F.array(key("order", "order_id", *figures), key("customer", "customer_id", *none), key("product", "product_id", *none))))
    add = [F.sum(name).alias(name) for name in sums]
    seen = keys.groupBy("kind", "key").agg(
        F.bit_or(F.expr("shiftleft(1L, pmod(year, 64))")).alias("years"), F.max("year").alias("latest"), F.max(F.col("year").isNull()).alias("undated"), *add
    )
    alike = seen.groupBy("kind", "years", "undated").agg(F.count("key").alias("n"), F.max("latest").alias("latest"), *add)
    # An order has one date, so its sums belong to one year.
    latest = F.max("latest").over(Window.partitionBy())
    age = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda back: F.expr("years").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.col("last") - back, F.lit(64)))) != 0)
    dated = F.transform(F.coalesce(age, F.array().cast("array<int>")), lambda back: F.struct((F.col("last") - back).alias("year"), F.lit(False).alias("is_total")))
    single = lambda total: F.array(F.struct(F.lit(None).cast("int").alias("year"), F.lit(total).alias("is_total")))
    groups = F.concat(dated, F.when(F.col("undated"), single(False)).otherwise(F.slice(single(False), 1, 0)), single(True))
    parts = alike.withColumn("last", latest).select("*", F.inline(groups))
    empty = E.sparkSession.range(1).select(F.lit(None).cast("int").alias("year"), F.lit(True).alias("is_total"))
    count = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))
    g = parts.unionByName(empty, allowMissingColumns=True).groupBy("year", "is_total").agg(
        F.sum("sales").cast(SUM_MONEY).alias("sales"),
        F.sum("pounds_sold").cast("decimal(20,4)").alias("pounds_sold"),
        count("order").alias("transaction_count"),
        count("customer").alias("known_customer_count"),
        count("product").alias("unique_product_count"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("transaction_line_count"),  # line numbers are unique
    )
    return g.withColumn("avg_order_value", ratio("sales", "transaction_count"))


def sales_per_sqft(E: DataFrame, locations: DataFrame) -> DataFrame:
    """Annualised sales per square foot by site and year.

    Days in the period run from the first to the last sale of the group,
    inclusive; sales are scaled to 365 days, then divided by the site's area.
    """
    g = E.groupBy("location_id", F.year("order_date").alias("year")).agg(
        _sales().alias("sales"),
        (F.datediff(F.max("order_date"), F.min("order_date")) + 1).alias("days_in_period"),
    )
    sites = locations.select("location_id", "sqft")
    out = g.join(F.broadcast(sites), "location_id", "left")
    annualized = F.try_multiply(ratio("sales", "days_in_period"), F.lit(365.0))
    return out.select(
        "location_id",
        "year",
        "sales",
        "days_in_period",
        annualized.alias("annualized_sales"),
        "sqft",
        F.try_divide(annualized, F.col("sqft").cast("double")).alias("sales_per_sqft"),
    )


def dashboard_extract(E: DataFrame) -> DataFrame:
    """Figures for every choice of month, site, customer type and category, or any of them left out.

    A dimension that is left out is NULL with its ``all_`` flag set. An order has
    one month, site and customer type but several categories, so orders are counted
    once per category and once as a whole. Only the members' cells, far fewer than
    lines, are multiplied by the sixteen choices.
    """
    dims = ["month", "location_id", "customer_type", "category"]
    lines = E.withColumn("month", month_end("order_date")).repartition(*parts_for(E.sparkSession, E.count()), "order_id")
    parts = lines.groupBy("order_id", *dims, "customer_id").agg(_sales().alias("sales"), _pounds().alias("pounds"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    member = F.when(F.col("customer_id") != RULES.anonymous_customer, F.col("customer_id")).alias("member")
    cells = parts.withColumn("first", first).groupBy(*dims, member).agg(
        F.sum("sales").alias("sales"),
        F.sum("pounds").alias("pounds"),
        F.count(F.lit(1)).alias("parts"),
        F.count_if("first").alias("whole"),
    )
    cells = cut_lineage(cells)
    cube = cube_by_member(cells, dims, {name: name for name in ("sales", "pounds", "parts", "whole")}, "member", cells.count())
    flags = ("all_months", "all_locations", "all_customer_types", "all_categories")
    cube = cube.withColumns({flag: F.col("left_out").bitwiseAND(F.lit(8 >> k)) > 0 for k, flag in enumerate(flags)})
    orders = F.when(F.col("all_categories"), F.col("whole")).otherwise(F.col("parts"))
    return cube.select(
        *dims, *flags, F.col("sales").cast(SUM_MONEY), F.col("pounds").cast("decimal(20,4)"), orders.alias("orders"), "members"
    )


# -------------------------------------------------------------- time series


def monthly_sales(E: DataFrame) -> DataFrame:
    """Sales, average daily sales (calendar days), orders and pounds per month."""
    g = E.groupBy(month_end("order_date").alias("transaction_month")).agg(
        _sales().alias("sales"),
        _orders().alias("transaction_count"),
        _pounds().alias("pounds"),
    )
    daily = F.round(F.col("sales") / days_in_month("transaction_month"), 2).cast(SUM_MONEY)
    return g.select("transaction_month", "sales", daily.alias("avg_daily_sales"), "transaction_count", "pounds")


def _dated_months(E: DataFrame) -> DataFrame:
    return monthly_sales(E).where(F.col("transaction_month").isNotNull())


def top_months(E: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` months with the highest sales; ties go to the earlier month."""
    m = _dated_months(E).select(
        "transaction_month", F.col("sales").alias("monthly_sales"), "avg_daily_sales"
    )
    return top_k(m, n, [F.col("monthly_sales").desc(), F.col("transaction_month").asc()])


def sales_growth(E: DataFrame) -> DataFrame:
    """Change of sales and of average daily sales against 1 and 12 rows back."""
    m = _dated_months(E).select("transaction_month", "sales", "avg_daily_sales")

    def lag(c: str, k: int) -> Column:
        return lag_by_rows(c, "transaction_month", k)

    return m.select(
        "transaction_month",
        "sales",
        decimal_change(F.col("sales"), lag("sales", 1)).alias("sales_pct_chg_mom"),
        decimal_change(F.col("sales"), lag("sales", 12)).alias("sales_pct_chg_yoy"),
        "avg_daily_sales",
        decimal_change(F.col("avg_daily_sales"), lag("avg_daily_sales", 1)).alias("avg_daily_pct_chg_mom"),
        decimal_change(F.col("avg_daily_sales"), lag("avg_daily_sales", 12)).alias("avg_daily_pct_chg_yoy"),
    )


def moving_sales(E: DataFrame, periods: int = 3) -> DataFrame:
    """Monthly sales with their trailing moving average over ``periods`` rows."""
    m = _dated_months(E).select("transaction_month", F.col("sales").alias("total_sales"))
    return m.withColumn(
        "moving_three_month_avg_sales", trailing_mean("total_sales", "transaction_month", periods)
    )


def moving_sales_by_category(
    E: DataFrame, categories: Sequence[str] = RULES.trend_categories, periods: int = 3
) -> DataFrame:
    """Monthly sales and trailing average for the chosen categories."""
    g = (
        E.where(F.col("category").isin(list(categories)) & F.col("order_date").isNotNull())
        .groupBy("category", month_end("order_date").alias("transaction_month"))
        .agg(F.round(_sales(), 2).cast(SUM_MONEY).alias("total_sales"))
    )
    return g.withColumn(
        "moving_three_month_avg_sales",
        trailing_mean("total_sales", "transaction_month", periods, partition_by=["category"]),
    )


def daily_sales(E: DataFrame, periods: int = 7) -> DataFrame:
    """Daily orders, sales and pounds with a trailing ``periods``-row mean."""
    g = E.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        _orders().alias("orders"), _sales().alias("sales"), _pounds().alias("pounds")
    )
    return g.withColumn("sales_7_row_avg", trailing_mean("sales", "order_date", periods))


# ------------------------------------------------------------ shares, ranks


def category_share(E: DataFrame) -> DataFrame:
    """Sales and pounds by category with shares of the store total, plus a
    total row over the grouped lines. Lines without a category count in the
    denominators only."""
    g = E.groupBy("category").agg(_sales().alias("total_sales"), _pounds().alias("pounds"))
    named = F.col("category").isNotNull()
    total = F.struct(
        F.lit(None).cast("string").alias("category"),
        F.lit(True).alias("is_total"),
        F.sum(F.when(named, F.col("total_sales"))).cast(SUM_MONEY).alias("total_sales"),
        F.sum(F.when(named, F.col("pounds"))).cast("decimal(20,4)").alias("pounds"),
    )
    row = F.struct("category", F.lit(False).alias("is_total"), "total_sales", "pounds")
    # One row in all, which holds the store's few categories.
    store = g.agg(
        F.sum("total_sales").alias("all_sales"),
        F.sum("pounds").alias("all_pounds"),
        F.concat(F.collect_list(F.when(named, row)), F.array(total)).alias("rows"),
    )
    return store.select("all_sales", "all_pounds", F.inline("rows")).select(
        "category",
        "is_total",
        "total_sales",
        ratio("total_sales", "all_sales").alias("pct_of_total_sales"),
        "pounds",
        ratio("pounds", "all_pounds").alias("pct_of_total_pounds"),
    )


def top_subcategories(E: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (subcategory, category) groups with the highest sales."""
    g = E.groupBy("subcategory", "category").agg(_sales().alias("total_sales"), _pounds().alias("pounds_sold"))
    ranked = top_k_with_totals(
        g,
        n,
        [F.col("total_sales").desc(), F.col("subcategory").asc(), F.col("category").asc()],
        eligible=F.col("subcategory").isNotNull() & F.col("category").isNotNull(),
        totals=["total_sales", "pounds_sold"],
    )
    return ranked.select(
        "subcategory",
        "category",
        "total_sales",
        ratio("total_sales", "all_total_sales").alias("pct_total_sales"),
        "pounds_sold",
        ratio("pounds_sold", "all_pounds_sold").alias("pct_total_pounds"),
    )


def top_products(E: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-selling product names with their subcategory and category.

    Products sharing a name (and place in the taxonomy) merge; lines with no
    known product count in the denominators only.
    """
    g = E.groupBy("product_name", "subcategory", "category").agg(
        _sales().alias("total_sales"), _pounds().alias("pounds_sold")
    )
    ranked = top_k_with_totals(
        g,
        n,
        [
            F.col("total_sales").desc(),
            F.col("product_name").asc_nulls_first(),
            F.col("subcategory").asc_nulls_first(),
            F.col("category").asc_nulls_first(),
        ],
        eligible=F.col("product_name").isNotNull(),
        totals=["total_sales", "pounds_sold"],
    )
    return ranked.select(
        "product_name",
        "subcategory",
        "category",
        "total_sales",
        ratio("total_sales", "all_total_sales").alias("pct_of_total"),
        "pounds_sold",
        ratio("pounds_sold", "all_pounds_sold").alias("pct_of_total_pounds"),
    )


def top_products_by_weight(E: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` weighed products selling the most pounds."""
    per_product = E.groupBy("product_id", "subcategory", "category", "product_name", "pricing_type").agg(
        _pounds().alias("pounds_sold")
    )
    weighed = (F.col("pricing_type") == "PerPound") & F.col("subcategory").isNotNull() & F.col("category").isNotNull()
    order = [F.col("pounds_sold").desc_nulls_last(), F.col("product_id").asc()]
    ranked = top_k_with_totals(per_product, n, order, eligible=weighed, totals=["pounds_sold"])
    return ranked.select(
        "subcategory",
        "category",
        "product_id",
        "product_name",
        "pounds_sold",
        ratio("pounds_sold", "all_pounds_sold").alias("pct_of_total"),
    )


# ------------------------------------------------------------ order values


def monthly_aov(E: DataFrame, customer_type: str | None = None, periods: int = 3) -> DataFrame:
    """Monthly average order value and its plain trailing mean (unweighted)."""
    rows = E.where(F.col("order_date").isNotNull())
    if customer_type is not None:
        rows = rows.where(F.col("customer_type") == customer_type)
    g = rows.groupBy(month_end("order_date").alias("month")).agg(
        _orders().alias("order_count"), _sales().alias("amount")
    )
    g = g.withColumn("avg_order_value", ratio("amount", "order_count"))
    return g.withColumn("moving_three_mo_avg_aov", trailing_mean("avg_order_value", "month", periods))


def monthly_aov_retail(E: DataFrame, customer_type: str = RULES.retail, periods: int = 3) -> DataFrame:
    """``monthly_aov`` for one customer type; anonymous sales are Retail."""
    return monthly_aov(E, customer_type, periods)


def customer_type_summary(E: DataFrame) -> DataFrame:
    """Retail against wholesale: sales, share, orders, AOV and customers."""
    g = E.groupBy("customer_type").agg(
        _sales().alias("sales"),
        _orders().alias("transaction_count"),
        F.countDistinct("customer_id").alias("unique_customer_ids"),
    )
    return g.select(
        "customer_type",
        "sales",
        ratio("sales", _all_groups("sales")).alias("pct_of_sales"),
        "transaction_count",
        ratio("sales", "transaction_count").alias("avg_order_value"),
        "unique_customer_ids",
    )


def quarterly_type_mix(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Quarterly retail and wholesale sales side by side, with shares.

    If either type is missing in a quarter, the total and both shares are
    NULL.
    """
    g = (
        E.groupBy(F.year("order_date").alias("yr"), F.quarter("order_date").alias("qtr"))
        .pivot("customer_type", [rules.retail, rules.wholesale])
        .agg(_sales())
    )
    retail, wholesale = F.col(rules.retail), F.col(rules.wholesale)
    total = (retail + wholesale).cast(SUM_MONEY)
    return g.select(
        "yr",
        "qtr",
        retail.alias("retail_sales"),
        ratio(retail, total).alias("retail_pct"),
        wholesale.alias("wholesale_sales"),
        ratio(wholesale, total).alias("wholesale_pct"),
        total.alias("total_sales"),
    )


def loyalty_mix(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Within retail sales: anonymous shoppers against loyalty members."""
    loyalty = (
        F.when(F.col("customer_id") == rules.anonymous_customer, F.lit("Anonymous"))
        .otherwise(F.lit("CustomerIDs"))
        .alias("loyalty_type")
    )
    g = (
        E.where(F.col("customer_type") == rules.retail)
        .groupBy(loyalty)
        .agg(
            _sales().alias("sales"),
            _orders().alias("order_count"),
            F.countDistinct("customer_id").alias("unique_customer_ids"),
        )
    )
    return g.select(
        "loyalty_type",
        "sales",
        ratio("sales", _all_groups("sales")).alias("pct_of_sales"),
        "order_count",
        ratio("sales", "order_count").alias("avg_order_value"),
        "unique_customer_ids",
    )


def weekday_profile(E: DataFrame, customer_type: str = RULES.retail) -> DataFrame:
    """Order counts, sales and AOV by weekday, as totals and per trading day.

    Two aggregation stages: per date, then per weekday. The mean of daily
    orders is rounded down to an integer; AOV is a ratio of sums.
    """
    days = (
        E.where((F.col("customer_type") == customer_type) & F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(_orders().alias("orders"), _sales().alias("sales"))
    )
    g = days.groupBy(
        weekday_number("order_date").alias("__dow"), weekday_name("order_date").alias("day_of_week")
    ).agg(
        F.sum("orders").alias("total_transaction_count"),
        F.count(F.lit(1)).alias("__days"),
        F.sum("sales").cast(SUM_MONEY).alias("total_sales"),
    )
    return g.orderBy("__dow").select(
        "day_of_week",
        "total_transaction_count",
        F.floor(F.col("total_transaction_count") / F.col("__days")).cast("bigint").alias("avg_daily_transactions"),
        "total_sales",
        ratio("total_sales", "__days").alias("avg_daily_sales"),
        ratio("total_sales", "total_transaction_count").alias("avg_order_value"),
    )


# --------------------------------------------------------- lifetime revenue


def _lifetime_lines(E: DataFrame, customer_type: str, excluded: Sequence[str], rules: StoreRules) -> DataFrame:
    keep = (
        (F.col("customer_type") == customer_type)
        & F.col("cohort_quarter").isNotNull()
        & (F.col("customer_id") != rules.anonymous_customer)
    )
    if excluded:
        keep = keep & ~F.col("customer_id").isin(list(excluded))
    return E.where(keep)


def lifetime_revenue(
    E: DataFrame,
    customer_type: str = RULES.retail,
    excluded: Sequence[str] = RULES.lifetime_excluded_customers,
    rules: StoreRules = RULES,
) -> DataFrame:
    """Average lifetime revenue per known customer of one type: one row,
    present even when no line qualifies."""
    g = _lifetime_lines(E, customer_type, excluded, rules).agg(
        F.countDistinct("customer_id").alias("unique_customer_count"), _sales().alias("cumulative_revenue")
    )
    return g.select(
        "unique_customer_count",
        "cumulative_revenue",
        ratio("cumulative_revenue", "unique_customer_count").alias("customer_revenue"),
    )


def lifetime_revenue_by_cohort(
    E: DataFrame,
    customer_type: str = RULES.retail,
    excluded: Sequence[str] = RULES.lifetime_excluded_customers,
    rules: StoreRules = RULES,
) -> DataFrame:
    """Average lifetime revenue per known customer for each cohort quarter."""
    g = (
        _lifetime_lines(E, customer_type, excluded, rules)
        .groupBy("cohort_quarter")
        .agg(F.countDistinct("customer_id").alias("customers_in_cohort"), _sales().alias("cohort_cumulative_revenue"))
    )
    return g.select(
        "cohort_quarter",
        "customers_in_cohort",
        "cohort_cumulative_revenue",
        ratio("cohort_cumulative_revenue", "customers_in_cohort").alias("customer_revenue"),
    )


def lifetime_revenue_retail(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    return lifetime_revenue(E, rules.retail, rules.lifetime_excluded_customers, rules)


def lifetime_revenue_retail_cohort(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    return lifetime_revenue_by_cohort(E, rules.retail, rules.lifetime_excluded_customers, rules)


def lifetime_revenue_wholesale(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    return lifetime_revenue(E, rules.wholesale, (), rules)


def lifetime_revenue_wholesale_cohort(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    return lifetime_revenue_by_cohort(E, rules.wholesale, (), rules)


EXPLORATION_REPORTS = {
    "annual_summary": annual_summary,
    "monthly_sales": monthly_sales,
    "top_months": top_months,
    "sales_growth": sales_growth,
    "moving_sales": moving_sales,
    "moving_sales_by_category": moving_sales_by_category,
    "category_share": category_share,
    "top_subcategories": top_subcategories,
    "top_products": top_products,
    "top_products_by_weight": top_products_by_weight,
    "monthly_aov": monthly_aov,
    "monthly_aov_retail": monthly_aov_retail,
    "customer_type_summary": customer_type_summary,
    "quarterly_type_mix": quarterly_type_mix,
    "loyalty_mix": loyalty_mix,
    "weekday_profile": weekday_profile,
    "daily_sales": daily_sales,
}

LIFETIME_REPORTS = {
    "lifetime_revenue_retail": lifetime_revenue_retail,
    "lifetime_revenue_retail_cohort": lifetime_revenue_retail_cohort,
    "lifetime_revenue_wholesale": lifetime_revenue_wholesale,
    "lifetime_revenue_wholesale_cohort": lifetime_revenue_wholesale_cohort,
}
