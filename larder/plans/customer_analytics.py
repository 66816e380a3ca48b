"""Customer analytics over the enriched sales lines: lifetime value,
cohorts, retention, RFM scores, lapsing and segments.

*Known* customers are all but the anonymous one. Per-customer metrics are
one aggregate over the fact (partial aggregation folds the heavy accounts
per task); everything after that runs on one row per customer, and any
ordering of the whole customer population uses the distributed exact rank
of ``larder.operators.ranking``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import month_end, months_between_calendar, ratio
from larder.operators.ranking import rank_below
from larder.plans.rules import StoreRules
from larder.session import cut_lineage

RULES = StoreRules()


def _known(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    return E.where(F.col("customer_id") != rules.anonymous_customer)


def customer_summary(E: DataFrame) -> DataFrame:
    """One row per customer in ``E`` (anonymous included) with its totals."""
    return E.groupBy("customer_id").agg(
        F.max("customer_type").alias("customer_type"),
        F.max("cohort_quarter").alias("cohort_quarter"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum("sale_amount").alias("revenue"),
    )


def latest_date(summary: DataFrame) -> F.Column:
    """The latest order date in the fact, as a scalar subquery."""
    return summary.agg(F.max("last_order_date")).scalar()


def customer_lifetime_revenue(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Lifetime revenue, orders, first and last purchase per known customer."""
    s = customer_summary(_known(E, rules))
    return s.select(
        "customer_id",
        "customer_type",
        "cohort_quarter",
        "first_order_date",
        "last_order_date",
        "order_count",
        "revenue",
        ratio("revenue", "order_count").alias("avg_order_value"),
    )


def cohort_sizes(customers: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Known customers per cohort month, with or without lines."""
    return (
        customers.where((F.col("customer_id") != rules.anonymous_customer) & F.col("cohort_month").isNotNull())
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )


def _cohort_activity(E: DataFrame, rules: StoreRules) -> DataFrame:
    return _known(E, rules).where(F.col("order_date").isNotNull() & F.col("cohort_month").isNotNull()).withColumn(
        "months_since", months_between_calendar("order_date", "cohort_month").cast("int")
    )


def cohort_retention_matrix(E: DataFrame, customers: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Share of each monthly cohort buying in each month since joining."""
    active = (
        _cohort_activity(E, rules)
        .groupBy("cohort_month", "months_since")
        .agg(F.countDistinct("customer_id").alias("active_customers"))
    )
    sizes = F.broadcast(cohort_sizes(customers, rules))
    return active.join(sizes, "cohort_month", "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
    )


def cohort_revenue_curve(E: DataFrame, customers: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Cumulative revenue per cohort member, month by month after joining."""
    monthly = _cohort_activity(E, rules).groupBy("cohort_month", "months_since").agg(
        F.sum("sale_amount").alias("revenue")
    )
    w = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    sizes = F.broadcast(cohort_sizes(customers, rules))
    curve = monthly.withColumn("cumulative_revenue", F.sum("revenue").over(w)).join(sizes, "cohort_month", "left")
    return curve.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "revenue",
        F.col("cumulative_revenue").cast("decimal(18,2)").alias("cumulative_revenue"),
        ratio("cumulative_revenue", "cohort_size").alias("cumulative_revenue_per_customer"),
    )


def repeat_purchase_rate(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Share of each cohort quarter's buying customers with two or more orders."""
    per_customer = (
        _known(E, rules)
        .where(F.col("cohort_quarter").isNotNull())
        .groupBy("cohort_quarter", "customer_id")
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    g = per_customer.groupBy("cohort_quarter").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col("orders") >= 2, 1).otherwise(0)).cast("bigint").alias("repeat_customers"),
    )
    return g.withColumn("repeat_rate", ratio("repeat_customers", "customers"))


def _score(below: str, n: F.Column) -> F.Column:
    """Quintile-like score 1..5 from the count of strictly smaller values."""
    return (F.lit(1) + F.floor(F.lit(5) * F.col(below) / n)).cast("int")


def customer_rfm(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Recency, frequency and monetary value with scores 1 to 5.

    For a metric over the n scored customers, a customer's score is
    ``1 + floor(5 * (rank - 1) / n)`` with ``rank - 1`` the number of
    customers with a strictly smaller value, so equal values score equally.
    Recency is reversed: recent buyers score high.
    """
    summary = customer_summary(E)
    as_of = latest_date(summary)
    scored = summary.where(
        (F.col("customer_id") != rules.anonymous_customer) & F.col("last_order_date").isNotNull()
    ).select(
        "customer_id",
        F.datediff(as_of, F.col("last_order_date")).alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    scored = cut_lineage(scored)
    n = scored.agg(F.count(F.lit(1))).scalar()
    ranked = rank_below(scored, "recency_days", "__r")
    ranked = rank_below(ranked, "frequency", "__f")
    ranked = rank_below(ranked, "monetary", "__m")
    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        (F.lit(6) - _score("__r", n)).alias("r_score"),
        _score("__f", n).alias("f_score"),
        _score("__m", n).alias("m_score"),
    )


def lapsed_customers(E: DataFrame, days: int = 90, rules: StoreRules = RULES) -> DataFrame:
    """Known customers with no purchase in more than ``days`` days."""
    summary = customer_summary(E)
    as_of = latest_date(summary)
    gap = F.datediff(as_of, F.col("last_order_date"))
    return summary.where(
        (F.col("customer_id") != rules.anonymous_customer) & F.col("last_order_date").isNotNull() & (gap > days)
    ).select(
        "customer_id",
        "customer_type",
        "last_order_date",
        gap.alias("days_since_last_order"),
        "order_count",
        "revenue",
    )


def customer_visits(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Distinct (customer, visit date) pairs of known customers.

    A customer's visits are bounded by the calendar, so the per-customer
    window that follows never holds more rows than days of trading.
    """
    return _known(E, rules).where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()


def days_between_orders(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Mean and longest gap between visits of each returning known customer."""
    visits = customer_visits(E, rules)
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = visits.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    g = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("order_date").alias("__first"),
        F.max("order_date").alias("__last"),
        F.max("gap").alias("max_gap_days"),
    )
    return g.where(F.col("visits") >= 2).select(
        "customer_id",
        "visits",
        ratio(F.datediff("__last", "__first"), F.col("visits") - 1).alias("mean_gap_days"),
        F.col("max_gap_days").cast("int"),
    )


def new_vs_returning_sales(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Each month's sales split into new members, returning members and
    anonymous shoppers."""
    month = month_end("order_date")
    known = F.col("customer_id") != rules.anonymous_customer
    new = known & (F.col("cohort_month") == month)
    returning = known & (F.col("cohort_month") < month)
    anon = ~known
    zero = F.lit(0).cast("decimal(18,2)")
    g = (
        E.where(F.col("order_date").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.coalesce(F.sum(F.when(new, F.col("sale_amount"))), zero).alias("new_sales"),
            F.coalesce(F.sum(F.when(returning, F.col("sale_amount"))), zero).alias("returning_sales"),
            F.coalesce(F.sum(F.when(anon, F.col("sale_amount"))), zero).alias("anonymous_sales"),
            F.countDistinct(F.when(new, F.col("customer_id"))).alias("new_customers"),
            F.countDistinct(F.when(returning, F.col("customer_id"))).alias("returning_customers"),
        )
    )
    parts = F.col("new_sales") + F.col("returning_sales") + F.col("anonymous_sales")
    return g.select(
        "month",
        "new_sales",
        "returning_sales",
        "anonymous_sales",
        ratio("anonymous_sales", parts).alias("anonymous_share"),
        "new_customers",
        "returning_customers",
    )


SEGMENT_RULES = (
    ("Champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("Loyal", "f_score >= 4 AND r_score >= 3"),
    ("Big spenders", "m_score >= 4 AND r_score >= 3"),
    ("New", "r_score >= 4 AND f_score <= 2"),
    ("At risk", "r_score <= 2 AND (f_score >= 3 OR m_score >= 3)"),
    ("Hibernating", "r_score <= 2"),
    ("Needs attention", "TRUE"),
)


def customer_segments(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Marketing segments from RFM scores and product mix.

    The segment is the first rule of ``SEGMENT_RULES`` a customer meets.
    Product mix adds the customer's main category, its share of their
    spend, and the share of their spend on weighed (bulk) products.
    """
    rfm = customer_rfm(E, rules)
    segment = None
    for name, cond in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(cond), F.lit(name)) if segment is None else F.when(F.expr(cond), F.lit(name)).otherwise(segment)
    known = _known(E, rules)
    by_category = known.groupBy("customer_id", "category").agg(F.sum("sale_amount").alias("__s"))
    mix = by_category.groupBy("customer_id").agg(
        F.max_by("category", F.struct(F.col("__s"), F.col("category"))).alias("main_category"),
        F.max("__s").alias("__top"),
        F.sum("__s").alias("__all"),
    )
    bulk = known.groupBy("customer_id").agg(
        F.sum(F.when(F.col("pricing_type") == "PerPound", F.col("sale_amount"))).alias("__bulk"),
        F.sum("sale_amount").alias("__spend"),
        F.max("customer_type").alias("customer_type"),
    )
    return (
        rfm.withColumn("segment", segment)
        .join(mix, "customer_id", "left")
        .join(bulk, "customer_id", "left")
        .select(
            "customer_id",
            "customer_type",
            "segment",
            "r_score",
            "f_score",
            "m_score",
            "recency_days",
            "frequency",
            "monetary",
            "main_category",
            ratio("__top", "__all").alias("main_category_share"),
            ratio("__bulk", "__spend").alias("bulk_share"),
        )
    )


def churn_risk_score(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Risk that a known customer has lapsed, from their own visit rhythm.

    Visits are modelled as a Poisson process at the customer's own mean gap
    (the median mean gap of returning customers for one-visit customers).
    ``churn_risk = 1 - exp(-days_since_last_visit / expected_gap_days)`` is
    the chance that an active customer would have visited in the silence
    observed; bands cut it at 0.5 and 0.8.
    """
    all_visits = E.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    as_of = all_visits.agg(F.max("order_date")).scalar()
    known = all_visits.where(F.col("customer_id") != rules.anonymous_customer)
    g = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("order_date").alias("first_visit"),
        F.max("order_date").alias("last_visit"),
    )
    g = g.withColumn(
        "own_gap", F.when(F.col("visits") >= 2, ratio(F.datediff("last_visit", "first_visit"), F.col("visits") - 1))
    )
    typical_gap = g.agg(F.percentile_approx("own_gap", 0.5, 10000)).scalar()
    types = _known(E, rules).groupBy("customer_id").agg(F.max("customer_type").alias("customer_type"))
    expected = F.greatest(F.coalesce(F.col("own_gap"), typical_gap), F.lit(1.0))
    since = F.datediff(as_of, F.col("last_visit"))
    risk = F.lit(1.0) - F.exp(-since.cast("double") / expected)
    return (
        g.join(types, "customer_id", "left")
        .select(
            "customer_id",
            "customer_type",
            "visits",
            "last_visit",
            since.alias("days_since_last_visit"),
            expected.alias("expected_gap_days"),
            risk.alias("churn_risk"),
        )
        .withColumn(
            "risk_band",
            F.when(F.col("churn_risk") >= 0.8, "high").when(F.col("churn_risk") >= 0.5, "medium").otherwise("low"),
        )
    )


def refill_reminders(
    E: DataFrame, least_days: int = 3, patience: float = 2.0, as_of: dt.date | None = None, rules: StoreRules = RULES
) -> DataFrame:
    """Members due to refill a product that they buy regularly.

    The usual gap is the mean time between the days on which a member bought the
    product. Members are due from one gap after their last purchase until
    ``patience`` gaps after it; a longer silence means that the habit has ended.
    With ``as_of``, lines dated later are left out; by default it is the latest day.
    """
    if as_of is not None:
        E = E.where(F.col("order_date") <= F.lit(as_of))
    today = F.lit(as_of) if as_of is not None else E.agg(F.max("order_date")).scalar()
    bought = _known(E, rules).where(
        (F.col("product_id") != rules.placeholder_product_id) & F.col("order_date").isNotNull() & (F.col("sale_amount") > 0)
    )
    habits = bought.groupBy("customer_id", "product_id").agg(
        F.countDistinct("order_date").alias("purchase_days"),
        F.max("order_date").alias("last_purchase"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("__span"),
    )
    habits = habits.where(F.col("purchase_days") >= least_days).select(
        "customer_id",
        "product_id",
        "purchase_days",
        "last_purchase",
        ratio("__span", F.col("purchase_days") - 1).alias("usual_gap_days"),
        F.datediff(today, "last_purchase").alias("days_since_last"),
    )
    return habits.where(F.col("days_since_last").between(F.col("usual_gap_days"), patience * F.col("usual_gap_days")))


def sales_change_drivers(E: DataFrame, rules: StoreRules = RULES) -> DataFrame:
    """Each year's change in sales, split by cause.

    Members lost and gained count with all their sales. For members who bought in
    both years, more or fewer visits count at last year's order value, and the
    change of order value counts for this year's visits. Every customer's year
    is compared with the next by counting it for both, so the fact is read once.
    """
    yearly = (
        E.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), "customer_id")
        .agg(F.sum("sale_amount").cast("double").alias("s"), F.countDistinct("order_id").alias("n"))
    )
    none = F.lit(0.0), F.lit(0).cast("bigint")

    def side(year: F.Column, now: tuple, before: tuple) -> F.Column:
        names = ("s", "n", "s0", "n0")
        return F.struct(year.alias("year"), *(c.alias(name) for name, c in zip(names, (*now, *before))))

    own = F.col("s"), F.col("n")
    both = yearly.select("customer_id", F.explode(F.array(side(F.col("year"), own, none), side(F.col("year") + 1, none, own))).alias("y"))
    pairs = both.groupBy("y.year", "customer_id").agg(*(F.sum(f"y.{c}").alias(c) for c in ("s", "n", "s0", "n0")))

    known = F.col("customer_id") != rules.anonymous_customer
    stayed = known & (F.col("n") > 0) & (F.col("n0") > 0)
    before = F.try_divide(F.col("s0"), F.col("n0"))
    drivers = {
        "lost": (known & (F.col("n") == 0), -F.col("s0")),
        "gained": (known & (F.col("n0") == 0), F.col("s")),
        "visits": (stayed, (F.col("n") - F.col("n0")) * before),
        "order_value": (stayed, F.col("s") - F.col("n") * before),
        "anonymous": (~known, F.col("s") - F.col("s0")),
    }
    parts = [
        F.struct(
            F.lit(name).alias("driver"),
            F.coalesce(F.sum(F.when(covered, change)), F.lit(0.0)).alias("change"),
            F.count_if(covered & known).alias("customers"),
        )
        for name, (covered, change) in drivers.items()
    ]
    years = pairs.groupBy("year").agg(F.sum("n").alias("n"), F.sum("n0").alias("n0"), F.array(*parts).alias("parts"))
    return years.where("n > 0 and n0 > 0").select("year", F.inline("parts"))
