"""Approximate reports stay within their stated error of the exact answer,
and the exact analytics without reference SQL agree with brute force."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from larder.functions import month_end
from larder.operators.ranking import rank_below
from larder.plans import jobs
from larder.plans.forecast import forecast


@pytest.fixture(scope="module")
def E(spark, sf001):
    return jobs.enrich_sales_lines(spark, sf001)


def test_approx_monthly_customers(spark, sf001, E):
    exact = {
        r.month: r.n
        for r in E.where(F.col("order_date").isNotNull())
        .groupBy(month_end("order_date").alias("month"))
        .agg(F.countDistinct(F.when(F.col("customer_id") != "Unknown", F.col("customer_id"))).alias("n"))
        .collect()
    }
    approx = {r.month: r.customers_estimate for r in jobs.approx_monthly_customers(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, month


def test_approx_order_value_quantiles(spark, sf001, E):
    values = (
        E.where(F.col("order_date").isNotNull())
        .groupBy("order_id", month_end("order_date").alias("month"))
        .agg(F.sum("sale_amount").cast("double").alias("v"))
        .toPandas()
    )
    result = {r.month: r for r in jobs.approx_order_value_quantiles(spark, sf001).collect()}
    for month, group in values.groupby("month"):
        ordered = sorted(group["v"])
        n = len(ordered)
        r = result[month]
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in ordered if x < v)
            hi = sum(1 for x in ordered if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (month, q)


def test_approx_top_products(spark, sf001, E):
    counts = {r.product_id: r.n for r in E.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r.product_id: r.line_count_estimate for r in jobs.approx_top_products(spark, sf001).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.005 * n


def test_frequent_itemsets_brute_force(spark, sf001, E):
    baskets = [
        set(r.items)
        for r in E.groupBy("order_id")
        .agg(F.collect_set(F.when(F.col("product_id") != 2000, F.col("product_id"))).alias("items"))
        .collect()
    ]
    n = len(baskets)
    threshold = 0.01
    frequent = {}
    level = [frozenset([i]) for i in set().union(*baskets)]
    while level:
        kept = {}
        for s in level:
            c = sum(1 for b in baskets if s <= b)
            if c / n >= threshold:
                kept[s] = c
        frequent.update(kept)
        keys = list(kept)
        level = list({a | b for a, b in itertools.combinations(keys, 2) if len(a | b) == len(a) + 1})
    got = {frozenset(r.items): (r.order_count, r.size, r.support) for r in jobs.frequent_itemsets(spark, sf001).collect()}
    assert got.keys() == frequent.keys()
    for s, (count, size, support) in got.items():
        assert count == frequent[s] and size == len(s) and math.isclose(support, count / n)


def test_rank_below_matches_brute_force(spark):
    values = [5, 3, None, 3, 9, 1, 5, 5, 7, None, 2, 3] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.below for r in rank_below(df, "v", "below", buckets=4).collect()}
    for i, v in enumerate(values):
        expected = None if v is None else sum(1 for x in values if x is not None and x < v)
        assert got[i] == expected


def test_customer_rfm_scores_in_range(spark, sf001):
    rows = jobs.customer_rfm(spark, sf001).collect()
    assert rows and all(1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5 for r in rows)


def test_segments_and_churn_cover_known_customers(spark, sf001):
    rfm = {r.customer_id for r in jobs.customer_rfm(spark, sf001).collect()}
    seg = jobs.customer_segments(spark, sf001).collect()
    assert {r.customer_id for r in seg} == rfm and all(r.segment for r in seg)
    churn = jobs.churn_risk_score(spark, sf001).collect()
    assert {r.customer_id for r in churn} == rfm
    assert all(0.0 <= r.churn_risk <= 1.0 for r in churn)


def test_sales_forecast_shape(spark, sf001):
    rows = jobs.sales_forecast(spark, sf001).collect()
    series = {r.series for r in rows}
    assert "All" in series
    for s in series:
        assert sum(1 for r in rows if r.series == s) == 6
    assert all(r.lower_sales <= r.forecast_sales <= r.upper_sales for r in rows)


def test_forecast_predicts_held_out_months_at_every_length(spark):
    """A known level, trend and December peak, cut after each number of months."""
    months = [(2017 + k // 12, k % 12 + 1) for k in range(60)]
    sales = [1000 + 5 * k + (300 if month == 12 else 0) for k, (_, month) in enumerate(months)]
    lengths = range(1, 55)
    rows = [(str(n), f"{y}-{m:02}-01", float(v)) for n in lengths for (y, m), v in list(zip(months, sales))[:n]]
    history = spark.createDataFrame(rows, "series string, month string, sales double").selectExpr("series", "last_day(month) AS month", "sales")
    found = {n: [] for n in lengths}
    for r in forecast(history).orderBy("series", "month").collect():
        found[int(r.series)].append((r.month.year, r.month.month, r.forecast_sales))
        assert r.lower_sales <= r.forecast_sales <= r.upper_sales
    errors = {}
    for n, ahead in found.items():
        assert [(y, m) for y, m, _ in ahead] == months[n : n + 6]
        errors[n] = max(abs(f - v) / v for (_, _, f), v in zip(ahead, sales[n:]))
    assert max(errors.values()) < 0.35
    assert max(errors[n] for n in lengths if n >= 36) < 0.08
