"""Recommendations and forecasts against what members bought afterwards, and against plain recomputation."""

import collections
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.plans import jobs, retention
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sales(spark):
    tables = jobs.stored_tables(spark, data_dir("sf0.1"))
    return tables["enriched_lines"], tables["products"]


def test_recommendations_are_allowed_complete_and_better_than_chance(spark, sales):
    E, products = sales
    active = {r.product_id for r in products.where("active").collect()} - {2000}
    owned, later = collections.defaultdict(set), collections.defaultdict(set)
    until = E.agg(F.max("order_date")).first()[0] - dt.timedelta(days=60)
    for row in E.where("order_date is not null").select("customer_id", "product_id", "order_date").distinct().collect():
        (owned if row.order_date <= until else later)[row.customer_id].add(row.product_id)
    sold = set().union(*owned.values()) & active
    got = collections.defaultdict(dict)
    for row in retention.product_recommendations(E, products).collect():
        got[row.customer_id][row["rank"]] = row.product_id
    owned.pop("Unknown")
    assert got.keys() == {c for c in owned if sold - owned[c]}
    hits = chance = 0
    for customer, ranked in got.items():
        allowed = sold - owned[customer]
        assert sorted(ranked) == list(range(1, min(5, len(allowed)) + 1))
        assert len({*ranked.values()}) == len(ranked) and {*ranked.values()} <= allowed
        hits += len({*ranked.values()} & later[customer])
        chance += len(ranked) * len(allowed & later[customer]) / len(allowed)
    print("hits", hits, "by chance", chance)
    assert hits >= 2 * chance


def test_products_of_like_members_come_first(spark):
    day = dt.date(2020, 1, 1)
    rows = [(f"a{n}", p) for n in range(40) for p in (1, 2, 3)] + [(f"b{n}", p) for n in range(60) for p in (4, 5, 6)]
    rows += [("new", 1), ("all", 1), *(("all", p) for p in range(2, 8)), ("Unknown", 7), ("Unknown", 8)]
    E = spark.createDataFrame([(c, p, day) for c, p in rows] + [("new", 2, None), ("new", 3, dt.date(2020, 2, 1)), ("late", 1, dt.date(2020, 2, 1))], "customer_id string, product_id long, order_date date")
    products = spark.createDataFrame([(p, p != 8) for p in range(1, 10)] + [(2000, True)], "product_id long, active boolean")
    got = collections.defaultdict(list)
    for row in sorted(retention.product_recommendations(E, products, n=3, as_of=day).collect()):
        got[row.customer_id].append(row.product_id)
    assert got["new"] == [2, 3, 4] and got["a0"] == [4, 5, 6] and got["b0"] == [1, 2, 3]
    assert "all" not in got and "late" not in got and "Unknown" not in got


def test_value_forecast_meets_later_sales(spark, sales):
    E, _ = sales
    until = E.agg(F.max("order_date")).first()[0] - dt.timedelta(days=180)
    actual = collections.defaultdict(float)
    for row in E.where(F.col("order_date") > until).groupBy("customer_id").agg(F.sum("sale_amount").alias("s")).collect():
        actual[row.customer_id] = float(row.s)
    before = {r.customer_id: r.s for r in E.where((F.col("order_date") <= until) & (F.col("customer_id") != "Unknown")).groupBy("customer_id").agg(F.sum("sale_amount").alias("s")).collect()}
    rows = retention.customer_value_forecast(E).collect()
    assert {r.customer_id: r.revenue_to_date for r in rows} == before and len(rows) == len(before)
    assert all(math.isfinite(r.expected_revenue) for r in rows)
    spent, forecast = sum(actual[r.customer_id] for r in rows), sum(r.expected_revenue for r in rows)
    best = sorted(rows, key=lambda r: -r.expected_revenue)[: len(rows) // 10]
    print("members", len(rows), "forecast", forecast, "spent", spent, "tenth", sum(actual[r.customer_id] for r in best) / len(best) / (spent / len(rows)))
    assert abs(forecast - spent) <= 0.25 * spent
    assert sum(actual[r.customer_id] for r in best) / len(best) >= 2 * spent / len(rows)
    cut = retention.customer_value_forecast(E.where(F.col("order_date") <= until), as_of=until)
    assert sorted(cut.collect()) == sorted(rows)


def test_the_buying_model_recovers_how_members_behave():
    """Members drawn from the model itself; forecasts are compared with their later periods."""
    rng, of, ahead = np.random.default_rng(1), 20, 6
    buy, leave = rng.beta(1.2, 3, 30_000), rng.beta(0.8, 12, 30_000)
    there = rng.geometric(leave)[:, None] > np.arange(1, of + ahead + 1)
    bought = there & (rng.random((30_000, of + ahead)) < buy[:, None])
    times, last = bought[:, :of].sum(1), (bought[:, :of] * np.arange(1, of + 1)).max(1)
    cells, group, members = np.unique(np.stack([times, last]), axis=1, return_inverse=True, return_counts=True)
    periods = np.full(cells.shape[1], of)
    model = retention.fit_buying(*cells, periods, members.astype(float), ahead)
    every = np.array([(x, last) for last in range(1, of + 1) for x in range(1, last + 1)] + [(0, 0)]).T
    ways = [math.comb(last - 1, x - 1) if x else 1 for x, last in every.T]
    assert abs(ways @ model.likelihood(*every, np.full(every.shape[1], of)) - 1) < 1e-9
    expected, later = model.expected(*cells, periods, ahead), np.bincount(group.ravel(), bought[:, of:].sum(1)) / members
    assert abs(members @ expected - members @ later) < 0.03 * (members @ later)
    large = members > 300
    assert abs(expected - later)[large].max() < 0.3


def test_no_members(spark):
    E = spark.createDataFrame([("Unknown", 1, dt.date(2020, 1, 1), 1)], "customer_id string, product_id long, order_date date, sale_amount int").withColumn("sale_amount", F.col("sale_amount").cast("decimal(8,2)"))
    products = spark.createDataFrame([(1, True)], "product_id long, active boolean")
    for sold in (E, E.limit(0)):
        assert retention.product_recommendations(sold, products).count() == 0
        assert retention.customer_value_forecast(sold).count() == 0
