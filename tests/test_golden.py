"""The warehouse build and reports on a small hand-worked store.

The rows are made up for the test. They cover a NULL order number, an
orphan line, a NULL amount, a line without a product, a customer spending
exactly the wholesale threshold, an order on the cutover day, an order with
no lines and an anonymous sale.
"""

from decimal import Decimal as D

import datetime as dt
import pytest

from larder.plans import reports as rp
from larder.plans.rules import StoreRules
from larder.plans.warehouse import build_warehouse_frames
from larder.sources.extracts import RawTables
from larder.sources.schemas import RAW_SCHEMAS


def _rows(spark, name, rows, columns):
    schema = RAW_SCHEMAS[name]
    full = [tuple(r[columns.index(f.name)] if f.name in columns else None for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def store(spark):
    ts = dt.datetime(2021, 1, 1)
    raw = RawTables(
        categories=_rows(spark, "categories", [(1, "Accessories"), (3, "Grocery"), (6, "Whls_Grocery")],
                         ["category_id", "category"]),
        subcategories=_rows(spark, "subcategories",
                            [(1, "Dry goods", 3), (2, "Bulk", 6), (3, "Jars", 1), (26, "Misc", 3)],
                            ["subcategory_id", "subcategory", "category_id"]),
        products=_rows(spark, "products",
                       [(1, "Almonds", 1, 10.00, True), (2, "whls Oats", 2, 40.00, True),
                        (3, "Jar", 3, 5.00, True), (4, "Rice", 1, 3.00, True)],
                       ["product_id", "product_name", "subcategory_id", "price_each", "active"]),
        store_locations=_rows(spark, "store_locations", [(1, "Site one", 800), (2, "Site two", 1200)],
                              ["location_id", "location_name", "sqft"]),
        order_headers=_rows(spark, "order_headers", [
            (1, "A", dt.date(2021, 1, 4), "09:30:00", ts),
            (2, None, dt.date(2021, 1, 4), "10:00:00", ts),
            (3, "B", dt.date(2021, 1, 11), "11:00:00", ts),
            (4, "C", dt.date(2021, 3, 31), "12:00:00", ts),
            (5, "C", dt.date(2021, 9, 19), "23:59:59", ts),
            (6, "A", dt.date(2021, 9, 20), "00:00:00", ts),
            (7, "D", dt.date(2021, 10, 1), "13:00:00", ts),
            (None, "E", dt.date(2021, 1, 5), "14:00:00", ts),
        ], ["order_id", "customer_id", "order_date", "order_time", "synced_at"]),
        order_lines=_rows(spark, "order_lines", [
            (1, 1, 1, 25.00), (2, 1, 3, 5.00), (3, 2, 4, 10.00), (4, 3, 2, 80.00), (5, 4, 2, 40.00),
            (6, 5, 2, 35.00), (7, 6, None, 4.00), (8, 6, 1, None), (9, 44, 1, 9.00), (10, None, 1, 7.00),
        ], ["line_id", "order_id", "product_id", "total_price"]),
    )
    w = build_warehouse_frames(raw, StoreRules())
    return w, w.enriched_lines()


def test_clean_lines(store):
    w, E = store
    assert sorted(r.line_id for r in E.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_customer_types(store):
    w, _ = store
    types = {r.customer_id: r.customer_type for r in w.customers.collect()}
    assert types == {"A": "Retail", "B": "Wholesale", "C": "Retail", "D": "Retail", "Unknown": "Retail"}


def test_pounds(store):
    _, E = store
    pounds = {r.line_id: r.pounds_sold for r in E.collect()}
    assert pounds == {1: D("2.5000"), 2: D("0.0000"), 3: D("3.3333"), 4: D("0.0000"), 5: D("0.0000"),
                      6: D("0.0000"), 7: D("0.0000")}


def test_locations(store):
    w, _ = store
    sites = {r.order_id: r.location_id for r in w.orders.collect()}
    assert sites == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 2}


def test_cohorts(store):
    w, _ = store
    cohorts = {r.customer_id: r.cohort_quarter for r in w.customers.collect()}
    assert cohorts == {"A": "2021-Q1", "B": "2021-Q1", "C": "2021-Q1", "D": "2021-Q4", "Unknown": None}


def test_annual_summary(store):
    _, E = store
    rows = {r.is_total: r for r in rp.annual_summary(E).collect()}
    for r in rows.values():
        assert (r.sales, r.pounds_sold, r.transaction_count) == (D("199.00"), D("5.8333"), 6)
        assert (r.known_customer_count, r.unique_product_count, r.transaction_line_count) == (4, 5, 7)
        assert r.avg_order_value == pytest.approx(33.166667, abs=1e-6)
    assert rows[False].year == 2021 and rows[True].year is None


def test_sales_per_sqft(store):
    w, E = store
    rows = {r.location_id: r for r in rp.sales_per_sqft(E, w.locations).collect()}
    assert (rows[1].sales, rows[1].days_in_period) == (D("195.00"), 259)
    assert rows[1].annualized_sales == pytest.approx(274.806950, abs=1e-6)
    assert rows[1].sales_per_sqft == pytest.approx(0.343509, abs=1e-6)
    assert (rows[2].sales, rows[2].days_in_period, rows[2].annualized_sales) == (D("4.00"), 1, 1460.0)
    assert rows[2].sales_per_sqft == pytest.approx(1.216667, abs=1e-6)


def test_monthly_sales_and_growth(store):
    _, E = store
    months = sorted((r.transaction_month, r.sales, r.avg_daily_sales) for r in rp.monthly_sales(E).collect())
    assert [m[1:] for m in months] == [(D("120.00"), D("3.87")), (D("40.00"), D("1.29")), (D("39.00"), D("1.30"))]
    growth = sorted(rp.sales_growth(E).collect(), key=lambda r: r.transaction_month)
    assert [r.sales_pct_chg_mom for r in growth] == [None, -0.6667, -0.025]
    assert all(r.sales_pct_chg_yoy is None for r in growth)
    moving = sorted(rp.moving_sales(E).collect(), key=lambda r: r.transaction_month)
    assert [round(r.moving_three_month_avg_sales, 6) for r in moving] == [120.0, 80.0, 66.333333]


def test_quarterly_type_mix(store):
    _, E = store
    q = {(r.yr, r.qtr): r for r in rp.quarterly_type_mix(E).collect()}
    assert (q[(2021, 1)].retail_sales, q[(2021, 1)].wholesale_sales, q[(2021, 1)].total_sales) == (
        D("80.00"), D("80.00"), D("160.00"))
    assert q[(2021, 3)].retail_sales == D("39.00")
    assert q[(2021, 3)].wholesale_sales is None and q[(2021, 3)].total_sales is None
    assert q[(2021, 3)].retail_pct is None


def test_weekday_profile(store):
    _, E = store
    monday = [r for r in rp.weekday_profile(E).collect() if r.day_of_week == "Monday"][0]
    assert (monday.total_transaction_count, monday.avg_daily_transactions, monday.total_sales) == (3, 1, D("44.00"))
    assert monday.avg_daily_sales == pytest.approx(22.0)
    assert monday.avg_order_value == pytest.approx(14.666667, abs=1e-6)


def test_lifetime_revenue(store):
    _, E = store
    retail = rp.lifetime_revenue(E, "Retail", ()).collect()[0]
    assert (retail.unique_customer_count, retail.cumulative_revenue, retail.customer_revenue) == (2, D("109.00"), 54.5)
    wholesale = rp.lifetime_revenue_wholesale(E).collect()[0]
    assert (wholesale.unique_customer_count, wholesale.cumulative_revenue, wholesale.customer_revenue) == (
        1, D("80.00"), 80.0)


def test_lifetime_revenue_without_lines(store):
    _, E = store
    row = rp.lifetime_revenue(E.where("false"), "Retail", ()).collect()
    assert len(row) == 1 and row[0].unique_customer_count == 0 and row[0].cumulative_revenue is None
