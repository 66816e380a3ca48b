"""Both sales channels together, effects of renamings and of price changes, against plain recomputation."""

import collections
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from larder.plans import jobs, reports
from tests.conftest import data_dir

CENT = Decimal("0.01")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_change_effect(spark, scale):
    root = data_dir(scale)
    tables = jobs.stored_tables(spark, root)
    dates = {r.order_id: r.order_date for r in tables["orders"].collect() if r.order_date}
    lines = [(dates[r.order_id], r.order_id, r.product_id, r.quantity) for r in tables["lines"].collect() if r.order_id in dates]
    last = max(day for day, *_ in lines)
    history = collections.defaultdict(list)
    for r in jobs.product_price_history(spark, root).orderBy("product_id", "valid_from").collect():
        history[r.product_id].append((r.valid_from, r.valid_to or last, r.price))
    days, sold = collections.defaultdict(set), collections.defaultdict(list)
    for day, order, product, quantity in lines:
        days[day].add(order)
        sold[product].append((day, order, quantity))

    def bought(product, period):
        own = [(order, quantity) for day, order, quantity in sold[product] if period[0] <= day <= period[1]]
        every = sum(len(orders) for day, orders in days.items() if period[0] <= day <= period[1])
        orders = len({order for order, _ in own})
        return orders / every, sum(q for _, q in own) / orders

    expected = {}
    for product, periods in history.items():
        for old, new in zip(periods, periods[1:]):
            (a, b), (c, d) = bought(product, old), bought(product, new)
            expected[product, new[0]] = (old[2], new[2], a, c, b, d)
    rows = jobs.price_change_effect(spark, root).collect()
    got = {(r.product_id, r.changed_on): (r.old_price, r.new_price, r.old_share, r.new_share, r.old_quantity, r.new_quantity) for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys() and got
    for key, values in got.items():
        assert values[:2] == expected[key][:2] and values[2:] == pytest.approx(expected[key][2:]) and 0 < values[2] <= 1 and 0 < values[3] <= 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_both_channels(spark, scale):
    root = data_dir(scale)
    tables = jobs.stored_tables(spark, root)
    got = jobs.combine_sales_channels(spark, root).collect()
    store = {r.line_id: r for r in tables["enriched_lines"].collect()}
    orders = {r.order_id: r for r in jobs.normalize_sales_exports(spark, root).collect()}
    lines = spark.read.parquet(jobs.table_path(root, "register_exports"))
    stall = {r.line_id: r for r in jobs.rx.normalize(lines).lines.collect() if r.extended_price is not None}
    products = {r.product_id: r for r in tables["products"].collect()}
    by_channel = {name: {r.line_id: r for r in got if r.channel == name} for name in ("store", "stall")}
    assert len(got) == len(store) + len(stall) and by_channel["store"].keys() == store.keys() and by_channel["stall"].keys() == stall.keys()

    firsts, spent = {}, collections.Counter()
    for r in [*tables["orders"].collect(), *orders.values()]:
        if r.customer_id not in (None, "Unknown"):
            firsts[r.customer_id] = min(filter(None, (firsts.get(r.customer_id), r.order_date)), default=None)
    catalog = jobs._w(spark, root).catalog
    marked = {r.product_id for r in jobs.cust.wholesale_products(catalog.products_revised, catalog.subcategories_revised, catalog.categories_raw).collect()}
    for r in got:
        if r.product_id in marked and r.customer_id != "Unknown":
            spent[r.customer_id, r.product_id] += r.sale_amount
    wholesale = {customer for (customer, _), amount in spent.items() if amount > 75}
    for r in got:
        first = firsts.get(r.customer_id)
        cohort = None if r.customer_id == "Unknown" else f"{first.year}-Q{(first.month + 2) // 3}" if first else "AssignCohort"
        assert (r.customer_type, r.cohort_quarter) == ("Wholesale" if r.customer_id in wholesale else "Retail", cohort)
    for n, r in by_channel["store"].items():
        own = store[n]
        assert (r.order_id, r.order_date, r.customer_id, r.product_id, r.quantity, r.sale_amount, r.pounds_sold) == (
            own.order_id, own.order_date, own.customer_id, own.product_id, own.quantity, own.sale_amount, own.pounds_sold)
    for n, r in by_channel["stall"].items():
        own, order, product = stall[n], orders[stall[n].order_id], products.get(stall[n].product_id or 2000)
        amount, pounds = own.extended_price.quantize(CENT, ROUND_HALF_UP), None
        if product and product.pricing_type == "Each":
            pounds = Decimal(0)
        elif product and product.price_each:
            pounds = (amount / product.price_each).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert (r.order_id, r.order_date, r.customer_id, r.product_id, r.sale_amount, r.pounds_sold) == (
            own.order_id, order.order_date, order.customer_id or "Unknown", own.product_id or 2000, amount, pounds)
    # Without exports, what is left are the store's own lines with the types and cohorts they have there.
    none = jobs.rx.normalize(lines.limit(0))
    alone = jobs.ch.combine_sales_channels(tables["enriched_lines"], tables["orders"], tables["products"], none, catalog).collect()
    assert len(alone) == len(store)
    assert all((r.customer_type, r.cohort_quarter) == (store[r.line_id].customer_type, store[r.line_id].cohort_quarter) for r in alone)


def test_renamings_equal_reports_run_before_and_after(spark):
    """Every report is run in full with the names on either side of each entry, over a few products."""
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    sold = [(k, f"p{k % 50}", 1 + k % 14 if k % 9 else None, Decimal(7 * k % 61) + CENT * k) for k in range(60)]
    names = {s: f"s{s}" for s in range(1, 14)}  # 14 is on products, but is no subcategory
    rows = [(k, name, s, names.get(s), "c" if s in names and s < 12 else "d" if s in names else None, "PerPound" if k % 4 else "Each", amount, amount) for k, name, s, amount in sold]
    E = spark.createDataFrame(rows, "product_id long, product_name string, subcategory_id long, subcategory string, category string, pricing_type string, sale_amount decimal(8,2), pounds_sold decimal(10,4)")
    log = [(1, day(1), 3, "three"), (2, day(5), 3, "s4"), (3, day(5), 3, "s4"), (4, day(3), 5, "five"), (5, day(4), 5, "Five"), (6, day(4), 14, "x"), (7, day(9), None, "x")]
    log += [(8, day(9), 6, None), (9, day(2), 14, "y"), (10, day(8), 3, "three "), (11, day(7), 5, "five"), (12, day(0), 9, "s9"), (13, day(10), 9, "s10"), (14, day(11), 1, "only")]
    changes = spark.createDataFrame(log, "change_id long, changed_at timestamp, subcategory_id long, subcategory string")
    known = spark.createDataFrame([*names.items()], "subcategory_id long, subcategory string")
    rename = jobs.rn.subcategory_rename_history
    got = {(r.change_id, r.report): tuple(r)[2:] for r in rename(E, changes, known).collect()}

    entries = sorted((e for e in log if e[2] in names and e[3]), key=lambda e: (e[1], e[0]))
    current = names | {e[2]: e[3] for e in reversed(entries)}

    def run():
        held = spark.createDataFrame([*current.items()], "subcategory_id long, name string")
        renamed = E.join(held, "subcategory_id", "left").withColumn("subcategory", jobs.rp.F.col("name"))
        return {name: {tuple(r) for r in getattr(reports, name)(renamed).collect()} for name in ("top_subcategories", "top_products", "top_products_by_weight")}

    expected, before = {}, run()
    for change, _, s, name in entries:
        old, current[s] = current[s], name
        if old == name:
            continue
        after = run()
        for report, rows in after.items():
            if rows != before[report]:
                expected[change, report] = (s, old, name, len(before[report] - rows), len(rows - before[report]))
        before = after
    assert got == expected and len({change for change, _ in got}) > 3
    assert rename(E, changes.limit(0), known).count() == 0 and rename(E.limit(0), changes, known).count() == 0
