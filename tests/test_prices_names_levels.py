"""Day prices, name variants and sales levels against plain recomputation."""

import collections
import datetime as dt
import itertools
import math
import random
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest

from larder.plans import jobs, levels, names
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pounds_at_day_price(spark, scale):
    root = data_dir(scale)
    tables = jobs.stored_tables(spark, root)
    dates = {r.order_id: r.order_date for r in tables["orders"].collect()}
    products = {r.product_id: r for r in tables["products"].collect()}
    history = collections.defaultdict(list)
    for r in jobs.product_price_history(spark, root).collect():
        history[r.product_id].append(r)
    got = jobs.pounds_at_day_price(spark, root).collect()
    lines = {r.line_id: r for r in tables["lines"].collect()}
    assert len(got) == len(lines)
    from_day = 0
    for row in got:
        line, product, day = lines[row.line_id], products.get(row.product_id), dates[lines[row.line_id].order_id]
        held = [p.price for p in history[row.product_id] if day and p.valid_from <= day and (p.valid_to is None or day <= p.valid_to)]
        price = held[0] if held else product and product.price_each
        pounds = None
        if product and product.pricing_type == "Each":
            pounds = Decimal(0)
        elif product and product.pricing_type == "PerPound" and price:
            pounds = (line.sale_amount / price).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert (row.product_id, row.day_price, row.pounds) == (line.product_id, price, pounds)
        from_day += bool(held)
    assert from_day > len(got) / 2


def _fold(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
    return " ".join(re.findall(r"[^\W_]+", plain))


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_name_variants_equal_all_pairs(spark):
    rng = random.Random(1)
    found = ["Café 12oz", "CAFE  12 oz", "cafe 12-oz", "cafe 21oz", "Tea", "tea", "Ten", "tan", "a", "b", "", "!", "xy", "Tea", "abab abab", "abababab", "ababab"]
    found += ["".join(rng.choices("abé 1", k=rng.randint(1, 9))) for _ in range(150)]
    rows = list(enumerate(found))
    got = {tuple(r) for r in names.product_name_variants(spark.createDataFrame(rows, "product_id long, product_name string")).collect()}
    expected = set()
    for (i, a), (j, b) in itertools.combinations(rows, 2):
        x, y = _fold(a), _fold(b)
        if a != b and re.findall(r"\d+", x) == re.findall(r"\d+", y) and _edits(x, y) <= 2:
            expected.add((i, j, _edits(x, y)))
    assert got == expected


def test_stretches_cost_least():
    rng = random.Random(2)
    for n in [1, 2, 3, 6, 8, 9] * 5:
        values = [rng.choice([0, 5, 100, 103]) for _ in range(n)]
        penalty = math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / max(n - 1, 1)

        def cost(starts):
            parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
            return round(sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + penalty * len(parts), 6)

        every = [(0, *rest) for k in range(n) for rest in itertools.combinations(range(1, n), k)]
        best = min(every, key=lambda starts: (cost(starts), len(starts), starts))
        assert tuple(a for a, _ in levels.stretches(values)) == best
        assert levels.stretches([2 * v for v in values]) == levels.stretches(values)


def test_levels_of_categories(spark):
    day = dt.date
    sold = [("a", day(2020, m, 3), 100 if m < 7 else 900) for m in range(1, 13) if m != 3] + [("a", None, 5), (None, day(2020, 1, 1), 5), ("b", day(2020, 2, 29), 7)]
    E = spark.createDataFrame(sold, "category string, order_date date, sale_amount int").selectExpr("category", "order_date", "cast(sale_amount as decimal(8,2)) as sale_amount")
    got = sorted(tuple(r) for r in levels.sales_level_shifts(E).collect())
    assert [r[:3] for r in got] == [("a", day(2020, 1, 31), day(2020, 6, 30)), ("a", day(2020, 7, 31), day(2020, 12, 31)), ("b", day(2020, 2, 29), day(2020, 2, 29))]
    assert [r[3] for r in got] == pytest.approx([500 / 6, 900, 7])
    assert levels.sales_level_shifts(E.limit(0)).count() == 0
