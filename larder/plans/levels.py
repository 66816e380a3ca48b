"""When a series moved to a new level: months divided into stretches with one mean each."""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import month_end

SCHEMA = "category string, first_month date, last_month date, level double"


def stretches(values: list[int]) -> list[tuple[int, int]]:
    """First and last place of each stretch of ``values``, at the least cost.

    The cost is the squared distance of all values from the mean of their stretch,
    plus a penalty for each stretch: the mean squared change from one value to the
    next, times the logarithm of their number. Of equal costs the fewest stretches
    win, then the earliest starts. Sums are exact, so that equal costs are equal.
    """
    n = len(values)
    changes = sum((b - a) ** 2 for a, b in zip(values, values[1:]))
    penalty = Fraction(math.log(n)) * Fraction(changes, n - 1) if n > 1 else Fraction(0)
    best: list[tuple[Fraction, int, tuple[int, ...]]] = [(Fraction(0), 0, ())]
    for end in range(1, n + 1):
        total = squares = 0
        options = []
        for start in range(end - 1, -1, -1):
            total, squares = total + values[start], squares + values[start] ** 2
            cost, count, starts = best[start]
            options.append((cost + penalty + squares - Fraction(total * total, end - start), count + 1, (*starts, start)))
        best.append(min(options))
    starts = best[n][2]
    return list(zip(starts, [s - 1 for s in starts[1:]] + [n - 1]))


def _of_category(months: pd.DataFrame) -> pd.DataFrame:
    cents = months.set_index(pd.PeriodIndex(months["month"], freq="M"))["cents"]
    every = pd.period_range(cents.index.min(), cents.index.max(), freq="M")
    values = [int(v) for v in cents.reindex(every, fill_value=0)]
    found = stretches(values)
    day = lambda k: every[k].end_time.date()
    rows = [(months["category"].iloc[0], day(a), day(b), sum(values[a : b + 1]) / (b + 1 - a) / 100) for a, b in found]
    return pd.DataFrame(rows, columns=["category", "first_month", "last_month", "level"])


def sales_level_shifts(E: DataFrame) -> DataFrame:
    """Stretches of months in which a category's monthly sales kept to one level.

    Months without lines between a category's first and last count as 0. Lines
    without a date or category are left out. Spark sums the months first, so that
    a category is never more rows than months.
    """
    dated = E.where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
    monthly = dated.groupBy("category", month_end("order_date").alias("month")).agg((F.sum("sale_amount") * 100).cast("bigint").alias("cents"))
    return monthly.groupBy("category").applyInPandas(_of_category, SCHEMA)
