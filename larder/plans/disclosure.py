"""Monthly product sales that can be published without giving away what a few members bought.

A figure with few buyers is withheld. It could still be worked out if it were the only
unknown of a total, so others are withheld with it. Draw every withheld figure as a line
between its month and its product, with one more point on either side for the totals:
a figure can be worked out exactly if its line is a bridge, that is, lies on no circle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import SUM_MONEY, month_end
from larder.operators.cubes import cube_by_member
from larder.operators.rows import parts_for
from larder.plans.rules import StoreRules
from larder.session import cut_lineage

#: Stands for "all months" and "all products".
ALL = -1
ALL_MONTHS, ALL_PRODUCTS = ("month", ALL), ("product", ALL)
Figure = tuple[int, int]


def bridges(figures: Iterable[Figure]) -> tuple[set[Figure], dict[Hashable, int]]:
    """Figures that lie on no circle, and for each point the part that it is in once these are cut."""
    near = defaultdict(list)
    for month, product in figures:
        near["month", month].append(("product", product))
        near["product", product].append(("month", month))
    seen, lowest, part, cut = {}, {}, {}, set()
    for root in near:
        if root in seen:
            continue
        seen[root] = lowest[root] = len(seen)
        path, open_points = [(root, None, iter(near[root]))], [root]
        while path:
            point, came_from, rest = path[-1]
            following = next((other for other in rest if other != came_from), None)
            if following in seen:
                lowest[point] = min(lowest[point], seen[following])
            elif following:
                seen[following] = lowest[following] = len(seen)
                path.append((following, point, iter(near[following])))
                open_points.append(following)
            else:
                path.pop()
                if came_from:
                    lowest[came_from] = min(lowest[came_from], lowest[point])
                if lowest[point] == seen[point]:  # nothing leads back past this point
                    while part.get(point) is None:
                        part[open_points.pop()] = seen[point]
                    if came_from:
                        cut.add((point[1], came_from[1]) if point[0] == "month" else (came_from[1], point[1]))
    return cut, part


def also_withheld(small: set[Figure]) -> set[Figure]:
    """Totals to withhold so that no ``small`` figure can be worked out; each of them is needed for that.

    ``small`` are pairs of month and product, with ``ALL`` for totals. Parts of the drawing
    that hang on a single bridge get a total of their own, which closes a circle.
    """
    everything = (ALL, ALL)
    cut, part = bridges(small | {everything})
    ends = defaultdict(int)
    for month, product in cut:
        ends[part["month", month]] += 1
        ends[part["product", product]] += 1
    members = defaultdict(list)
    for point in sorted(part):
        members[part[point]].append((point[1], ALL) if point[0] == "month" else (ALL, point[1]))
    hubs = {part[ALL_MONTHS], part[ALL_PRODUCTS]}
    added = {next(total for total in members[p] if total not in small) for p, n in ends.items() if n == 1 and p not in hubs}
    if everything not in small and bridges(small | added)[0] & small:
        added.add(everything)
    return added


def publishable_sales(E: DataFrame, least: int = 5, rules: StoreRules = StoreRules()) -> DataFrame:
    """Sales per month and product, with all totals, and which of them are ``withheld``.

    Figures that name fewer than ``least`` members, but at least one, are withheld, and
    as many totals as that takes. Undated lines are left out.
    """
    named = F.when(F.col("customer_id") != rules.anonymous_customer, F.col("customer_id"))
    bought = E.where("order_date is not null").select(month_end("order_date").alias("month"), "product_id", named.alias("member"), "sale_amount")
    keys = ["month", "product_id", "member"]
    if parts := parts_for(E.sparkSession, E.count()):
        bought = bought.repartition(*parts, *keys)
    cells = cut_lineage(bought.groupBy(*keys).agg(F.sum("sale_amount").alias("sales")))
    figures = cube_by_member(cells, ["month", "product_id"], {"sales": "sales"}, "member", cells.count())
    figures = figures.withColumn("sales", F.col("sales").cast(SUM_MONEY)).withColumnRenamed("left_out", "level")
    # Months are counted, so that a figure is a pair of numbers.
    month = F.when(F.col("level") < 2, F.year("month") * 12 + F.month("month")).otherwise(ALL).cast("bigint")
    product = F.when(F.col("level") % 2 == 0, F.col("product_id")).otherwise(ALL).cast("bigint")
    small = F.col("members").between(1, least - 1).alias("small")
    figures = figures.where("level < 3 or sales is not null").select("month", "product_id", "sales", small, month.alias("m"), product.alias("p"))
    figures = cut_lineage(figures)

    def others(small: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(sorted(also_withheld(set(zip(small.m.tolist(), small.p.tolist())))), columns=["m", "p"], dtype="int64")

    # One row for each month and product at most, however many sales there are.
    added = figures.where("small").select("m", "p").groupBy().applyInPandas(others, "m bigint, p bigint").withColumn("added", F.lit(True))
    withheld = F.col("small") | F.coalesce("added", F.lit(False))
    return figures.join(added, ["m", "p"], "left").select("month", "product_id", withheld.alias("withheld"), F.when(~withheld, F.col("sales")).alias("sales"))
