"""Withheld figures: checked by solving for them, and by publishing each in turn."""

import collections
import random

import numpy as np

from larder.plans import jobs
from larder.plans.disclosure import ALL, also_withheld
from tests.conftest import data_dir


def known(figures, withheld):
    """Withheld figures that follow from the published ones: those in the row space of the sums."""
    unknown = sorted(withheld)
    place = {figure: k for k, figure in enumerate(unknown)}
    sums = []
    for axis in (0, 1):
        for total in {figure[axis] for figure in figures}:
            row = np.zeros(len(unknown))
            for figure in unknown:
                if figure[axis] == total:
                    row[place[figure]] = -1 if figure[1 - axis] == ALL else 1
            sums.append(row)
    _, sizes, space = np.linalg.svd(np.array(sums).reshape(len(sums), len(unknown)))
    free = space[(sizes > 1e-9).sum() :]
    return {figure for figure in unknown if np.abs(free[:, place[figure]]).max(initial=0) < 1e-9}


def test_no_small_figure_follows_and_none_is_withheld_needlessly():
    rng = random.Random(3)
    for trial in range(300):
        buyers = collections.defaultdict(set)
        for _ in range(rng.choice([2, 8, 30, 60])):
            m, p, who = rng.randrange(6), rng.randrange(5), rng.choice([None, *range(rng.choice([2, 12]))])
            for figure in ((m, p), (m, ALL), (ALL, p), (ALL, ALL)):
                buyers[figure] |= {who} - {None}
        least = rng.choice([2, 4])
        small = {figure for figure, members in buyers.items() if 1 <= len(members) < least}
        added = also_withheld(small)
        assert added <= buyers.keys() - small and (small or not added)
        assert not small & known(buyers, small | added), (trial, small, added)
        for figure in added:
            assert small & known(buyers, (small | added) - {figure}), (trial, small, added, figure)


def test_published_figures_are_exact(spark):
    root = data_dir("odd")
    sales, members = collections.Counter(), collections.defaultdict(set)
    for r in jobs.stored_tables(spark, root)["enriched_lines"].where("order_date is not null").collect():
        month = (r.order_date.year, r.order_date.month)
        for figure in ((month, r.product_id), (month, None), (None, r.product_id), (None, None)):
            sales[figure] += r.sale_amount
            members[figure] |= {r.customer_id} - {"Unknown"}
    rows = jobs.publishable_sales(spark, root).collect()
    got = {(r.month and (r.month.year, r.month.month), r.product_id): r for r in rows}
    assert len(got) == len(rows) and got.keys() == sales.keys()
    for figure, r in got.items():
        assert r.withheld or r.sales == sales[figure]
        assert not r.withheld or r.sales is None
        assert r.withheld or not 1 <= len(members[figure]) < 5
    assert jobs.ds.publishable_sales(jobs.stored_tables(spark, root)["enriched_lines"].limit(0)).count() == 0
