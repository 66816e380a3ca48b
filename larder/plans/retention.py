"""Member retention: what members are likely to buy next, and how much they will spend."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import SUM_MONEY
from larder.operators.baskets import pair_counts
from larder.operators.joins import broadcast_if, row_count_at_most
from larder.operators.ranking import top_k_per_group
from larder.operators.rows import parts_for
from larder.plans.rules import StoreRules
from larder.session import cut_lineage

RULES = StoreRules()


def _until(E: DataFrame, days: int, as_of: dt.date | None) -> Column:
    """``as_of``, or the day ``days`` before the latest order."""
    return F.lit(as_of) if as_of is not None else F.date_sub(E.agg(F.max("order_date")).scalar(), days)


def product_recommendations(
    E: DataFrame,
    products: DataFrame,
    n: int = 5,
    days: int = 60,
    as_of: dt.date | None = None,
    similar: int = 20,
    caution: float = 20.0,
    rules: StoreRules = RULES,
) -> DataFrame:
    """The ``n`` active products, new to each member, that they will most likely buy.

    Products are linked if members who have one own the other more often than
    members do in general. A member's score for a product is its share of all
    members plus what the member's own products add to that, each through its
    ``similar`` strongest links. ``caution`` members without a preference are added
    to every product's buyers, so that a few of them prove little. Products without
    a link can't outdo the most popular ones, so only those are scored besides.

    Lines after ``as_of`` (by default ``days`` before the latest order) and undated
    lines play no part.
    """
    lines = E.where(F.col("order_date") <= _until(E, days, as_of))
    owned = cut_lineage(lines.where(F.col("product_id").isNotNull()).select("customer_id", "product_id").distinct())
    # A member's products lead to several times as many others, which are added up where they are.
    parts = parts_for(E.sparkSession, 4 * owned.count())
    known = owned.where(F.col("customer_id") != rules.anonymous_customer).repartition(*parts, "customer_id")
    members = known.agg(F.count_distinct("customer_id")).scalar()
    offered = products.where(F.col("active") & (F.col("product_id") != rules.placeholder_product_id)).select("product_id", F.lit(True).alias("offered"))
    # One row per product sold.
    items = cut_lineage(
        owned.groupBy("product_id").agg(F.count_if(F.col("customer_id") != rules.anonymous_customer).alias("buyers"))
        .join(offered, "product_id", "left")
        .withColumn("reach", F.coalesce(F.try_divide(F.col("buyers"), members), F.lit(0.0)))
    )
    small = row_count_at_most(items, rules.broadcast_row_limit)

    pairs = pair_counts(known, broadcast_if(items.where("buyers > 1"), small), order_col="customer_id")
    side = lambda own, other: F.struct(F.col(own).alias("product_id"), F.col(other).alias("other"), "pair_orders")
    both = pairs.select(F.inline(F.array(side("product_a", "product_b"), side("product_b", "product_a"))))
    others = items.where("offered").select(F.col("product_id").alias("other"), F.col("reach").alias("other_reach"))
    gain = (F.col("pair_orders") - F.col("buyers") * F.col("other_reach")) / (F.col("buyers") + caution)
    links = both.join(items.select("product_id", "buyers"), "product_id").join(others, "other").select("product_id", "other", gain.alias("gain"))
    links = top_k_per_group(links.where("gain > 0"), similar, ["product_id"], [F.col("gain").desc(), F.col("other")]).drop("rank")
    links = cut_lineage(links)
    links = broadcast_if(links, row_count_at_most(links, rules.broadcast_row_limit))
    linked = known.join(links, "product_id").groupBy("customer_id", F.col("other").alias("product_id")).agg(F.sum("gain").alias("gain"))

    by_reach = items.where("offered").agg(F.transform(F.array_sort(F.collect_list(F.struct(-F.col("reach"), "product_id"))), lambda p: p.product_id)).scalar()
    baskets = known.groupBy("customer_id").agg(F.collect_list("product_id").alias("own"), F.count("*").alias("size"))
    # Of the first products by reach, a member has as many as they own at most.
    first = F.slice(F.array_except(F.slice(by_reach, F.lit(1), (F.col("size") + n).cast("int")), "own"), 1, n)
    popular = baskets.select("customer_id", F.explode(first).alias("product_id"), F.lit(0.0).alias("gain"))

    candidates = linked.unionByName(popular).withColumn("owned", F.lit(False)).unionByName(known.select("*", F.lit(0.0).alias("gain"), F.lit(True).alias("owned")))
    candidates = candidates.repartition(*parts, "customer_id").groupBy("customer_id", "product_id").agg(F.sum("gain").alias("gain"), F.bool_or("owned").alias("owned"))
    fresh = candidates.where(~F.col("owned")).drop("owned")
    scored = fresh.join(broadcast_if(items.select("product_id", "reach"), small), "product_id").join(baskets.select("customer_id", "size"), "customer_id")
    order = [(F.col("reach") + F.col("gain") / F.col("size")).desc(), F.col("product_id")]
    return top_k_per_group(scored, n, ["customer_id"], order).select("customer_id", F.col("rank").cast("int"), "product_id")


class BuyingModel:
    """How often members buy, and when they stop.

    In each period a member stays with the same chance each time, and those who
    stayed buy with a chance of their own. Both chances differ between members as
    two beta distributions say, whose four parameters are fitted to counts.
    """

    def __init__(self, shapes: np.ndarray, longest: int):
        buy, skip, leave, stay = shapes
        rising = lambda start: np.concatenate([[0.0], np.cumsum(np.log(start + np.arange(longest + 1)))])
        self.parts = [rising(s) for s in (buy, skip, buy + skip, leave, stay, leave + stay)]

    def bought(self, times: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Chance of one series with purchases in so many periods of those given."""
        buy, skip, all_, *_ = self.parts
        return np.exp(buy[times] + skip[of - times] - all_[of])

    def stayed(self, periods: np.ndarray, left: int = 0) -> np.ndarray:
        """Chance to stay for so many periods, and with ``left`` = 1 to leave after them."""
        *_, leave, stay, all_ = self.parts
        return np.exp(leave[left] + stay[periods] - all_[periods + left])

    def likelihood(self, times: np.ndarray, last: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Chance of purchases in ``times`` of ``of`` periods after the first, the last of them in period ``last``."""
        chance = self.bought(times, of) * self.stayed(of)
        for gap in range(int((of - last).max(initial=0))):
            k = last + gap < of
            chance[k] += self.bought(times[k], last[k] + gap) * self.stayed(last[k] + gap, 1)
        return chance

    def expected(self, times: np.ndarray, last: np.ndarray, of: np.ndarray, ahead: int) -> np.ndarray:
        """Periods with purchases among the next ``ahead``."""
        staying = sum(self.stayed(of + k) for k in range(1, ahead + 1))
        return self.bought(times + 1, of + 1) * staying / self.likelihood(times, last, of)


def fit_buying(times: np.ndarray, last: np.ndarray, of: np.ndarray, members: np.ndarray, ahead: int = 0) -> BuyingModel:
    """The most likely model for counts of ``members``; each parameter is moved as long as that helps."""
    longest = int(of.max(initial=0)) + ahead + 1
    score = lambda logs: members @ np.log(BuyingModel(np.exp(logs), longest).likelihood(times, last, of))
    best, step = np.zeros(4), 1.0
    top = score(best)
    while step > 0.01:
        moves = [best + step * sign * way for way in (*np.eye(4), np.array([1, 1, 0, 0]), np.array([0, 0, 1, 1])) for sign in (1, -1)]
        scores = [score(move) if abs(move).max() < 7 else -np.inf for move in moves]
        if max(scores) > top + 1e-9 * abs(top):
            best, top = moves[int(np.argmax(scores))], max(scores)
        else:
            step /= 2
    return BuyingModel(np.exp(best), longest)


def customer_value_forecast(E: DataFrame, horizon: int = 180, as_of: dt.date | None = None, rules: StoreRules = RULES) -> DataFrame:
    """What each member has spent, and will spend in the ``horizon`` days after ``as_of``.

    Time is cut into periods of about a month, counted back from ``as_of``. A member
    is the number of periods with purchases, the last of them and the periods since
    the first; members alike in these share a forecast of purchases, so the model is
    fitted on a table as small as the calendar. What a member spends in such
    a period is drawn towards the mean of all, the more the fewer periods are known.

    ``as_of`` is ``horizon`` days before the latest order unless given. Lines after it
    and undated lines play no part.
    """
    ahead = max(round(horizon / 30), 1)
    until = _until(E, horizon, as_of)
    lines = E.where((F.col("order_date") <= until) & (F.col("customer_id") != rules.anonymous_customer))
    back = F.floor(F.datediff(until, "order_date") * ahead / horizon).cast("int")
    spent = lines.groupBy("customer_id", back.alias("back")).agg(F.sum("sale_amount").alias("spent"))
    amount = F.col("spent").cast("double")
    members = cut_lineage(spent.groupBy("customer_id").agg(
        (F.count("*") - 1).cast("int").alias("times"),
        (F.max("back") - F.min("back")).alias("last"),
        F.max("back").alias("of"),
        F.sum("spent").cast(SUM_MONEY).alias("revenue_to_date"),
        F.avg(amount).alias("mean"),
        F.var_samp(amount).alias("variance"),
    ))
    cells = members.groupBy("times", "last", "of").count().toPandas()  # bounded by the number of periods
    times, last, of = (cells[c].to_numpy(int) for c in ("times", "last", "of"))
    model = fit_buying(times, last, of, cells["count"].to_numpy(float), ahead)
    rows = zip(*(x.tolist() for x in (times, last, of, model.expected(times, last, of, ahead))))
    purchases = E.sparkSession.createDataFrame(list(rows), "times int, last int, of int, purchases double")

    # Between members, means differ by more than the variance within one explains.
    overall = members.agg(F.avg("mean").alias("mean"), F.var_samp("mean").alias("between"), F.avg("variance").alias("within"), F.avg(1 / (F.col("times") + 1)).alias("share")).first()
    within = overall.within or 0.0
    between = max((overall.between or 0.0) - within * (overall.share or 0.0), 0.05 * (overall.between or 0.0), 1e-9)
    prior, known = within / between, F.col("times") + 1
    spend = (F.col("mean") * known + (overall.mean or 0.0) * prior) / (known + prior)
    return members.join(F.broadcast(purchases), ["times", "last", "of"]).select("customer_id", "revenue_to_date", (F.col("purchases") * spend).alias("expected_revenue"))
