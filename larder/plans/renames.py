"""What each renaming of a subcategory changed in the ranked reports.

Sales are summed per product once. Everything after that works on the catalogue
and the log of names: each product gets its subcategory's name after every
renaming, the reports are ranked for all those states together, and neighbouring
states are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import SUM_MONEY
from larder.session import cut_lineage

PRODUCT = ["product_id", "product_name", "pricing_type", "subcategory_id", "subcategory", "category"]
AMOUNTS = ["total_sales", "pounds_sold"]


def renamings(log: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Entries of the log in order, each with the name before and after it.

    Entries with a NULL, or for a number that isn't in ``subcategories``, are left
    out. The first entry of a subcategory also names it before, so it changes nothing.
    """
    known = log.where("subcategory_id is not null and subcategory is not null").join(subcategories, "subcategory_id", "left_semi")
    order = Window.partitionBy("subcategory_id").orderBy("changed_at", "change_id")
    return known.select(
        "change_id", "changed_at", "subcategory_id",
        F.coalesce(F.lag("subcategory").over(order), "subcategory").alias("old_name"), F.col("subcategory").alias("new_name"),
    )


def ranked_reports(products: DataFrame, top_subcategories: int = 10, top_products: int = 20) -> DataFrame:
    """The rows of the three ranked reports for every ``state`` of product sums: ``state, report, row``.

    Shares of the store's totals are left out, as names don't change the totals.
    """
    sales, pounds = F.col("total_sales").desc(), F.col("pounds_sold").desc_nulls_last()
    placed = "subcategory is not null and category is not null"
    group = ["subcategory", "category"]
    reports = {
        "top_subcategories": (group, placed, [sales, *group], top_subcategories),
        "top_products": (["product_name", *group], "product_name is not null", [sales, "product_name", *group], top_products),
        "top_products_by_weight": (["product_id", "product_name", *group], f"pricing_type = 'PerPound' and {placed}", [pounds, "product_id"], top_products),
    }
    found = []
    for name, (keys, eligible, order, n) in reports.items():
        sums = products.where(eligible).groupBy("state", *keys).agg(*(F.sum(c).alias(c) for c in AMOUNTS))
        top = sums.withColumn("place", F.row_number().over(Window.partitionBy("state").orderBy(*order))).where(F.col("place") <= n)
        found.append(top.select("state", F.lit(name).alias("report"), F.to_json(F.struct(*keys, *AMOUNTS)).alias("row")))
    return found[0].unionByName(found[1]).unionByName(found[2])


def subcategory_rename_history(E: DataFrame, log: DataFrame, subcategories: DataFrame) -> DataFrame:
    """One row for each entry of the log and report whose rows it changed, with the numbers of rows lost and gained."""
    entries = cut_lineage(renamings(log, subcategories))
    # One row for each renaming, numbered from 1; state n holds the names after the first n.
    changes = entries.where("old_name <> new_name").withColumn("state", F.row_number().over(Window.orderBy("changed_at", "change_id")))
    changes = cut_lineage(changes)
    states = F.sequence(F.lit(0), F.lit(changes.count()))

    first = entries.groupBy("subcategory_id").agg(F.min_by("old_name", F.struct("changed_at", "change_id")).alias("first_name"))
    later = changes.groupBy("subcategory_id").agg(F.array_sort(F.collect_list(F.struct("state", "new_name"))).alias("later"))
    named = first.join(later, "subcategory_id", "left")

    sums = E.groupBy(*PRODUCT).agg(F.sum("sale_amount").cast(SUM_MONEY).alias("total_sales"), F.sum("pounds_sold").cast("decimal(20,4)").alias("pounds_sold"))
    products = sums.join(named, "subcategory_id", "left").withColumn("state", F.explode(states))
    so_far = F.filter("later", lambda change: change.state <= F.col("state"))
    products = products.withColumn("subcategory", F.coalesce(F.get(so_far, F.size(so_far) - 1).new_name, "first_name", "subcategory"))

    rows = cut_lineage(ranked_reports(products))
    before = rows.select((F.col("state") + 1).alias("state"), "report", "row", F.lit(1).alias("removed"), F.lit(0).alias("added"))
    after = rows.select("state", "report", "row", F.lit(0).alias("removed"), F.lit(1).alias("added"))
    compared = before.unionByName(after).groupBy("state", "report", "row").agg(F.max("removed").alias("removed"), F.max("added").alias("added"))
    differing = compared.where("removed <> added").groupBy("state", "report").agg(F.sum("removed").alias("removed_rows"), F.sum("added").alias("added_rows"))
    return differing.join(changes, "state").select("change_id", "report", "subcategory_id", "old_name", "new_name", "removed_rows", "added_rows")
