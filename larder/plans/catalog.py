"""Catalogue steps: typing, taxonomy edits, pricing type and local flag.

The catalogue (products, subcategories, categories) has a fixed size that
does not grow with sales, so these steps are cheap; what matters is that they
run in the store's order, because later steps read the taxonomy as earlier
steps left it:

1. ``revise_subcategories``  hand edits of the taxonomy
2. ``placeholder_product``   the catch-all product
3. ``pricing_type``          reads categories before any merge
4. ``review_products``       wholesale packs before remapping
5. ``remap_wholesale``       packs into wholesale subcategories
6. ``flag_local_products``   reads the local category before it is merged
7. ``merge_categories``      folds small categories, adds 'Other'
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import contains_ci, to_money
from larder.operators.joins import broadcast_if
from larder.plans.rules import StoreRules
from larder.sources.tables import literal_table

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "product_description",
    "subcategory_id",
    "price_each",
    "cost",
    "active",
]


def _lookup(pairs: Sequence[tuple], key: Column, value_type: T.DataType) -> Column | None:
    """Map literal lookup ``key -> value``; NULL where the key is not listed."""
    if not pairs:
        return None
    entries = []
    for k, v in pairs:
        entries += [F.lit(k).cast(T.LongType()), F.lit(v).cast(value_type)]
    return F.try_element_at(F.create_map(*entries), key)


def _remap(column: str, pairs: Sequence[tuple], by: str | None = None) -> Column:
    """``column`` replaced by the mapped value of ``by`` (default: itself)."""
    mapped = _lookup(pairs, F.col(by or column), T.LongType())
    return F.col(column) if mapped is None else F.coalesce(mapped, F.col(column))


def type_products(products_raw: DataFrame) -> DataFrame:
    """Catalogue prices and costs as ``decimal(8,2)``; the SKU is dropped."""
    return products_raw.select(
        "product_id",
        "product_name",
        "product_description",
        "subcategory_id",
        to_money("price_each").alias("price_each"),
        to_money("cost").alias("cost"),
        "active",
    )


def type_subcategories(subcategories_raw: DataFrame) -> DataFrame:
    """Subcategories without the redundant 'Category - Subcategory' column."""
    return subcategories_raw.select("subcategory_id", "subcategory", "category_id")


def revise_subcategories(
    subcategories: DataFrame, products: DataFrame, rules: StoreRules = StoreRules()
) -> tuple[DataFrame, DataFrame]:
    """Hand edits: new and renamed subcategories, product moves, subcategory moves.

    Returns ``(subcategories, products)`` after the edits. Unlisted rows are
    unchanged, a NULL category included.
    """
    spark = subcategories.sparkSession
    subs = subcategories
    if rules.new_subcategories:
        added = literal_table(
            spark, list(rules.new_subcategories), "subcategory_id bigint, subcategory string, category_id bigint"
        )
        subs = subs.unionByName(added)
    renamed = _lookup(rules.subcategory_renames, F.col("subcategory_id"), T.StringType())
    if renamed is not None:
        subs = subs.withColumn("subcategory", F.coalesce(renamed, F.col("subcategory")))
    subs = subs.withColumn("category_id", _remap("category_id", rules.subcategory_moves, by="subcategory_id"))
    prods = products.withColumn("subcategory_id", _remap("subcategory_id", rules.product_moves, by="product_id"))
    return subs, prods


def placeholder_row(products: DataFrame, rules: StoreRules = StoreRules()) -> DataFrame:
    """The catch-all product: active, no price or cost."""
    spark = products.sparkSession
    row = literal_table(
        spark,
        [(rules.placeholder_product_id, rules.placeholder_product_name, rules.placeholder_subcategory_id)],
        "product_id bigint, product_name string, subcategory_id bigint",
    )
    return row.select(
        "product_id",
        "product_name",
        F.lit(None).cast("string").alias("product_description"),
        "subcategory_id",
        F.lit(None).cast(products.schema["price_each"].dataType).alias("price_each"),
        F.lit(None).cast(products.schema["cost"].dataType).alias("cost"),
        F.lit(True).alias("active"),
    )


def placeholder_product(products: DataFrame, rules: StoreRules = StoreRules()) -> DataFrame:
    """Products with the catch-all product added."""
    return products.select(*PRODUCT_COLUMNS).unionByName(placeholder_row(products, rules))


def _with_taxonomy(products: DataFrame, subcategories: DataFrame, categories: DataFrame, small: bool) -> DataFrame:
    subs = subcategories.select("subcategory_id", "subcategory", "category_id")
    cats = categories.select("category_id", "category")
    return products.join(broadcast_if(subs, small), "subcategory_id", "left").join(
        broadcast_if(cats, small), "category_id", "left"
    )


def pricing_type(
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    rules: StoreRules = StoreRules(),
    small: bool = True,
) -> DataFrame:
    """``product_id, pricing_type``: 'Each' for unit goods, else 'PerPound'.

    Unit goods are products in one of the unit categories, listed products,
    and names containing one of the unit name fragments. A product with a
    missing subcategory or category is 'PerPound'.
    """
    p = _with_taxonomy(products, subcategories, categories, small)
    each = F.col("category").isin(list(rules.each_categories))
    if rules.each_product_ids:
        each = each | F.col("product_id").isin(list(rules.each_product_ids))
    for first, last in rules.each_product_ranges:
        each = each | F.col("product_id").between(first, last)
    for fragment in rules.each_name_fragments:
        each = each | contains_ci("product_name", fragment)
    return p.select(
        "product_id",
        F.when(F.coalesce(each, F.lit(False)), F.lit("Each")).otherwise(F.lit("PerPound")).alias("pricing_type"),
    )


def review_products(
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    rules: StoreRules = StoreRules(),
) -> DataFrame:
    """Wholesale packs with their place in the taxonomy, by subcategory.

    Only packs whose subcategory and category both exist are listed.
    """
    packs = products.where(contains_ci("product_name", rules.wholesale_pack_fragment))
    return (
        packs.select("product_id", "product_name", "price_each", "subcategory_id")
        .join(subcategories.select("subcategory_id", "subcategory", "category_id"), "subcategory_id", "inner")
        .join(categories.select("category_id", "category"), "category_id", "inner")
        .select("product_id", "product_name", "price_each", "subcategory_id", "subcategory", "category_id", "category")
        .orderBy("subcategory_id", "product_id")
    )


def remap_wholesale(
    products: DataFrame, subcategories: DataFrame, rules: StoreRules = StoreRules()
) -> tuple[DataFrame, DataFrame]:
    """Move wholesale packs into wholesale subcategories.

    Adds the wholesale subcategories, moves each pack from its old
    subcategory to the mapped one (old and new ids are disjoint, so a product
    moves at most once), then applies the single product moves. Returns
    ``(products, subcategories)``.
    """
    spark = products.sparkSession
    added = literal_table(
        spark,
        [(sid, name, rules.wholesale_subcategory_category) for sid, name in rules.wholesale_subcategories],
        "subcategory_id bigint, subcategory string, category_id bigint",
    )
    subs = subcategories.select("subcategory_id", "subcategory", "category_id").unionByName(added)
    target = _lookup(rules.wholesale_remap, F.col("subcategory_id"), T.LongType())
    is_pack = contains_ci("product_name", rules.wholesale_pack_fragment)
    moved = products
    if target is not None:
        moved = moved.withColumn(
            "subcategory_id",
            F.when(is_pack & target.isNotNull(), target).otherwise(F.col("subcategory_id")),
        )
    moved = moved.withColumn("subcategory_id", _remap("subcategory_id", rules.post_remap_moves, by="product_id"))
    return moved, subs


def flag_local_products(
    products: DataFrame, subcategories: DataFrame, rules: StoreRules = StoreRules(), small: bool = True
) -> DataFrame:
    """``product_id, local_product``.

    Local: the product's subcategory belongs to the local category, the
    subcategory is the local subcategory, or the product is listed.
    Otherwise false, also when the subcategory is missing.
    """
    subs = subcategories.select("subcategory_id", F.col("category_id").alias("__cat"))
    p = products.select("product_id", "subcategory_id").join(broadcast_if(subs, small), "subcategory_id", "left")
    local = (F.col("__cat") == rules.local_category_id) | (F.col("subcategory_id") == rules.local_subcategory_id)
    if rules.local_product_ids:
        local = local | F.col("product_id").isin(list(rules.local_product_ids))
    return p.select("product_id", F.coalesce(local, F.lit(False)).alias("local_product"))


def _compose_category_steps(steps: Sequence[tuple[str, int, int]]) -> dict:
    """The net effect of sequential ``category from -> to`` steps, as a map."""
    mentioned = {k for _, k, _ in steps} | {t for _, _, t in steps}
    net = {c: c for c in mentioned}
    for _, frm, to in steps:
        net = {c: (to if v == frm else v) for c, v in net.items()}
    return {c: v for c, v in net.items() if c != v}


def _merged_category(merges: Sequence[tuple[str, int, int]]) -> Column:
    """Final category after ordered merges, as one flat expression.

    A subcategory named by a ``subcategory`` step takes that step's target,
    carried through the category steps after it (the last such step wins);
    every other subcategory carries its current category through all category
    steps. Both are folded here, so the plan holds one lookup, not a chain.
    """
    for kind, _, _ in merges:
        if kind not in ("category", "subcategory"):
            raise ValueError(f"unknown merge kind: {kind}")
    fixed: dict[int, int] = {}
    for i, (kind, key, to) in enumerate(merges):
        if kind == "subcategory":
            later = [s for s in merges[i + 1 :] if s[0] == "category"]
            fixed[key] = _compose_category_steps(later).get(to, to)
    overall = _compose_category_steps([s for s in merges if s[0] == "category"])
    current = F.col("category_id")
    mapped = _lookup(sorted(overall.items()), current, T.LongType())
    result = current if mapped is None else F.coalesce(mapped, current)
    pinned = _lookup(sorted(fixed.items()), F.col("subcategory_id"), T.LongType())
    return result if pinned is None else F.coalesce(pinned, result)


def merge_categories(
    subcategories: DataFrame, categories: DataFrame, rules: StoreRules = StoreRules()
) -> tuple[DataFrame, DataFrame]:
    """Fold small categories into larger ones and add the catch-all category.

    Merges apply in order, each seeing the links the previous one left.
    Emptied categories stay. Returns ``(subcategories, categories)``.
    """
    spark = subcategories.sparkSession
    subs = subcategories.withColumn("category_id", _merged_category(rules.category_merges))
    cats = categories.select("category_id", "category")
    if rules.new_categories:
        cats = cats.unionByName(
            literal_table(spark, list(rules.new_categories), "category_id bigint, category string")
        )
    return subs, cats


@dataclass(frozen=True)
class Catalog:
    """The catalogue at each stage of the build, plus the final dimensions."""

    categories_raw: DataFrame
    subcategories_revised: DataFrame
    products_revised: DataFrame
    products_with_placeholder: DataFrame
    pricing: DataFrame
    review: DataFrame
    products_remapped: DataFrame
    subcategories_remapped: DataFrame
    local_flags: DataFrame
    subcategories: DataFrame
    categories: DataFrame
    products: DataFrame
    small: bool

    def product_attributes(self) -> DataFrame:
        """One row per product with everything the sales fact needs."""
        return product_attributes(self.products, self.subcategories, self.categories, self.small)


def product_attributes(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame, small: bool = True
) -> DataFrame:
    """Products with their final subcategory and category names."""
    subs = subcategories.select("subcategory_id", "subcategory", "category_id")
    cats = categories.select("category_id", "category")
    return (
        products.select("product_id", "product_name", "pricing_type", "local_product", "subcategory_id", "price_each")
        .join(broadcast_if(subs, small), "subcategory_id", "left")
        .join(broadcast_if(cats, small), "category_id", "left")
    )


def build_catalog(
    products_raw: DataFrame,
    subcategories_raw: DataFrame,
    categories_raw: DataFrame,
    rules: StoreRules = StoreRules(),
    small: bool = True,
) -> Catalog:
    """Run the catalogue steps in the store's order."""
    products = type_products(products_raw)
    subs = type_subcategories(subcategories_raw)
    cats = categories_raw.select("category_id", "category")
    subs_rev, prods_rev = revise_subcategories(subs, products, rules)
    prods_ph = placeholder_product(prods_rev, rules)
    pricing = pricing_type(prods_ph, subs_rev, cats, rules, small)
    review = review_products(prods_ph, subs_rev, cats, rules)
    prods_remap, subs_remap = remap_wholesale(prods_ph, subs_rev, rules)
    local = flag_local_products(prods_remap, subs_remap, rules, small)
    subs_final, cats_final = merge_categories(subs_remap, cats, rules)
    moved = prods_remap.withColumn(
        "subcategory_id", _remap("subcategory_id", rules.local_product_moves, by="product_id")
    )
    product_dim = (
        moved.join(broadcast_if(pricing, small), "product_id", "left")
        .join(broadcast_if(local, small), "product_id", "left")
        .select(*PRODUCT_COLUMNS, "pricing_type", "local_product")
    )
    return Catalog(
        categories_raw=cats,
        subcategories_revised=subs_rev,
        products_revised=prods_rev,
        products_with_placeholder=prods_ph,
        pricing=pricing,
        review=review,
        products_remapped=prods_remap,
        subcategories_remapped=subs_remap,
        local_flags=local,
        subcategories=subs_final,
        categories=cats_final,
        products=product_dim,
        small=small,
    )
