"""Integrity checks and cascades of the store's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.integrity import (
    ForeignKey,
    carry_key_change,
    constraint_report,
    delete_descendants,
    foreign_key_check,
    null_audit,
    primary_key_check,
)
from larder.plans import lines as ln
from larder.plans import orders as od
from larder.sources.extracts import RawTables
from larder.sources.tables import literal_table

# Required raw columns, as (table, column).
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("order_headers", "order_id"),
    ("order_headers", "order_date"),
    ("order_headers", "order_time"),
    ("order_lines", "order_id"),
    ("order_lines", "product_id"),
    ("order_lines", "total_price"),
    ("products", "subcategory_id"),
    ("products", "price_each"),
    ("subcategories", "category_id"),
)

RAW_KEYS = {
    "categories": "category_id",
    "subcategories": "subcategory_id",
    "products": "product_id",
    "store_locations": "location_id",
    "order_headers": "order_id",
    "order_lines": "line_id",
}

RAW_LINKS = (
    ForeignKey("fk_subcategories_categories", "subcategories", "category_id", "categories", "category_id"),
    ForeignKey("fk_products_subcategories", "products", "subcategory_id", "subcategories", "subcategory_id"),
    ForeignKey("fk_order_lines_products", "order_lines", "product_id", "products", "product_id"),
    ForeignKey("fk_order_lines_order_headers", "order_lines", "order_id", "order_headers", "order_id"),
)

WAREHOUSE_KEYS = {
    "categories": "category_id",
    "subcategories": "subcategory_id",
    "products": "product_id",
    "customers": "customer_id",
    "orders": "order_id",
    "lines": "line_id",
    "locations": "location_id",
}

WAREHOUSE_LINKS = (
    ForeignKey("fk_subcategories_categories", "subcategories", "category_id", "categories", "category_id"),
    ForeignKey("fk_products_subcategories", "products", "subcategory_id", "subcategories", "subcategory_id"),
    ForeignKey("fk_lines_products", "lines", "product_id", "products", "product_id"),
    ForeignKey("fk_lines_orders", "lines", "order_id", "orders", "order_id"),
    ForeignKey("fk_orders_customers", "orders", "customer_id", "customers", "customer_id"),
    ForeignKey("fk_orders_locations", "orders", "location_id", "locations", "location_id"),
)


def _raw(raw: RawTables) -> dict[str, DataFrame]:
    return {name: getattr(raw, name) for name in RAW_KEYS}


def audit_nulls(raw: RawTables, columns: Sequence[tuple[str, str]] = REQUIRED_COLUMNS) -> DataFrame:
    return null_audit(_raw(raw), columns)


def check_raw_keys(raw: RawTables) -> DataFrame:
    tables = _raw(raw)
    return primary_key_check({name: (tables[name], key) for name, key in RAW_KEYS.items()})


def check_raw_links(raw: RawTables) -> DataFrame:
    return foreign_key_check(_raw(raw), RAW_LINKS)


def check_warehouse(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Constraint report over the built tables (orders, lines, customers,
    products, subcategories, categories, locations)."""
    return constraint_report(tables, WAREHOUSE_KEYS, WAREHOUSE_LINKS)


def cascade_delete(
    tables: Mapping[str, DataFrame],
    deleted_category_ids: Sequence[int] = (),
    deleted_order_ids: Sequence[int] = (),
) -> dict[str, DataFrame]:
    """Delete categories and orders with everything below them.

    A deleted category takes its subcategories (final links), their products
    and those products' lines; a deleted order takes its lines. Spark picks
    each join by the size of the deleted keys.
    """
    spark = tables["lines"].sparkSession
    cats = literal_table(spark, [(int(c),) for c in deleted_category_ids], "category_id bigint")
    orders_gone = literal_table(spark, [(int(o),) for o in deleted_order_ids], "order_id bigint")
    subs_gone = tables["subcategories"].join(cats, "category_id", "left_semi").select("subcategory_id")
    prods_gone = tables["products"].join(subs_gone, "subcategory_id", "left_semi").select("product_id")
    categories = delete_descendants(tables["categories"], "category_id", cats)
    subcategories = delete_descendants(tables["subcategories"], "subcategory_id", subs_gone)
    products = delete_descendants(tables["products"], "product_id", prods_gone)
    orders = delete_descendants(tables["orders"], "order_id", orders_gone)
    lines = delete_descendants(delete_descendants(tables["lines"], "product_id", prods_gone), "order_id", orders_gone)
    return {
        "categories": categories,
        "subcategories": subcategories,
        "products": products,
        "orders": orders,
        "lines": lines,
    }


def cascade_update(
    tables: Mapping[str, DataFrame], subcategory_renumbering: Mapping[int, int] | None = None
) -> dict[str, DataFrame]:
    """Renumber subcategories and carry the new numbers into the products.

    The map holds each old key once; unmapped and NULL keys stay.
    """
    spark = tables["products"].sparkSession
    pairs = [(int(k), int(v)) for k, v in (subcategory_renumbering or {}).items()]
    mapping = literal_table(spark, pairs, "old_id bigint, new_id bigint")
    mapping = F.broadcast(mapping)
    subs = carry_key_change(tables["subcategories"], "subcategory_id", mapping)
    products = carry_key_change(tables["products"], "subcategory_id", mapping)
    return {"subcategories": subs, "products": products}


def price_drift_audit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose charged line price differs from the catalogue price.

    ``lines`` are the clean lines with the placeholder product. Lines of
    products without a catalogue price are not compared. Lines are counted by
    price first, so only the distinct prices of each product meet the catalogue.
    """
    charged = lines.groupBy("product_id", "line_price_each").agg(F.count(F.lit(1)).alias("__n"))
    joined = charged.join(products.select("product_id", F.col("price_each").alias("catalogue_price")), "product_id", "left")
    drift = F.col("catalogue_price").isNotNull() & (F.col("line_price_each") != F.col("catalogue_price"))
    g = joined.groupBy("product_id").agg(
        F.sum("__n").alias("line_count"),
        F.sum(F.when(drift, F.col("__n")).otherwise(0)).alias("drift_lines"),
        F.min("line_price_each").alias("min_line_price"),
        F.max("line_price_each").alias("max_line_price"),
        F.max("catalogue_price").alias("catalogue_price"),
    )
    return g.where(F.col("drift_lines") > 0)


def quarantine_summary(raw: RawTables) -> DataFrame:
    """Raw rows the build leaves out, counted per table and reason.

    Every raw header row is either the winning version of a standardized
    order or quarantined; every raw line row is either a clean line or
    quarantined. The counts therefore account for the whole extracts.
    """
    orders = od.standardize_orders(raw.order_headers)
    headers = od.quarantined_headers(raw.order_headers).select(F.lit("order_headers").alias("table_name"), "reason")
    lines = ln.quarantined_lines(raw.order_lines, orders).select(F.lit("order_lines").alias("table_name"), "reason")
    return headers.unionByName(lines).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))
