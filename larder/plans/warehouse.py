"""The warehouse build: raw extracts to dimensions and the enriched sales fact.

``build_warehouse_frames`` only declares DataFrames; nothing runs until a
report or a writer asks for rows, so Catalyst sees each report's whole plan
from the Parquet scans and prunes every column and step the report does not
need.

Shuffle plan of the sales fact at scale:

* headers are aggregated once by ``order_id`` (latest version wins);
* lines are hash-partitioned once by ``order_id``, deduplicated inside those
  partitions and joined to the orders there;
* customer attributes are attached to the (much smaller) order table, not
  to the lines. Anonymous orders, over a third of the total, take constant
  attributes instead of joining on their single hot key;
* the catalogue is broadcast after a row-count check, so the hot product
  never becomes a shuffle key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import broadcast_if, row_count_at_most
from larder.operators.rows import parts_for
from larder.plans import catalog as cat
from larder.plans import customers as cust
from larder.plans import lines as ln
from larder.plans import orders as od
from larder.plans.rules import StoreRules
from larder.sources.extracts import RawTables, load_raw_tables

ENRICHED_COLUMNS = [
    "line_id",
    "order_id",
    "order_date",
    "order_datetime",
    "location_id",
    "customer_id",
    "customer_type",
    "cohort_month",
    "cohort_quarter",
    "product_id",
    "product_name",
    "pricing_type",
    "local_product",
    "subcategory_id",
    "subcategory",
    "category_id",
    "category",
    "quantity",
    "line_price_each",
    "sale_amount",
    "cost",
    "pounds_sold",
]


@dataclass(frozen=True)
class Warehouse:
    """All tables of the build, as lazily evaluated DataFrames."""

    rules: StoreRules
    raw: RawTables
    catalog: cat.Catalog
    orders_std: DataFrame
    orders: DataFrame
    lines_std: DataFrame
    clean_lines: DataFrame
    lines: DataFrame
    wholesale_ids: DataFrame
    customers: DataFrame
    locations: DataFrame

    @property
    def products(self) -> DataFrame:
        return self.catalog.products

    @property
    def subcategories(self) -> DataFrame:
        return self.catalog.subcategories

    @property
    def categories(self) -> DataFrame:
        return self.catalog.categories

    def enriched_lines(self) -> DataFrame:
        """The sales fact. The inner join with the order table (one row per
        standardized order) removes orphan lines itself, so the fact is built
        from the standardized lines with a single join on ``order_id``."""
        lines = ln.assign_placeholder(ln.drop_null_amounts(self.lines_std), self.rules)
        return enrich_sales_lines(
            lines, self.orders, self.customers, self.catalog.product_attributes(), self.catalog.small, self.rules
        )


def catalogue_is_small(raw: RawTables, limit: int) -> bool:
    """One cheap job: are the catalogue tables small enough to broadcast?"""
    rows = (
        raw.products.select(F.lit(1).alias("x"))
        .unionByName(raw.subcategories.select(F.lit(1).alias("x")))
        .unionByName(raw.categories.select(F.lit(1).alias("x")))
    )
    return row_count_at_most(rows, limit)


def order_attributes(
    orders: DataFrame, customers: DataFrame, rules: StoreRules, rows: int | None = None
) -> DataFrame:
    """Orders with their customer's type and cohort.

    Known customers join the dimension on ``customer_id``; the anonymous
    customer's orders take its constant attributes without a join. ``rows`` is
    the number of orders, if known.
    """
    anon = F.col("customer_id") == rules.anonymous_customer
    named = orders.where(~anon)
    if parts := parts_for(orders.sparkSession, rows):
        named = named.repartition(*parts, "customer_id")
    known = named.join(
        customers.where(F.col("customer_id") != rules.anonymous_customer), "customer_id", "left"
    )
    anonymous = orders.where(anon).select(
        *orders.columns,
        F.lit(rules.retail).alias("customer_type"),
        F.lit(None).cast("date").alias("cohort_month"),
        F.lit(None).cast("string").alias("cohort_quarter"),
    )
    return known.unionByName(anonymous)


def enrich_sales_lines(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    product_attrs: DataFrame,
    small: bool = True,
    rules: StoreRules = StoreRules(),
    line_rows: int | None = None,
    order_rows: int | None = None,
) -> DataFrame:
    """The denormalised sales fact, one row per warehouse line.

    ``product_attrs`` is ``catalog.product_attributes()``. A missing link
    gives NULL attributes; no line is dropped or repeated (orders, customers
    and products are unique on their keys). ``line_rows`` and ``order_rows``
    are the numbers of lines and orders, if known.
    """
    order_attrs = order_attributes(
        orders.select("order_id", "customer_id", "order_date", "order_datetime", "location_id"), customers, rules, order_rows
    )
    if parts := parts_for(lines.sparkSession, line_rows):
        lines = lines.repartition(*parts, "order_id")
    products = broadcast_if(product_attrs, small)
    fact = lines.join(order_attrs, "order_id", "inner").join(products, "product_id", "left")
    return fact.select(
        *[c for c in ENRICHED_COLUMNS if c != "pounds_sold"],
        ln.pounds_expression(F.col("pricing_type"), F.col("sale_amount"), F.col("price_each")).alias("pounds_sold"),
    )


def build_warehouse_frames(raw: RawTables, rules: StoreRules = StoreRules()) -> Warehouse:
    """Declare every table of the warehouse build, in the store's step order."""
    small = catalogue_is_small(raw, rules.broadcast_row_limit)
    catalog = cat.build_catalog(raw.products, raw.subcategories, raw.categories, rules, small)

    orders_std = od.standardize_orders(raw.order_headers, raw.order_headers.count())
    lines_std = ln.standardize_lines(raw.order_lines, raw.order_lines.count())
    kept, _ = ln.remove_orphan_lines(lines_std, orders_std)
    clean = ln.drop_null_amounts(kept)

    wholesale_ids = cust.wholesale_customers(
        clean,
        orders_std,
        catalog.products_revised,
        catalog.subcategories_revised,
        catalog.categories_raw,
        rules,
        small,
    )
    customers = cust.build_customer_dimension(orders_std, wholesale_ids, rules)
    orders = od.ingest_orders(orders_std, rules)
    lines = ln.assign_placeholder(clean, rules)
    locations = raw.store_locations.select("location_id", "location_name", "sqft")
    return Warehouse(
        rules=rules,
        raw=raw,
        catalog=catalog,
        orders_std=orders_std,
        orders=orders,
        lines_std=lines_std,
        clean_lines=clean,
        lines=lines,
        wholesale_ids=wholesale_ids,
        customers=customers,
        locations=locations,
    )


def load_warehouse(spark: SparkSession, root: str, rules: StoreRules = StoreRules()) -> Warehouse:
    """Declare the warehouse over the raw extracts stored under ``root``."""
    return build_warehouse_frames(load_raw_tables(spark, root), rules)
