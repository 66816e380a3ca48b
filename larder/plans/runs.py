"""Batch jobs that write whole sets of tables.

Each job writes its tables in dependency order and reads every written
table back before the next step uses it, so a step never recomputes the
lineage of the one before, and a lost executor costs a re-read of a stored
table rather than a rebuild from the extracts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import catalog as cat
from larder.plans import customers as cust
from larder.plans import lines as ln
from larder.plans import orders as od
from larder.plans.output import publish
from larder.plans.rules import StoreRules
from larder.plans.warehouse import catalogue_is_small, enrich_sales_lines
from larder.sources.extracts import load_raw_tables
from larder.sources.tables import literal_table


def _summary(spark: SparkSession, counts: Mapping[str, int], label: str) -> DataFrame:
    return literal_table(spark, [(k, int(v)) for k, v in counts.items()], f"{label} string, rows bigint")


def build_warehouse(spark: SparkSession, root: str, rules: StoreRules = StoreRules(), folder: tuple[str, ...] = ()) -> DataFrame:
    """Build every warehouse table from the raw extracts under ``root``.

    Writes orders, lines, customers, products, subcategories, categories,
    locations and the enriched sales lines, plus the quarantined raw rows
    and the orphan order numbers. Returns one row per written table with
    its row count. ``folder`` names the sub-folder of the warehouse to write to.
    """
    raw = load_raw_tables(spark, root)
    small = catalogue_is_small(raw, rules.broadcast_row_limit)
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame, *path: str) -> DataFrame:
        written[name] = publish(spark, df, root, *folder, *(path or (name,)))
        return written[name]

    # Each raw table is classified once (one shuffle by order) and staged;
    # the clean table and the quarantine are both read from the staged copy.
    headers = put("classified_headers", od.classify_headers(raw.order_headers, raw.order_headers.count()), "stage", "classified_headers")
    orders_std = od.orders_from_classified(headers)
    put(
        "quarantine_order_headers",
        od.quarantine_from_classified(raw.order_headers, headers),
        "quarantine",
        "order_headers",
    )
    orders = put("orders", od.ingest_orders(orders_std, rules))

    classified = put(
        "classified_lines",
        ln.classify_lines(raw.order_lines, orders, rules.anonymous_customer, raw.order_lines.count()),
        "stage",
        "classified_lines",
    )
    put("quarantine_order_lines", ln.quarantine_from_classified(raw.order_lines, classified), "quarantine", "order_lines")
    put("orphan_order_ids", classified.where(F.col("fate") == "orphan").select("order_id"))
    lines = put("lines", ln.assign_placeholder(ln.lines_from_classified(classified), rules))

    catalog = cat.build_catalog(raw.products, raw.subcategories, raw.categories, rules, small)
    products = put("products", catalog.products)
    subcategories = put("subcategories", catalog.subcategories)
    categories = put("categories", catalog.categories)
    put("locations", raw.store_locations.select("location_id", "location_name", "sqft"))

    known_orders = orders.where(F.col("customer_id") != rules.anonymous_customer)
    wholesale = cust.wholesale_from_lines(
        ln.lines_from_classified(classified, with_customer=True),
        catalog.products_revised,
        catalog.subcategories_revised,
        catalog.categories_raw,
        rules,
        small,
    )
    customers = put("customers", cust.build_customer_dimension(known_orders, wholesale, rules))

    attrs = cat.product_attributes(products, subcategories, categories, small)
    enriched = enrich_sales_lines(lines, orders, customers, attrs, small, rules, lines.count(), orders.count())
    put("enriched_lines", enriched)
    return _summary(spark, {name: df.count() for name, df in written.items()}, "table_name")
