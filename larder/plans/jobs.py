"""Runnable jobs: each takes a session and the folder of raw extracts.

A job declares the warehouse over the extracts in ``root`` and returns the
DataFrame of one step or report. Jobs whose purpose is to produce tables
also write them (see ``larder.plans.output``) and return the written table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.plans import approx as ax
from larder.plans import baskets as bs
from larder.plans import catalog as cat
from larder.plans import catalog_edits as ce
from larder.plans import channels as ch
from larder.plans import customer_analytics as ca
from larder.plans import customers as cust
from larder.plans import disclosure as ds
from larder.plans import forecast as fc
from larder.plans import levels as lv
from larder.plans import lines as ln
from larder.plans import names as nm
from larder.plans import orders as od
from larder.plans import product_analytics as pa
from larder.plans import quality as qa
from larder.plans import register_exports as rx
from larder.plans import renames as rn
from larder.plans import reports as rp
from larder.plans import retention as rt
from larder.plans import store
from larder.plans.output import publish
from larder.plans.rules import StoreRules
from larder.plans.warehouse import Warehouse, load_warehouse
from larder.sources.extracts import load_raw_tables, stack_extracts as stack_files, table_path
from larder.sources.tables import literal_table

RULES = StoreRules()


def _w(spark: SparkSession, root: str) -> Warehouse:
    return load_warehouse(spark, root, RULES)


def stored_tables(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """The stored warehouse tables of ``root`` (built on first use)."""
    return store.stored_tables(spark, root, RULES)


def _e(spark: SparkSession, root: str) -> DataFrame:
    """The stored enriched sales lines that reports read."""
    return stored_tables(spark, root)["enriched_lines"]


# ------------------------------------------------------------ build steps


def standardize_orders(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw_tables(spark, root)
    publish(spark, od.quarantined_headers(raw.order_headers), root, "steps", "quarantine", "order_headers")
    return od.standardize_orders(raw.order_headers)


def standardize_lines(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw_tables(spark, root)
    publish(spark, ln.unstandard_lines(raw.order_lines), root, "steps", "quarantine", "order_lines")
    return ln.standardize_lines(raw.order_lines)


def standardize_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The typed product catalogue: prices and costs as ``decimal(8,2)``,
    the SKU dropped (orders and lines have their own steps)."""
    return cat.type_products(load_raw_tables(spark, root).products)


def stack_extracts(spark: SparkSession, root: str) -> DataFrame:
    """All ``order_lines*.parquet`` extract files of ``root`` as one history."""
    return stack_files(spark, [table_path(root, "order_lines*")])


def remove_orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    kept, orphans = ln.remove_orphan_lines(w.lines_std, w.orders_std)
    publish(spark, orphans, root, "steps", "orphan_order_ids")
    return kept


def order_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return od.order_timestamp(_w(spark, root).orders_std)


def revise_subcategories(spark: SparkSession, root: str) -> DataFrame:
    c = _w(spark, root).catalog
    publish(spark, c.products_revised, root, "steps", "products_revised")
    return c.subcategories_revised


def drop_null_amounts(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).clean_lines


def derive_customers(spark: SparkSession, root: str) -> DataFrame:
    return cust.derive_customers(_w(spark, root).orders_std)


def classify_customers(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return cust.classify_customers(cust.derive_customers(w.orders_std), w.wholesale_ids, w.rules)


def unknown_customer(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    typed = cust.classify_customers(cust.derive_customers(w.orders_std), w.wholesale_ids, w.rules)
    listed = typed.unionByName(
        literal_table(spark, [(w.rules.anonymous_customer, w.rules.retail)], "customer_id string, customer_type string")
    )
    publish(spark, listed, root, "steps", "customers_typed")
    return od.unknown_customer(w.orders_std, w.rules).select("order_id", "customer_id")


def placeholder_product(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    publish(spark, w.catalog.products_with_placeholder, root, "steps", "products_with_placeholder")
    return w.lines.select("line_id", "product_id")


def unassigned_sales(spark: SparkSession, root: str) -> DataFrame:
    return ln.unassigned_sales(_w(spark, root).clean_lines)


def pricing_type(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).catalog.pricing


def pounds_sold(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return ln.pounds_sold(w.lines, w.catalog.products, w.catalog.small)


def review_products(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).catalog.review


def remap_wholesale(spark: SparkSession, root: str) -> DataFrame:
    c = _w(spark, root).catalog
    publish(spark, c.subcategories_remapped, root, "steps", "subcategories_remapped")
    return c.products_remapped.select("product_id", "subcategory_id")


def assign_location(spark: SparkSession, root: str) -> DataFrame:
    return od.assign_location(_w(spark, root).orders_std, RULES)


def assign_cohorts(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    orders = od.unknown_customer(w.orders_std, w.rules)
    listed = cust.derive_customers(w.orders_std).unionByName(
        literal_table(spark, [(w.rules.anonymous_customer,)], "customer_id string")
    )
    return cust.assign_cohorts(listed, orders, w.rules)


def flag_local_products(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).catalog.local_flags


def merge_categories(spark: SparkSession, root: str) -> DataFrame:
    c = _w(spark, root).catalog
    publish(spark, c.categories, root, "steps", "categories_merged")
    return c.subcategories.select("subcategory_id", "category_id")


def clear_anonymous_cohort(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    orders = od.unknown_customer(w.orders_std, w.rules)
    listed = cust.derive_customers(w.orders_std).unionByName(
        literal_table(spark, [(w.rules.anonymous_customer,)], "customer_id string")
    )
    return cust.clear_anonymous_cohort(cust.assign_cohorts(listed, orders, w.rules, clear=False), w.rules)


# --------------------------------------------------------- table builders


def ingest_order_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse order table: validated, deduplicated orders with
    customer, timestamp and site. The build quarantines dropped header rows
    and replaces the table of an earlier run."""
    return stored_tables(spark, root)["orders"]


def ingest_line_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse line table: clean lines with the placeholder product.
    The build quarantines dropped line rows with their reason."""
    return stored_tables(spark, root)["lines"]


def build_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return stored_tables(spark, root)["customers"]


def build_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The product table; the build also writes final subcategories and
    categories (with the catch-all category)."""
    return stored_tables(spark, root)["products"]


def enrich_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return _e(spark, root)


def apply_catalogue_edits(spark: SparkSession, root: str, edits: Sequence[ce.CatalogEdit] = ce.STORE_EDITS) -> DataFrame:
    """Apply catalogue decisions in order and write the edited products and
    subcategories, and the decisions that matched nothing."""
    t = stored_tables(spark, root)
    products, subcategories = ce.apply_edits(t["products"], t["subcategories"], edits)
    products = publish(spark, products, root, "edited", "products")
    subcategories = publish(spark, subcategories, root, "edited", "subcategories")
    publish(spark, ce.unmatched_edits(t["products"], t["subcategories"], edits), root, "edited", "unmatched")
    return ce.with_subcategory_names(products, subcategories)


def normalize_sales_exports(spark: SparkSession, root: str) -> DataFrame:
    """Write the orders and lines of the till's uploaded sales files, with a
    quarantine of what was left out, and return the orders."""
    exports = rx.normalize(spark.read.parquet(table_path(root, "register_exports")))
    publish(spark, exports.lines, root, "register", "lines")
    publish(spark, exports.quarantine, root, "register", "quarantine")
    return publish(spark, exports.orders, root, "register", "orders")


def combine_sales_channels(spark: SparkSession, root: str) -> DataFrame:
    """Write the sales lines of the store and of the market stall as one table."""
    t, catalog = stored_tables(spark, root), _w(spark, root).catalog
    exports = rx.normalize(spark.read.parquet(table_path(root, "register_exports")))
    lines = ch.combine_sales_channels(t["enriched_lines"], t["orders"], t["products"], exports, catalog, RULES)
    return publish(spark, lines, root, "all_channels")


# ----------------------------------------------------------------- reports


def dashboard_extract(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, rp.dashboard_extract(_e(spark, root)), root, "dashboard")


def publishable_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write the figures that may be published, and return all with those withheld marked."""
    figures = ds.publishable_sales(_e(spark, root), rules=RULES)
    marked = publish(spark, figures, root, "internal", "publishable_sales")
    publish(spark, marked.where("not withheld").drop("withheld"), root, "public", "monthly_product_sales")
    return marked


def annual_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.annual_summary(_e(spark, root))


def sales_per_sqft(spark: SparkSession, root: str) -> DataFrame:
    t = stored_tables(spark, root)
    return rp.sales_per_sqft(t["enriched_lines"], t["locations"])


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return rp.monthly_sales(_e(spark, root))


def top_months(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_months(_e(spark, root))


def sales_growth(spark: SparkSession, root: str) -> DataFrame:
    return rp.sales_growth(_e(spark, root))


def moving_sales(spark: SparkSession, root: str) -> DataFrame:
    return rp.moving_sales(_e(spark, root))


def moving_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return rp.moving_sales_by_category(_e(spark, root))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return rp.daily_sales(_e(spark, root))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    return rp.category_share(_e(spark, root))


def top_subcategories(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_subcategories(_e(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_products(_e(spark, root))


def top_products_by_weight(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_products_by_weight(_e(spark, root))


def monthly_aov(spark: SparkSession, root: str) -> DataFrame:
    return rp.monthly_aov(_e(spark, root))


def monthly_aov_retail(spark: SparkSession, root: str) -> DataFrame:
    return rp.monthly_aov_retail(_e(spark, root))


def customer_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.customer_type_summary(_e(spark, root))


def quarterly_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return rp.quarterly_type_mix(_e(spark, root))


def loyalty_mix(spark: SparkSession, root: str) -> DataFrame:
    return rp.loyalty_mix(_e(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return rp.weekday_profile(_e(spark, root))


def lifetime_revenue_retail(spark: SparkSession, root: str) -> DataFrame:
    return rp.lifetime_revenue_retail(_e(spark, root))


def lifetime_revenue_retail_cohort(spark: SparkSession, root: str) -> DataFrame:
    return rp.lifetime_revenue_retail_cohort(_e(spark, root))


def lifetime_revenue_wholesale(spark: SparkSession, root: str) -> DataFrame:
    return rp.lifetime_revenue_wholesale(_e(spark, root))


def lifetime_revenue_wholesale_cohort(spark: SparkSession, root: str) -> DataFrame:
    return rp.lifetime_revenue_wholesale_cohort(_e(spark, root))


# ------------------------------------------------------------ data quality


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    return qa.audit_nulls(load_raw_tables(spark, root))


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    return qa.check_raw_keys(load_raw_tables(spark, root))


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    return qa.check_raw_links(load_raw_tables(spark, root))


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.check_warehouse(stored_tables(spark, root))


def cascade_delete(
    spark: SparkSession, root: str, deleted_category_ids: tuple[int, ...] = (), deleted_order_ids: tuple[int, ...] = ()
) -> DataFrame:
    """Delete categories and orders with their descendants and write the
    remaining tables; returns the remaining lines."""
    remaining = qa.cascade_delete(stored_tables(spark, root), deleted_category_ids, deleted_order_ids)
    for name in ("subcategories", "products", "orders"):
        publish(spark, remaining[name], root, "after_delete", name)
    lines = publish(spark, remaining["lines"], root, "after_delete", "lines")
    return lines.select("line_id", "order_id", "product_id")


def cascade_update(spark: SparkSession, root: str, renumbering: dict[int, int] | None = None) -> DataFrame:
    """Renumber subcategories, write them, and return each product's new link."""
    changed = qa.cascade_update(stored_tables(spark, root), renumbering or {})
    publish(spark, changed["subcategories"], root, "after_update", "subcategories")
    return changed["products"].select("product_id", "subcategory_id")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return qa.quarantine_summary(load_raw_tables(spark, root))


def price_drift_audit(spark: SparkSession, root: str) -> DataFrame:
    t = stored_tables(spark, root)
    return qa.price_drift_audit(t["lines"], t["products"])


# ------------------------------------------------------- customer analytics


def customer_lifetime_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ca.customer_lifetime_revenue(_e(spark, root))


def cohort_retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = stored_tables(spark, root)
    return ca.cohort_retention_matrix(t["enriched_lines"], t["customers"])


def cohort_revenue_curve(spark: SparkSession, root: str) -> DataFrame:
    t = stored_tables(spark, root)
    return ca.cohort_revenue_curve(t["enriched_lines"], t["customers"])


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return ca.repeat_purchase_rate(_e(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return ca.customer_rfm(_e(spark, root))


def lapsed_customers(spark: SparkSession, root: str) -> DataFrame:
    return ca.lapsed_customers(_e(spark, root))


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    return ca.days_between_orders(_e(spark, root))


def new_vs_returning_sales(spark: SparkSession, root: str) -> DataFrame:
    return ca.new_vs_returning_sales(_e(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return ca.customer_segments(_e(spark, root))


def churn_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return ca.churn_risk_score(_e(spark, root))


def refill_reminders(spark: SparkSession, root: str) -> DataFrame:
    return ca.refill_reminders(_e(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    tables = stored_tables(spark, root)
    return rt.product_recommendations(tables["enriched_lines"], tables["products"], rules=RULES)


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    return rt.customer_value_forecast(_e(spark, root), rules=RULES)


def sales_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return ca.sales_change_drivers(_e(spark, root))


# -------------------------------------------------------- product analytics


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return pa.product_price_history(_e(spark, root))


def pounds_at_day_price(spark: SparkSession, root: str) -> DataFrame:
    tables = stored_tables(spark, root)
    history = pa.product_price_history(tables["enriched_lines"], RULES)
    return pa.pounds_at_day_price(tables["lines"], tables["orders"], history, tables["products"])


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    tables = stored_tables(spark, root)
    history = pa.product_price_history(tables["enriched_lines"], RULES)
    return pa.price_change_effect(tables["lines"], tables["orders"], history)


def subcategory_rename_history(spark: SparkSession, root: str) -> DataFrame:
    tables = stored_tables(spark, root)
    log = spark.read.parquet(table_path(root, "subcategory_names"))
    return rn.subcategory_rename_history(tables["enriched_lines"], log, tables["subcategories"])


def product_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return nm.product_name_variants(load_raw_tables(spark, root).products)


def sales_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return lv.sales_level_shifts(_e(spark, root))


def product_abc_class(spark: SparkSession, root: str) -> DataFrame:
    return pa.product_abc_class(_e(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return pa.top_products_per_category(_e(spark, root))


def gross_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    return pa.gross_margin_by_category(_e(spark, root))


def local_product_share(spark: SparkSession, root: str) -> DataFrame:
    return pa.local_product_share(_e(spark, root))


def pricing_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return pa.pricing_type_mix(_e(spark, root))


def category_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return pa.category_yoy_growth(_e(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return pa.basket_size_distribution(_e(spark, root))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return pa.hourly_sales_profile(_e(spark, root))


def sales_per_sqft_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = stored_tables(spark, root)
    return pa.sales_per_sqft_monthly(t["enriched_lines"], t["locations"])


def category_mix_by_site(spark: SparkSession, root: str) -> DataFrame:
    return pa.category_mix_by_site(_e(spark, root))


def refund_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return pa.refund_rate_by_product(_e(spark, root))


def basket_category_pairs(spark: SparkSession, root: str) -> DataFrame:
    return bs.basket_category_pairs(_e(spark, root))


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    return bs.product_pair_affinity(_e(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return bs.frequent_itemsets(_e(spark, root))


# ------------------------------------------------------ approximate reports


def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    return ax.approx_monthly_customers(_e(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ax.approx_order_value_quantiles(_e(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return ax.approx_top_products(_e(spark, root))


# ----------------------------------------------------------------- forecast


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return fc.sales_forecast(_e(spark, root))


# ------------------------------------------------------------- batch runs


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every warehouse table from the extracts."""
    return store.rebuild(spark, root, RULES)


def exploration_report_run(spark: SparkSession, root: str) -> DataFrame:
    return store.exploration_report_run(spark, root, RULES)


def lifetime_revenue_report_run(spark: SparkSession, root: str) -> DataFrame:
    return store.lifetime_revenue_report_run(spark, root, RULES)
