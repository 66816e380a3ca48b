"""The store's business rules, as parameters of the warehouse build.

Every literal the build depends on (category names, product lists, the
location cutover, the wholesale threshold) lives here, so another store, or
another catalogue, is a different ``StoreRules`` rather than different code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class StoreRules:
    # --- customers -------------------------------------------------------
    # Category names whose products mark a wholesale buyer.
    wholesale_categories: tuple[str, ...] = ("Whls_Grocery", "Whls_Selling Supplies")
    # Products in those categories that are also sold retail.
    wholesale_excluded_products: tuple[int, ...] = (86,)
    # Lifetime spend on one wholesale product above which a customer is Wholesale.
    wholesale_threshold: Decimal = Decimal("75.00")
    # Customer id given to anonymous sales.
    anonymous_customer: str = "Unknown"
    # Customer types.
    retail: str = "Retail"
    wholesale: str = "Wholesale"
    # Cohort label of a customer with no dated order.
    undated_cohort: str = "AssignCohort"

    # --- products --------------------------------------------------------
    # Catch-all product that takes lines sold without a product.
    placeholder_product_id: int = 2000
    placeholder_product_name: str = "No Product"
    placeholder_subcategory_id: int = 26
    # Categories whose products sell by the unit.
    each_categories: tuple[str, ...] = ("Accessories", "Containers", "Events", "Gift Card", "Grab & Go")
    # Products sold by the unit whatever their category.
    each_product_ids: tuple[int, ...] = (2000,)
    # Ranges of such products, (first, last), both included.
    each_product_ranges: tuple[tuple[int, int], ...] = ()
    # Name fragments (case-insensitive) of products sold by the unit.
    each_name_fragments: tuple[str, ...] = ("whls", "polka")
    # Name fragment (case-insensitive) of wholesale packs.
    wholesale_pack_fragment: str = "whls"

    # --- taxonomy edits ----------------------------------------------------
    # New subcategories (id, name, category_id) added by hand.
    new_subcategories: tuple[tuple[int, str, int], ...] = ()
    # New names of subcategories, subcategory_id -> name.
    subcategory_renames: tuple[tuple[int, str], ...] = ()
    # Product moves into subcategories, product_id -> subcategory_id.
    product_moves: tuple[tuple[int, int], ...] = ()
    # Subcategory moves into categories, subcategory_id -> category_id.
    subcategory_moves: tuple[tuple[int, int], ...] = ((30, 8), (59, 8))
    # Wholesale subcategories added under one category before remapping packs.
    wholesale_subcategory_category: int = 6
    wholesale_subcategories: tuple[tuple[int, str], ...] = (
        (90, "Vinegars"),
        (91, "Baking"),
        (92, "Sweeteners"),
        (93, "Flours"),
        (94, "Seeds and Grains"),
        (95, "Condiments"),
        (96, "Canned"),
        (97, "Salts"),
        (98, "Nuts"),
        (99, "Nut Butters"),
        (100, "Oils"),
        (101, "Herbs and Spices"),
        (102, "Dairy"),
    )
    # Old subcategory -> wholesale subcategory for packs, in the store's order.
    wholesale_remap: tuple[tuple[int, int], ...] = (
        (8, 90),
        (11, 91),
        (12, 92),
        (13, 93),
        (17, 94),
        (24, 95),
        (31, 96),
        (33, 97),
        (38, 98),
        (39, 99),
        (40, 100),
        (43, 101),
        (45, 102),
        (25, 66),
    )
    # Single product moves applied after the pack remap, product -> subcategory.
    post_remap_moves: tuple[tuple[int, int], ...] = ((5, 32),)
    # Local products: subcategories of this category, this subcategory, and listed ids.
    local_category_id: int = 8
    local_subcategory_id: int = 60
    local_product_ids: tuple[int, ...] = ()
    # Local products also moved to a subcategory, product_id -> subcategory_id.
    local_product_moves: tuple[tuple[int, int], ...] = ()
    # Category merges, applied in order. Each is ("category", from, to) or
    # ("subcategory", subcategory_id, to_category).
    category_merges: tuple[tuple[str, int, int], ...] = (
        ("category", 8, 3),
        ("category", 11, 3),
        ("category", 12, 3),
        ("subcategory", 51, 5),
        ("category", 7, 6),
        ("subcategory", 55, 16),
        ("subcategory", 56, 16),
        ("subcategory", 63, 16),
    )
    # Categories created by the merge step, (id, name).
    new_categories: tuple[tuple[int, str], ...] = ((16, "Other"),)

    # --- sites -------------------------------------------------------------
    # The first site serves orders on or before the cutover, the second after it.
    location_cutover: dt.date = dt.date(2021, 9, 19)
    first_location_id: int = 1
    second_location_id: int = 2

    # --- reports -------------------------------------------------------------
    # Categories of the per-category moving average report.
    trend_categories: tuple[str, ...] = ("Grocery", "Body Care", "Local Love")
    # Customers left out of retail lifetime revenue (the owners' own account).
    lifetime_excluded_customers: tuple[str, ...] = ("90000001",)

    # --- execution -------------------------------------------------------------
    # Catalogue tables at most this many rows are broadcast to the fact side;
    # larger ones are joined by shuffle.
    broadcast_row_limit: int = 2_000_000
