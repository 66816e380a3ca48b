"""Ordered catalogue decisions over whole ranges of product numbers.

A decision renames one subcategory, or sets one attribute of every product in
the given ranges. Later decisions win. What a decision touches depends on fixed
numbers only, so a list can be applied again without changing anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RENAME = "subcategory"
ATTRIBUTES = ("subcategory_id", "pricing_type", "local_product")


@dataclass(frozen=True)
class CatalogEdit:
    """Set ``attribute`` to ``value`` for the products or the subcategory in ``ranges``, (first, last), both included."""

    attribute: str
    value: str | int | bool
    ranges: tuple[tuple[int, int], ...]

    def __post_init__(self):
        if self.attribute not in (RENAME, *ATTRIBUTES):
            raise ValueError(f"unknown catalogue attribute: {self.attribute}")

    def matches(self) -> Column:
        key = F.col("subcategory_id" if self.attribute == RENAME else "product_id")
        return F.exists(F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in self.ranges)), lambda r: key.between(r.a, r.b))


def rename(subcategory_id: int, name: str) -> CatalogEdit:
    return CatalogEdit(RENAME, name, ((subcategory_id, subcategory_id),))


#: The store's decisions about its catalogue.
STORE_EDITS = (
    rename(60, "Salsa"),
    CatalogEdit("subcategory_id", 30, ((396, 398),)),
    CatalogEdit("subcategory_id", 65, ((279, 284), (486, 486))),
    CatalogEdit("local_product", True, ((396, 398), (279, 284), (486, 486), (525, 527))),
    CatalogEdit("pricing_type", "Each", ((407, 446), (475, 481), (655, 662), (736, 743))),
)


def _edited(df: DataFrame, attribute: str, edits: Sequence[CatalogEdit]) -> Column:
    """The attribute after all edits: the last matching one decides."""
    own = [edit for edit in reversed(edits) if edit.attribute == attribute]
    kind = df.schema[attribute].dataType
    found = F.coalesce(*(F.when(edit.matches(), F.lit(edit.value).cast(kind)) for edit in own), F.col(attribute))
    return found.alias(attribute)


def apply_edits(products: DataFrame, subcategories: DataFrame, edits: Sequence[CatalogEdit] = STORE_EDITS) -> tuple[DataFrame, DataFrame]:
    """``(products, subcategories)`` after all edits, with the columns they came with."""
    return (
        products.select(*(_edited(products, c, edits) if c in ATTRIBUTES else c for c in products.columns)),
        subcategories.select(*(_edited(subcategories, c, edits) if c == RENAME else c for c in subcategories.columns)),
    )


def unmatched_edits(products: DataFrame, subcategories: DataFrame, edits: Sequence[CatalogEdit] = STORE_EDITS) -> DataFrame:
    """``edit`` (place in the list, from 1), ``attribute`` and ``value`` of edits that match nothing."""

    def counted(df: DataFrame, renames: bool) -> DataFrame:
        own = [
            F.struct(F.lit(n).alias("edit"), F.lit(e.attribute).alias("attribute"), F.lit(str(e.value)).alias("value"), F.count_if(e.matches()).alias("rows"))
            for n, e in enumerate(edits, 1)
            if (e.attribute == RENAME) == renames
        ]
        empty = "array<struct<edit:int,attribute:string,value:string,rows:bigint>>"
        return df.agg(F.array(*own).cast(empty).alias("edits")).select(F.inline("edits"))

    return counted(products, False).unionByName(counted(subcategories, True)).where("rows = 0").drop("rows")


def with_subcategory_names(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """One row per product with its place, pricing type and local flag."""
    names = subcategories.select("subcategory_id", "subcategory")
    return products.join(names, "subcategory_id", "left").select("product_id", "subcategory_id", "subcategory", "pricing_type", "local_product")
