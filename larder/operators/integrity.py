"""Data-quality and integrity jobs over whole tables.

Key constraints are checked after the fact, by jobs that scan each table
once: NULL audits are one aggregate per table, key checks one grouped count,
and foreign keys a pre-aggregated anti join (the child is reduced to
distinct key values with their row counts before it meets the parent).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_audit(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per listed ``(table_name, column_name)`` with its NULL count.

    Each table is scanned once, counting all its listed columns together.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in columns:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, cols in by_table.items():
        counts = tables[table].agg(
            *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(c) for c in cols]
        )
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_rows)").select(
                F.lit(table).alias("table_name"), "column_name", F.coalesce("null_rows", F.lit(0)).alias("null_rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """``key_value, rows`` for key values that are NULL or held by several rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
        F.col(key).cast("string").alias("key_value"), "rows"
    )


def primary_key_check(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``table_name, key_value, rows`` for every NULL or repeated key."""
    parts = [key_violations(df, key).select(F.lit(name).alias("table_name"), "*") for name, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    child_column: str
    parent: str
    parent_column: str


def orphans(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``key_value, child_rows``: non-NULL child keys with no parent row."""
    keys = child.where(F.col(child_column).isNotNull()).groupBy(child_column).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias(child_column)).distinct()
    return keys.join(parents, child_column, "left_anti").select(F.col(child_column).alias("key_value"), "child_rows")


def foreign_key_check(tables: Mapping[str, DataFrame], links: Sequence[ForeignKey]) -> DataFrame:
    """``child_table, child_column, key_value, child_rows`` per orphan key."""
    parts = [
        orphans(tables[fk.child], fk.child_column, tables[fk.parent], fk.parent_column).select(
            F.lit(fk.child).alias("child_table"), F.lit(fk.child_column).alias("child_column"), "key_value", "child_rows"
        )
        for fk in links
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_report(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str],
    links: Sequence[ForeignKey],
) -> DataFrame:
    """One row per constraint with its number of violating rows.

    Primary keys are named ``pk_<table>``: rows whose key is NULL or shared
    with another row. Foreign keys: child rows with a non-NULL key absent
    from the parent.
    """
    parts = []
    for table, key in primary_keys.items():
        v = key_violations(tables[table], key).agg(F.sum("rows").alias("violations"))
        parts.append(v.select(F.lit(f"pk_{table}").alias("constraint_name"), F.lit("primary key").alias("kind"), "violations"))
    for fk in links:
        v = orphans(tables[fk.child], fk.child_column, tables[fk.parent], fk.parent_column).agg(
            F.sum("child_rows").alias("violations")
        )
        parts.append(v.select(F.lit(fk.name).alias("constraint_name"), F.lit("foreign key").alias("kind"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("constraint_name", "kind", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def delete_descendants(child: DataFrame, key: str, deleted_parent_keys: DataFrame) -> DataFrame:
    """Child rows whose ``key`` is not among the deleted parent keys.

    Rows with a NULL key stay: they are not below any deleted parent.
    """
    gone = deleted_parent_keys.select(F.col(deleted_parent_keys.columns[0]).alias(key)).distinct()
    return child.join(gone, key, "left_anti")


def carry_key_change(child: DataFrame, key: str, mapping: DataFrame) -> DataFrame:
    """Replace ``key`` by its new value where ``mapping`` (old, new) lists it."""
    old, new = mapping.columns[:2]
    m = mapping.select(F.col(old).alias(key), F.col(new).alias("__new"))
    return child.join(m, key, "left").withColumn(key, F.coalesce(F.col("__new"), F.col(key))).drop("__new")
