"""Totals for every choice of dimensions, with distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.rows import parts_for


def cube_by_member(
    cells: DataFrame, dims: Sequence[str], sums: Mapping[str, str], member: str, rows: int | None = None
) -> DataFrame:
    """The cube of ``dims``: ``left_out``, each dimension, each of ``sums`` and ``members``.

    ``sums`` maps a new column to the column that it adds up, ``members`` is the number of distinct
    non-NULL ``member`` values, and ``left_out`` has a bit for each dimension
    that is left out, the first one being the highest, as ``grouping_id`` has.

    ``cells`` holds one row for each member and combination of dimensions; ``rows``
    is about how many there are. They are shuffled by member once. A member's rows
    are then multiplied by the choices and added up where they are, so only
    totals travel on.
    """
    kinds, n = cells.schema, len(dims)

    def choice(left_out: int) -> Column:
        shown = (F.lit(None).cast(kinds[d].dataType) if left_out >> (n - 1 - k) & 1 else F.col(d) for k, d in enumerate(dims))
        return F.struct(F.lit(left_out).alias("left_out"), *(c.alias(d) for c, d in zip(shown, dims)))

    # A row becomes 2 ** n rows, half of which are usually alike.
    parts = parts_for(cells.sparkSession, None if rows is None else rows * 2 ** (n - 1))
    dealt = cells.repartition(*parts, member)
    every = dealt.select(F.col(member).alias("__member"), *(F.col(c).alias(f"__{name}") for name, c in sums.items()), F.explode(F.array(*map(choice, range(2**n)))).alias("__c"))
    every = every.select("__member", *(f"__{name}" for name in sums), "__c.*")
    own = every.groupBy("__member", "left_out", *dims).agg(*(F.sum(f"__{name}").alias(f"__{name}") for name in sums))
    return own.groupBy("left_out", *dims).agg(*(F.sum(f"__{name}").alias(name) for name in sums), F.count("__member").alias("members"))
