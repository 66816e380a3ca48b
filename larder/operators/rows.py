"""Column and row edits on immutable DataFrames.

Each function is the DataFrame form of a table edit (rename, drop, retype,
add, delete, insert, update): it returns a new DataFrame and leaves Catalyst
free to fuse consecutive edits into one projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that one task should group, sort or join in memory at most.
TASK_ROWS = 500_000


def parts_for(spark: SparkSession, rows: int | None) -> list[int]:
    """How many partitions ``repartition`` should make of so many rows, as a list to pass on.

    Large tables get more than the session's default, so that a task's memory doesn't
    grow with the table. For small ones, or an unknown number of rows, the list is
    empty, which leaves the number to Spark.
    """
    if rows is None or rows <= TASK_ROWS * spark.sparkContext.defaultParallelism:
        return []
    return [max(-(-rows // TASK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def retype_columns(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Convert columns to new types; values that do not fit become NULL."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def add_columns(df: DataFrame, columns: Mapping[str, tuple[T.DataType | str, object]]) -> DataFrame:
    """Add columns ``name -> (type, default)``; a default of None adds NULLs."""
    return df.withColumns({name: F.lit(default).cast(t) for name, (t, default) in columns.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows; columns that ``rows`` lacks are NULL."""
    return df.unionByName(rows, allowMissingColumns=True)


def update_where(df: DataFrame, assignments: Mapping[str, Column], predicate: Column | None = None) -> DataFrame:
    """Set columns on matching rows, reading the old values.

    All right-hand sides see the row as it was before the update, as in a
    single ``UPDATE ... SET a = ..., b = ...`` statement.
    """
    if predicate is None:
        return df.withColumns(dict(assignments))
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()})


def update_from_join(
    df: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, str],
) -> DataFrame:
    """Copy ``source`` columns onto matching rows of ``df``.

    ``assignments`` maps a target column to a source column. ``source`` must
    hold each key once: a matched key that it repeats stops the job with an
    error. Rows without a match keep their values.
    """
    keys = list(keys)
    repeated = F.raise_error("update_from_join: the source repeats a key").cast("boolean")
    renamed = source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.first(src).alias(f"__src_{target}") for target, src in assignments.items()],
    ).withColumn("__matched", F.when(F.col("__rows") > 1, repeated).otherwise(True))
    joined = df.join(renamed, keys, "left")
    out = joined.withColumns(
        {
            target: F.when(F.col("__matched"), F.col(f"__src_{target}")).otherwise(F.col(target))
            for target in assignments
        }
    )
    return out.drop("__matched", "__rows", *[f"__src_{t}" for t in assignments])
