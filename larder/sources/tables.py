"""Table sinks and small literal tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A typed table of literal rows, e.g. the store's sites.

    The rows become one ``inline(array(struct, ...))`` expression, planned
    and evaluated in the JVM like any other column; no Python worker runs
    to produce them.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Store a result as a Parquet table.

    By default an existing table at ``path`` is an error. Jobs pass
    ``mode="overwrite"`` for the folders they manage themselves, where a
    rerun replaces its own earlier output; with ``partition_by`` and the
    session's dynamic partition-overwrite mode only the partitions present
    in ``df`` are replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize_table(
    spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` and return a DataFrame over the written files.

    Reading back cuts the lineage: later steps scan the stored table instead
    of recomputing the plan that produced it, and a lost executor costs a
    re-read, not a rebuild.
    """
    write_table(df, path, partition_by, mode)
    return spark.read.parquet(path)


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Define or replace a session view, so SQL text can query the result."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
