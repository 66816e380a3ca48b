"""Readers for the raw extracts.

Each reader applies the declared schema of ``larder.sources.schemas``. Paths
come from the caller; nothing here knows where data lives.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sources.schemas import RAW_SCHEMAS


# Wall-clock timestamps in CSV exports, to the microsecond.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_extract(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    fmt: str = "parquet",
    timestamp_format: str = CSV_TIMESTAMP_FORMAT,
    null_value: str = "",
) -> DataFrame:
    """Read one extract (one or many files) with a declared schema.

    ``fmt`` is ``parquet`` or ``csv``; CSV files carry a header row, as the
    register exports do, timestamps in ``timestamp_format`` and NULL as
    ``null_value`` (an unquoted empty field by default). Values are kept as
    exported, surrounding blanks included. A CSV header that lacks a column or
    has them in another order stops the job with an error, and so does a value
    that its column's type can't hold; ``split_csv`` sets such rows apart instead.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", timestamp_format)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", null_value)
            .csv(list(paths))
        )
    if fmt == "parquet":
        return reader.parquet(*paths)
    raise ValueError(f"unsupported extract format: {fmt}")


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    timestamp_format: str = CSV_TIMESTAMP_FORMAT,
    null_value: str = "",
) -> DataFrame:
    """Load flat CSV files as a typed table."""
    return read_extract(spark, paths, schema, fmt="csv", timestamp_format=timestamp_format, null_value=null_value)


def split_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, null_value: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Good rows of CSV files, and the malformed ones with their text in ``malformed``.

    A row is malformed if a value doesn't have its column's type or if it has
    too few or too many fields.
    """
    marked = T.StructType([*schema.fields, T.StructField("malformed", T.StringType())])
    reader = spark.read.option("columnNameOfCorruptRecord", "malformed")
    rows = (
        reader.schema(marked)
        .option("header", True)
        .option("enforceSchema", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", null_value)
        .csv([paths] if isinstance(paths, str) else list(paths))
    )
    # Spark checks only the fields that a query reads, so the filter reads them all.
    rows = rows.where(F.concat_ws("", *[F.col(c).cast("string") for c in schema.names]) >= "")
    return rows.where("malformed is null").drop("malformed"), rows.where("malformed is not null")


def stack_extracts(
    spark: SparkSession,
    paths: Iterable[str],
    schema: T.StructType = RAW_SCHEMAS["order_lines"],
    fmt: str = "parquet",
) -> DataFrame:
    """Combine extract files (for example one per year) into one history.

    All files are scanned as one relation, so the read is split across tasks
    by file and row group. A row exported twice, in one file or across
    files, appears once: ``distinct`` compares NULLs as equal and
    pre-aggregates each task's rows before the shuffle.
    """
    paths = list(paths)
    if not paths:
        raise ValueError("stack_extracts needs at least one path")
    return read_extract(spark, paths, schema, fmt=fmt).distinct()


@dataclass(frozen=True)
class RawTables:
    """The six raw extracts of one store."""

    categories: DataFrame
    subcategories: DataFrame
    products: DataFrame
    store_locations: DataFrame
    order_headers: DataFrame
    order_lines: DataFrame


def table_path(root: str, name: str) -> str:
    """Location of a table ``name`` under a folder of Parquet extracts."""
    return os.path.join(root, f"{name}.parquet")


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named raw extract from ``root``."""
    return read_extract(spark, table_path(root, name), RAW_SCHEMAS[name])


def load_raw_tables(spark: SparkSession, root: str) -> RawTables:
    """Read all six raw extracts stored as ``<root>/<name>.parquet``."""
    return RawTables(**{name: read_raw_table(spark, root, name) for name in RAW_SCHEMAS})
