"""Where jobs write their tables.

Tables go under ``spark.larder.warehouse.dir`` when the session sets it,
otherwise under ``<spark.checkpoint.dir>/larder``; both name storage that
every executor reaches. Each source folder gets its own sub-folder, so
builds of different extracts never overwrite each other.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from larder.session import shared_dir
from larder.sources.tables import write_table

WAREHOUSE_DIR_CONF = "spark.larder.warehouse.dir"


def warehouse_root(spark: SparkSession, source: str) -> str:
    base = spark.conf.get(WAREHOUSE_DIR_CONF, None) or os.path.join(shared_dir(spark), "larder")
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(source)) or "root"
    return os.path.join(base, f"{name}-{tag}")


def table_dir(spark: SparkSession, source: str, *parts: str) -> str:
    return os.path.join(warehouse_root(spark, source), *parts)


def publish(spark: SparkSession, df: DataFrame, source: str, *parts: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a table of this library's warehouse folder, replacing
    the table of an earlier run, and return a DataFrame over the written
    files."""
    path = table_dir(spark, source, *parts)
    write_table(df, path, partition_by, mode="overwrite")
    return spark.read.parquet(path)
