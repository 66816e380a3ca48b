"""The line table of arriving extracts, kept in ranges of order numbers.

Order numbers rise with time, so a batch touches the latest ranges and a few
older ones, where something came late. Raw rows are stored by range. A merge reads
and cleans the touched ranges alone and writes them as new files; what it costs
depends on the batch, not on the history.

Readers see the ranges that a publication names. It is written last and in one
piece, so a stop leaves the table as it was, and a batch that was published is
not merged again.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.rows import parts_for
from larder.plans import lines as ln
from larder.plans import orders as od
from larder.plans.rules import StoreRules
from larder.sources.schemas import ORDER_HEADERS, ORDER_LINES
from larder.sources.tables import literal_table

#: Orders to a range by default: about 128 MB of lines at five lines an order.
WIDTH = 500_000
PUBLISHED = "batch string, merge int, orders bigint, filled boolean"


class LineStore:
    """Clean lines of all headers and lines merged so far.

    ``width`` is the number of order numbers in a range; a store keeps the width it
    was begun with.
    """

    def __init__(self, spark: SparkSession, folder: str, width: int = WIDTH, rules: StoreRules = StoreRules()):
        self.spark, self.folder, self.width, self.rules = spark, folder, width, rules

    def _path(self, *parts: str) -> str:
        return os.path.join(self.folder, *parts)

    def _write(self, df: DataFrame, name: str, merge: int, *by: str) -> None:
        """Write a table's part of one merge, in place of what a stopped try has left."""
        df.write.mode("overwrite").partitionBy(*by).parquet(self._path(name, f"merge={merge}"))

    def raw_rows(self, name: str, schema: T.StructType, ranges: list[int]) -> DataFrame:
        """Rows received for some ranges; other ranges' files are not read."""
        wanted = T.StructType([*schema.fields, T.StructField("merge", T.IntegerType()), T.StructField("orders", T.LongType())])
        try:
            rows = self.spark.read.schema(wanted).parquet(self._path(name))
        except AnalysisException:
            return literal_table(self.spark, [], schema)
        return rows.where(F.col("orders").isin(ranges)).select(*schema.names)

    def _published(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(PUBLISHED).parquet(self._path("published", "*"))
        except AnalysisException:
            return None

    def merge(self, batch: str, headers: DataFrame | None, lines: DataFrame | None) -> list[int]:
        """Add a batch of raw rows; returns the ranges that were written anew.

        A batch that is already in the table changes nothing. Rows without an order
        number belong to no order and are left out.
        """
        published, merge = self._published(), 0
        if published is not None:
            done = published.agg(F.max("merge").alias("last"), F.count_if(F.col("batch") == batch).alias("times")).first()
            if done.times:
                return []
            merge = done.last + 1
        received, ranges = {"order_headers": (headers, ORDER_HEADERS), "order_lines": (lines, ORDER_LINES)}, set()
        for name, (rows, schema) in received.items():
            rows = literal_table(self.spark, [], schema) if rows is None else rows.where("order_id is not null")
            placed = rows.select(*schema.names, F.floor(F.col("order_id") / self.width).alias("orders"))
            self._write(placed, name, merge, "orders")
            landed = self.spark.read.schema(placed.schema).parquet(self._path(name, f"merge={merge}"))
            ranges |= {row.orders for row in landed.select("orders").distinct().collect()}
        touched = sorted(ranges)

        headers, lines = self.raw_rows("order_headers", ORDER_HEADERS, touched), self.raw_rows("order_lines", ORDER_LINES, touched)
        orders, rows = od.standardize_orders(headers, headers.count()), lines.count()
        kept, _ = ln.remove_orphan_lines(ln.standardize_lines(lines, rows), orders)
        clean = ln.assign_placeholder(ln.drop_null_amounts(kept), self.rules)
        placed = clean.withColumn("orders", F.floor(F.col("order_id") / self.width))
        if parts := parts_for(self.spark, rows):  # few files to a range, whatever the number of tasks
            placed = placed.repartition(*parts, "orders", F.pmod(F.xxhash64("order_id"), F.lit(8)))
        self._write(placed, "lines", merge, "orders")
        written = self.spark.read.schema(placed.schema).parquet(self._path("lines", f"merge={merge}"))
        filled = {row.orders for row in written.select("orders").distinct().collect()}
        entry = [(batch, merge, k, k in filled) for k in touched] or [(batch, merge, None, False)]
        self.spark.createDataFrame(entry, PUBLISHED).coalesce(1).write.mode("overwrite").parquet(self._path("published", f"{merge:08d}"))
        return touched

    def lines(self) -> DataFrame:
        """The line table as last published."""
        published, schema = self._published(), ln.assign_placeholder(ln.standardize_lines(literal_table(self.spark, [], ORDER_LINES)), self.rules).select(*ln.LINE_COLUMNS).schema
        newest = [] if published is None else published.groupBy("orders").agg(F.max_by(F.struct("merge", "filled"), "merge").alias("at")).where("at.filled").collect()
        if not newest:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*(self._path("lines", f"merge={row['at'].merge}", f"orders={row.orders}") for row in newest))
