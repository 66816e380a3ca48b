"""Structured Streaming jobs over arriving order extracts.

Headers and lines arrive as Parquet files in two folders. One streaming
query reads both (a union of two file streams tagged by kind) and hands
every micro-batch to ``foreachBatch``, which merges it into an
``IncrementalWarehouse``. The query's checkpoint records which files each
micro-batch took, and the warehouse ledger records which micro-batches are
merged, so after a stop the job resumes where it left off: a replayed
micro-batch is merged at most once.

``run`` processes everything available and stops (``availableNow``), which
is how a scheduled job drains a landing folder; the same query with a
processing-time trigger runs continuously.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.rules import StoreRules
from larder.sources.schemas import ORDER_HEADERS, ORDER_LINES
from larder.streaming.engine import IncrementalWarehouse, latest
from larder.streaming.line_store import WIDTH, LineStore

#: The file that a row was read from.
FILE = "_metadata.file_path"


def _file_stream(spark: SparkSession, schema, folder: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def extract_stream(
    spark: SparkSession, headers_dir: str | None, lines_dir: str | None, files_per_trigger: int | None = None
) -> DataFrame:
    """One stream of both extracts: for every arriving row, its ``kind`` ('h' or 'l')
    and its ``file``. ``split_batch`` reads the rows themselves.

    ``files_per_trigger`` caps the files a micro-batch takes from each
    folder; by default a micro-batch takes every file that has arrived, so
    the fixed cost of a merge is paid once per arrival wave.
    """
    sources = [("h", ORDER_HEADERS, headers_dir), ("l", ORDER_LINES, lines_dir)]
    parts = [
        _file_stream(spark, schema, folder, files_per_trigger).select(F.lit(kind).alias("kind"), F.col(FILE).alias("file"))
        for kind, schema, folder in sources
        if folder is not None
    ]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def split_batch(batch: DataFrame, headers_dir: str | None, lines_dir: str | None) -> tuple[DataFrame | None, DataFrame | None]:
    """The headers and lines of one micro-batch of ``extract_stream``.

    They are read from the batch's files as ordinary tables, so each reader scans
    one extract and only the columns it needs.
    """
    files = batch.distinct().collect()

    def rows(kind: str, schema, folder: str | None) -> DataFrame | None:
        names = [row.file for row in files if row.kind == kind]
        return batch.sparkSession.read.schema(schema).parquet(folder).where(F.col(FILE).isin(names)) if names else None

    return rows("h", ORDER_HEADERS, headers_dir), rows("l", ORDER_LINES, lines_dir)


def drain(stream: DataFrame, merge: Callable[[DataFrame, int], None], state_dir: str, name: str) -> None:
    """Hand every micro-batch that is available to ``merge``, then stop."""
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()


def run(
    spark: SparkSession,
    headers_dir: str | None,
    lines_dir: str | None,
    catalog_root: str,
    state_dir: str,
    name: str,
    on_merge=None,
    rules: StoreRules = StoreRules(),
    files_per_trigger: int | None = None,
) -> IncrementalWarehouse:
    """Drain the landing folders into the warehouse state under ``state_dir``.

    ``on_merge(warehouse, seq)`` runs after each merged micro-batch, for
    outputs that follow every update.
    """
    warehouse = IncrementalWarehouse(spark, os.path.join(state_dir, "warehouse"), catalog_root, rules)

    def merge(batch: DataFrame, epoch: int) -> None:
        seq = warehouse.merge(f"{name}-{epoch}", *split_batch(batch, headers_dir, lines_dir))
        if seq is not None and on_merge is not None:
            on_merge(warehouse, seq)

    drain(extract_stream(spark, headers_dir, lines_dir, files_per_trigger), merge, state_dir, name)
    return warehouse


# ------------------------------------------------------------------ jobs


def resume_line_stream(spark: SparkSession, headers_dir: str, lines_dir: str, state_dir: str, width: int = WIDTH) -> DataFrame:
    """The warehouse line table fed by the two streams.

    Lines wait among the received rows until their header arrives; the table
    holds each clean line once. Each micro-batch writes only the ranges of
    ``width`` order numbers that it touches.
    """
    store = LineStore(spark, os.path.join(state_dir, "lines"), width)

    def merge(batch: DataFrame, epoch: int) -> None:
        store.merge(f"line_stream-{epoch}", *split_batch(batch, headers_dir, lines_dir))

    drain(extract_stream(spark, headers_dir, lines_dir), merge, state_dir, "line_stream")
    return store.lines()


def streaming_daily_sales(
    spark: SparkSession, headers_dir: str, lines_dir: str, catalog_root: str, state_dir: str
) -> DataFrame:
    """Daily orders and sales kept up to date as rows arrive.

    After every merge the days of the touched orders are recomputed from
    the current lines and appended to an update log (a day whose lines all
    left gets a zero row); the current daily table is each day's latest
    update. No day is ever closed, so a late header or line still lands in
    its day.
    """
    updates = os.path.join(state_dir, "daily_updates")

    def refresh(w: IncrementalWarehouse, seq: int) -> None:
        days = w.touched_days(seq).persist()  # read for the lines and for their totals
        current = w.current_enriched(on_days=days, with_customers=False)
        totals = current.groupBy("order_date").agg(
            F.countDistinct("order_id").alias("orders"), F.sum("sale_amount").cast("decimal(18,2)").alias("sales")
        )
        # A day whose lines all left has no total. One join finds it, so that the lines are read once.
        updated = days.join(totals, "order_date", "left").withColumn("orders", F.coalesce("orders", F.lit(0).cast("bigint")))
        (
            updated.select("order_date", "orders", "sales")
            .withColumn("batch_seq", F.lit(seq))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_seq")
            .parquet(updates)
        )
        days.unpersist()

    def catch_up(w: IncrementalWarehouse, _seq: int | None = None) -> None:
        """Refresh every merged batch without an update, such as one merged just before a stop."""
        merged = {r.batch_seq for r in w.table("ledger").select("batch_seq").collect()}
        try:
            done = {r.batch_seq for r in spark.read.parquet(updates).select("batch_seq").distinct().collect()}
        except AnalysisException:
            done = set()
        for seq in sorted(merged - done):
            refresh(w, seq)

    catch_up(run(spark, headers_dir, lines_dir, catalog_root, state_dir, "daily_sales", on_merge=catch_up))
    log = spark.read.parquet(updates)
    return latest(log, "order_date").where(F.col("orders") > 0).select("order_date", "orders", "sales")


def streaming_customer_cohorts(
    spark: SparkSession, headers_dir: str, catalog_root: str, state_dir: str
) -> DataFrame:
    """Each loyalty customer's cohort, from the header stream alone.

    A late earlier order re-touches its customer, whose cohort is then
    recomputed from all their orders and moves back.
    """
    w = run(spark, headers_dir, None, catalog_root, state_dir, "customer_cohorts")
    return w.current_customers().select("customer_id", "cohort_month", "cohort_quarter")


def streaming_wholesale_flags(
    spark: SparkSession, headers_dir: str, lines_dir: str, catalog_root: str, state_dir: str
) -> DataFrame:
    """Each loyalty customer's type, updated as spending streams in.

    Returns can lower a customer's spend on a product, so a customer may
    fall back to Retail; every merge recomputes the touched customers.
    """
    w = run(spark, headers_dir, lines_dir, catalog_root, state_dir, "wholesale_flags")
    return w.current_customers().select("customer_id", "customer_type")
