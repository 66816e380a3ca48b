"""Incremental warehouse: merge new batches of raw rows without a rebuild.

State lives in tables under one folder on shared storage, each partitioned by the
merge that wrote its rows (``batch_seq``):

* ``landed/order_headers``, ``landed/order_lines`` - raw rows as received;
* ``ledger`` - which batch ids are merged, with their sequence numbers;
* ``orders`` - the orders whose headers came with a merge, as they are after it;
  ``replaced`` names those with earlier headers, whose earlier rows no longer count;
* ``customers_log`` - the new state of every customer touched, or a tombstone.

A merge computes the orders named by its headers, and the customers whose orders or
wholesale purchases changed, with the same functions as the full build. Lines are
cleaned when read: a reader brings each order's lines together anyway, to join them
with their order, and there copies meet and lines without a header fall out. So a
merge only stores its lines, and the merged state equals a full build over all rows
landed so far, whatever the split into batches and their order.

A customer's type and cohort are kept once, not on every line, so a change does
not rewrite the customer's history: ``current_enriched`` joins them when read.

A merge is idempotent: a batch id already in the ledger is skipped, and a
merge interrupted before its ledger entry is redone under the same sequence
number, overwriting only its own partitions.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.joins import broadcast_if
from larder.plans import catalog as cat
from larder.plans import customers as cust
from larder.plans import lines as ln
from larder.plans import orders as od
from larder.plans.rules import StoreRules
from larder.plans.warehouse import catalogue_is_small, enrich_sales_lines
from larder.sources.extracts import RawTables, read_raw_table
from larder.sources.schemas import ORDER_HEADERS, ORDER_LINES
from larder.sources.tables import literal_table

SEQ = "batch_seq"
CUSTOMER_DDL = "customer_id string, customer_type string, cohort_month date, cohort_quarter string"
ORDER_DDL = (
    "order_id bigint, customer_id string, order_date date, order_time string, "
    "order_datetime timestamp_ntz, location_id smallint"
)


def latest(log: DataFrame, key: str) -> DataFrame:
    """Rows of each key's latest merge (one or many rows per key)."""
    newest = log.groupBy(key).agg(F.max(SEQ).alias(SEQ))
    return log.join(newest, [key, SEQ], "left_semi")


class IncrementalWarehouse:
    """Merge batches of raw order headers and lines into warehouse tables.

    ``catalog_root`` holds the catalogue extracts (products, subcategories,
    categories, store sites), which do not stream.
    """

    def __init__(self, spark: SparkSession, state_dir: str, catalog_root: str, rules: StoreRules = StoreRules()):
        self.spark = spark
        self.state_dir = state_dir
        self.rules = rules
        raw = RawTables(
            **{
                name: read_raw_table(spark, catalog_root, name)
                for name in ("categories", "subcategories", "products", "store_locations")
            },
            order_headers=literal_table(spark, [], ORDER_HEADERS),
            order_lines=literal_table(spark, [], ORDER_LINES),
        )
        self.small = catalogue_is_small(raw, rules.broadcast_row_limit)
        self.catalog = cat.build_catalog(raw.products, raw.subcategories, raw.categories, rules, self.small)
        self.attrs = self.catalog.product_attributes()
        self._staged: list[DataFrame] = []

    # ------------------------------------------------------------ storage

    def path(self, name: str) -> str:
        return os.path.join(self.state_dir, name)

    def table(self, name: str) -> DataFrame | None:
        """A state table by name, or None before its first write."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    def _landed(self, name: str, schema: T.StructType, last: int) -> DataFrame:
        """Raw rows received up to merge ``last``."""
        with_seq = T.StructType([*schema.fields, T.StructField(SEQ, T.IntegerType())])
        try:
            return self.spark.read.schema(with_seq).parquet(self.path(f"landed/{name}")).where(F.col(SEQ) <= last)
        except AnalysisException:
            return literal_table(self.spark, [], with_seq)

    def _append(self, df: DataFrame, name: str, seq: int) -> None:
        """Write ``df`` as partition ``seq`` of table ``name``, replacing
        only that partition (a redone merge overwrites its own output)."""
        df.write.mode("overwrite").parquet(os.path.join(self.path(name), f"{SEQ}={seq}"))

    def _stage(self, df: DataFrame) -> DataFrame:
        """Keep an intermediate of a merge for the merge's later steps.

        The copy is persisted (memory, spilling to disk) rather than written:
        it lives only until the merge ends, and a lost block is recomputed
        from the landed tables, which are on shared storage.
        """
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        self._staged.append(kept)
        return kept

    def _next_seq(self, batch_id: str) -> int | None:
        ledger = self.table("ledger")
        if ledger is None:
            return 0
        row = ledger.agg(
            F.max(F.when(F.col("batch_id") == batch_id, F.lit(1))).alias("seen"), F.max(SEQ).alias("top")
        ).collect()[0]
        if row["seen"]:
            return None
        return 0 if row["top"] is None else int(row["top"]) + 1

    def merged_batches(self) -> list[str]:
        ledger = self.table("ledger")
        return [] if ledger is None else [r.batch_id for r in ledger.orderBy(SEQ).collect()]

    # ------------------------------------------------------------ current

    def _last(self) -> int:
        """The last finished merge; -1 before the first."""
        ledger = self.table("ledger")
        return -1 if ledger is None else ledger.agg(F.max(SEQ)).first()[0]

    def _log(self, name: str, ddl: str, last: int | None = None) -> DataFrame:
        """Rows that merges up to ``last`` wrote to a state table; by default, every finished merge."""
        last = self._last() if last is None else last
        ddl = f"{ddl}, {SEQ} int"
        try:
            return self.spark.read.schema(ddl).parquet(self.path(name)).where(F.col(SEQ) <= last)
        except AnalysisException:
            return literal_table(self.spark, [], ddl).where(F.col(SEQ) <= last)

    def current_orders(self, last: int | None = None) -> DataFrame:
        """Orders that no later merge has replaced."""
        newer = self._log("replaced", "order_id bigint", last).withColumnRenamed(SEQ, "__newer")
        rows = self._log("orders", ORDER_DDL, last)
        replaced = (rows["order_id"] == newer["order_id"]) & (rows[SEQ] < newer["__newer"])
        return rows.join(newer, replaced, "left_anti").drop(SEQ)

    def _received_lines(self, last: int | None = None) -> DataFrame:
        """Each priced line received so far once, also those that wait for their header."""
        landed = self._landed("order_lines", ORDER_LINES, self._last() if last is None else last)
        return ln.drop_null_amounts(ln.standardize_lines(landed, landed.count()))

    def current_lines(self, last: int | None = None) -> DataFrame:
        """Current clean lines, before the placeholder product."""
        return ln.remove_orphan_lines(self._received_lines(last), self.current_orders(last))[0]

    def current_customers(self) -> DataFrame:
        log = self._log("customers_log", f"{CUSTOMER_DDL}, present boolean")
        state = F.struct("customer_type", "cohort_month", "cohort_quarter", "present")
        return log.groupBy("customer_id").agg(F.max_by(state, SEQ).alias("now")).where("now.present").select(
            "customer_id", "now.customer_type", "now.cohort_month", "now.cohort_quarter"
        )

    def current_enriched(self, on_days: DataFrame | None = None, with_customers: bool = True) -> DataFrame:
        """Current enriched lines; with ``on_days`` (an ``order_date`` column), just
        the lines dated on those days. Readers that need no customer type and cohort
        save a join by leaving them NULL (``with_customers``)."""
        orders = self.current_orders()
        if on_days is not None:
            orders = orders.join(on_days, "order_date", "left_semi")
        return enrich_sales_lines(
            ln.assign_placeholder(self._received_lines(), self.rules),
            orders,
            self.current_customers() if with_customers else literal_table(self.spark, [], CUSTOMER_DDL),
            self.attrs,
            self.small,
            self.rules,
            order_rows=self._log("orders", ORDER_DDL).count() if with_customers else None,
        )

    def touched_days(self, seq: int) -> DataFrame:
        """Days of the orders that merge ``seq`` brought, changed or added lines to,
        with the days that changed orders were dated on before."""
        orders, replaced = self._log("orders", ORDER_DDL, seq), self._log("replaced", "order_id bigint", seq)
        new, earlier = orders.where(F.col(SEQ) == seq), orders.where(F.col(SEQ) < seq)
        before = earlier.join(replaced.where(F.col(SEQ) == seq), "order_id", "left_semi")
        days = self._stage(new.unionByName(before).where("order_date is not null").select("order_date").distinct())
        # Late lines matter only to orders of other days, which are few or none when a batch is large.
        others = earlier.where("order_date is not null").join(days, "order_date", "left_anti").select("order_id", "order_date")
        if others.isEmpty():
            return days
        lines = self._landed("order_lines", ORDER_LINES, seq).where(F.col(SEQ) == seq).select("order_id")
        return days.unionByName(lines.join(others, "order_id").select("order_date").distinct())

    # -------------------------------------------------------------- merge

    def merge(self, batch_id: str, headers: DataFrame | None, lines: DataFrame | None) -> int | None:
        """Merge one batch of raw rows; returns its sequence number, or None
        if the batch id was merged before."""
        seq = self._next_seq(batch_id)
        if seq is None:
            return None
        spark, rules = self.spark, self.rules
        headers = headers if headers is not None else literal_table(spark, [], ORDER_HEADERS)
        lines = lines if lines is not None else literal_table(spark, [], ORDER_LINES)
        self._append(headers.select(*ORDER_HEADERS.fieldNames()), "landed/order_headers", seq)
        self._append(lines.select(*ORDER_LINES.fieldNames()), "landed/order_lines", seq)
        this, before = F.col(SEQ) == seq, F.col(SEQ) < seq

        # Orders: the headers of this batch, with earlier ones of the same orders.
        received = self._landed("order_headers", ORDER_HEADERS, seq)
        named = received.where(this).select("order_id")
        self._append(received.where(before).select("order_id").join(named, "order_id", "left_semi").distinct(), "replaced", seq)
        replaced = self._log("replaced", "order_id bigint", seq).where(this).select("order_id")
        versions = received.where(this).unionByName(
            received.where(before).join(replaced, "order_id", "left_semi").select(*received.columns)
        )
        self._append(od.ingest_orders(od.standardize_orders(versions, named.count()), rules), "orders", seq)

        # Customers who gained, changed or lost an order or a wholesale purchase: type and cohort from all their orders.
        catalog = (self.catalog.products_revised, self.catalog.subcategories_revised, self.catalog.categories_raw)
        purchases = self._landed("order_lines", ORDER_LINES, seq).join(
            broadcast_if(cust.wholesale_products(*catalog, rules), self.small), "product_id", "left_semi"
        )
        written = self._log("orders", ORDER_DDL, seq)
        extended = replaced.unionByName(purchases.where(this).select("order_id"))
        changed = written.where(this).unionByName(
            written.where(before).join(extended, "order_id", "left_semi").select(*written.columns)
        )
        touched = self._stage(
            changed.where(F.col("customer_id") != rules.anonymous_customer).select("customer_id").distinct()
        )
        their_orders = self.current_orders(seq).join(touched, "customer_id", "left_semi")
        clean = ln.drop_null_amounts(ln.standardize_lines(purchases))
        wholesale = cust.wholesale_customers(clean, their_orders, *catalog, rules, self.small)
        fresh = cust.build_customer_dimension(their_orders, wholesale, rules).withColumn("present", F.lit(True))
        states = touched.join(fresh, "customer_id", "left").withColumn("present", F.coalesce("present", F.lit(False)))
        self._append(states, "customers_log", seq)
        self._append(literal_table(spark, [(batch_id,)], "batch_id string"), "ledger", seq)
        for kept in self._staged:
            kept.unpersist()
        self._staged.clear()
        return seq
