"""Order header steps: standardize, timestamp, site and anonymous customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import combine_date_time, trim_blank
from larder.operators.rows import parts_for
from larder.plans.rules import StoreRules

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_time"]
_VERSION_FIELDS = ["customer_id", "order_date", "order_time", "payment_type", "station"]


def _versions(headers: DataFrame) -> DataFrame:
    """Header rows with an order number, customer id trimmed (blank -> NULL)."""
    return headers.where(F.col("order_id").isNotNull()).select(
        "order_id",
        trim_blank("customer_id").alias("customer_id"),
        "order_date",
        "order_time",
        "payment_type",
        "station",
        "synced_at",
    )


def _resolve_versions(versions: DataFrame) -> DataFrame:
    """One row per order_id with its winning version, ``winner`` and ``tied``.

    A single aggregate finds, among the rows of the latest ``synced_at``,
    the largest and the smallest version; if they differ, several differing
    rows share the latest sync and the order is ambiguous.
    """
    version = F.struct(*[F.col(c) for c in _VERSION_FIELDS])
    micros = F.unix_micros(F.col("synced_at").cast(T.TimestampType()))
    agg = versions.groupBy("order_id").agg(
        F.max(F.struct(F.col("synced_at").alias("ts"), version.alias("v"))).alias("hi"),
        F.min(F.struct((-micros).alias("ts"), version.alias("v"))).alias("lo"),
    )
    return agg.select(
        "order_id",
        F.col("hi.ts").alias("latest_synced_at"),
        F.col("hi.v").alias("winner"),
        (~F.col("hi.v").eqNullSafe(F.col("lo.v"))).alias("tied"),
    )


def classify_headers(headers: DataFrame, rows: int | None = None) -> DataFrame:
    """Every distinct header version (order number present) with its copies
    and its fate: ``kept``, ``superseded`` or ``ambiguous_versions``.

    Rows are hash-partitioned by ``order_id`` once; counting copies (grouped
    by every column, order included) and resolving versions (grouped by
    order) both reuse that partitioning, so the headers shuffle once. ``rows``
    is the number of headers, if known.
    """
    versions = _versions(headers).repartition(*parts_for(headers.sparkSession, rows), "order_id")
    counted = versions.groupBy(*versions.columns).agg(F.count(F.lit(1)).alias("copies"))
    resolved = _resolve_versions(counted)
    is_winner = F.struct(*[F.col(c) for c in _VERSION_FIELDS]).eqNullSafe(F.col("winner")) & (
        F.col("synced_at") == F.col("latest_synced_at")
    )
    fate = (
        F.when(F.col("tied"), F.lit("ambiguous_versions"))
        .when(is_winner, F.lit("kept"))
        .otherwise(F.lit("superseded"))
    )
    return counted.join(resolved, "order_id", "inner").select(*versions.columns, "copies", fate.alias("fate"))


def orders_from_classified(classified: DataFrame) -> DataFrame:
    """The standardized orders: the kept version of each order."""
    return classified.where(F.col("fate") == "kept").select(*ORDER_COLUMNS)


def quarantine_from_classified(headers: DataFrame, classified: DataFrame) -> DataFrame:
    """Raw header rows that are not kept, with the reason.

    Reasons: ``missing_order_id``, ``repeated_row`` (copies beyond the first
    of a version), ``superseded`` (not the latest version) and
    ``ambiguous_versions`` (every version of an order left out).
    """
    cols = _versions(headers).columns
    missing = headers.where(F.col("order_id").isNull()).select(
        *[trim_blank(c).alias(c) if c == "customer_id" else F.col(c) for c in cols]
    ).withColumn("reason", F.lit("missing_order_id"))
    repeats = (
        classified.where(F.col("copies") > 1)
        .select(*cols, F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("__n"))
        .drop("__n")
        .withColumn("reason", F.lit("repeated_row"))
    )
    dropped = classified.where(F.col("fate") != "kept").select(*cols, F.col("fate").alias("reason"))
    return missing.unionByName(repeats).unionByName(dropped)


def standardize_orders(headers: DataFrame, rows: int | None = None) -> DataFrame:
    """Typed, deduplicated order headers, one row per order_id.

    Rows without an order number are dropped; customer ids lose surrounding
    white space and a blank one becomes NULL (anonymous). When versions of
    an order differ, the latest ``synced_at`` wins; if several differing
    versions share it, the order is left out. Orders without lines stay.
    Each order's rows are read once: their copies and fates need not be told apart.
    """
    versions = _versions(headers).repartition(*parts_for(headers.sparkSession, rows), "order_id")
    kept = _resolve_versions(versions).where(F.col("latest_synced_at").isNotNull() & ~F.col("tied"))
    return kept.select("order_id", *[F.col(f"winner.{c}").alias(c) for c in ORDER_COLUMNS[1:]])


def quarantined_headers(headers: DataFrame) -> DataFrame:
    """Raw header rows that ``standardize_orders`` drops, with the reason."""
    return quarantine_from_classified(headers, classify_headers(headers))


def order_timestamp(orders: DataFrame) -> DataFrame:
    """``order_id, order_datetime``: order date at midnight plus the clock time.

    NULL when the date or time is NULL or the time is not a valid clock time.
    """
    return orders.select("order_id", combine_date_time("order_date", "order_time").alias("order_datetime"))


def location_for(order_date, rules: StoreRules = StoreRules()):
    """Site open on a date: the first site through the cutover, the second after."""
    cutover = F.lit(rules.location_cutover)
    return (
        F.when(order_date <= cutover, F.lit(rules.first_location_id))
        .when(order_date > cutover, F.lit(rules.second_location_id))
        .cast(T.ShortType())
    )


def assign_location(orders: DataFrame, rules: StoreRules = StoreRules()) -> DataFrame:
    """``order_id, location_id``; NULL for an undated order."""
    return orders.select("order_id", location_for(F.col("order_date"), rules).alias("location_id"))


def unknown_customer(orders: DataFrame, rules: StoreRules = StoreRules()) -> DataFrame:
    """Orders with the anonymous customer id in place of NULL."""
    return orders.withColumn("customer_id", F.coalesce(F.col("customer_id"), F.lit(rules.anonymous_customer)))


def ingest_orders(orders_std: DataFrame, rules: StoreRules = StoreRules()) -> DataFrame:
    """The warehouse order table: customer, timestamp and site per order."""
    return unknown_customer(orders_std, rules).select(
        "order_id",
        "customer_id",
        "order_date",
        "order_time",
        combine_date_time("order_date", "order_time").alias("order_datetime"),
        location_for(F.col("order_date"), rules).alias("location_id"),
    )
