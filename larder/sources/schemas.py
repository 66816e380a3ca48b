"""Declared schemas of the raw extracts.

Extracts are read with these schemas, never inferred, so a changed export
fails at the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)

SUBCATEGORIES = T.StructType(
    [
        T.StructField("subcategory_id", T.LongType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_subcategory", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("subcategory_id", T.LongType()),
        T.StructField("price_each", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("sku", T.StringType()),
    ]
)

STORE_LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.ShortType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("sqft", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("synced_at", T.TimestampNTZType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("tax", T.DoubleType()),
        T.StructField("discount_each", T.DoubleType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "subcategories": SUBCATEGORIES,
    "products": PRODUCTS,
    "store_locations": STORE_LOCATIONS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
}

MONEY = T.DecimalType(8, 2)
WEIGHT = T.DecimalType(10, 4)
