"""Readers for the order-line export and the other operational tables.

The order feed is always read with a declared all-text schema: the export
writes every field as text, and typing happens in one place
(:func:`cargolens.operators.ingest.clean_order_lines`) so that a malformed
field becomes null instead of failing the scan or silently changing a column's
inferred type from one file to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical field names of the order-line export, in the export's column order.
FEED_COLUMNS = [
    "order_item_id", "payment_type", "actual_shipping_days", "scheduled_shipping_days",
    "benefit", "revenue", "delivery_status", "late_delivery", "product_category",
    "customer_city", "customer_country", "customer_id", "customer_street",
    "customer_state", "customer_zipcode", "customer_segment", "department", "latitude",
    "longitude", "region", "order_date", "order_id", "discount_percent", "profit_margin",
    "quantity", "total_price", "profit", "sub_region", "order_country", "order_status",
    "product_id", "product_name", "unit_price", "product_image", "order_zipcode",
    "shipping_date", "shipping_mode",
]

FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])

# Header names of the shop system's CSV export and the canonical names they map to.
CSV_HEADER_NAMES = {
    "Order Id": "order_id",
    "order date (DateOrders)": "order_date",
    "shipping date (DateOrders)": "shipping_date",
    "Category Name": "product_category",
    "Product Name": "product_name",
    "Department Name": "department",
    "Market": "region",
    "Order Region": "sub_region",
    "Customer Segment": "customer_segment",
    "Shipping Mode": "shipping_mode",
    "Order Status": "order_status",
    "Delivery Status": "delivery_status",
    "Late_delivery_risk": "late_delivery",
    "Order Item Quantity": "quantity",
    "Product Price": "unit_price",
    "Sales": "revenue",
    "Order Profit Per Order": "profit",
    "Benefit per order": "benefit",
    "Order Item Total": "total_price",
    "Days for shipping (real)": "actual_shipping_days",
    "Days for shipment (scheduled)": "scheduled_shipping_days",
    "Order Item Discount Rate": "discount_percent",
    "Order Item Profit Ratio": "profit_margin",
    "Customer City": "customer_city",
    "Customer Country": "customer_country",
    "Order Country": "order_country",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Type": "payment_type",
}


def read_order_feed(spark: SparkSession, path: str) -> DataFrame:
    """The order-line export stored as Parquet, every field as text."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_order_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", multi_line: bool = True) -> DataFrame:
    """The shop system's CSV export (Latin-1, header row), renamed to canonical names.

    Every field is read as text. Headers outside :data:`CSV_HEADER_NAMES` keep
    their name; canonical columns the file lacks are added as null so the
    result always carries the full feed schema. A quoted field may hold line
    breaks, so each file is read by one task: deliver large exports as many
    files. For an export known to have no such breaks, ``multi_line=False``
    splits files across tasks; with them it would lose records.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    renamed = raw.withColumnsRenamed({k: v for k, v in CSV_HEADER_NAMES.items() if k in raw.columns})
    missing = {c: F.lit(None).cast("string") for c in FEED_COLUMNS if c not in renamed.columns}
    return renamed.withColumns(missing) if missing else renamed


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Any of the typed operational tables (questions, scenarios, stock policies)."""
    return spark.read.parquet(path)
