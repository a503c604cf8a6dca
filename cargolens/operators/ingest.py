"""Cleaning of the raw order-line export into typed order lines.

Rules, applied per field with built-in expressions only:

* A field is missing when it is null, empty, or a missing token (``NA``,
  ``N/A``, ``null``, ``NaN`` and the like).
* Dimension columns lose leading and trailing Unicode white space; a missing
  dimension becomes the text ``nan`` so it still forms a group.
* Numbers must be plain decimal or exponent notation (``1,299.50`` and ``x``
  are null); whole-number columns accept ``3.0`` as 3.
* Dates are read in three layouts (``6/3/2023 9:05``, ``2023-06-03 09:05:00``,
  ``2023-06-03``); anything else, impossible dates included, is null.
* Lines without a readable order date or revenue are dropped. Repeated and
  re-sent lines are kept: the export does not mark them, and counting them is
  what the downstream reports expect.

Calendar columns and the delivery delay are derived from the typed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.cleaning import (
    clean_dimension,
    date_parts,
    parse_double,
    parse_timestamp,
    parse_whole,
    present,
)

DIMENSIONS = [
    "product_category", "region", "shipping_mode", "customer_segment",
    "order_status", "delivery_status", "department", "product_name",
]

# Output columns and types of the clean order lines, in order.
CLEAN_SCHEMA = [
    ("order_id", "bigint"), ("order_date", "timestamp_ntz"), ("shipping_date", "timestamp_ntz"),
    ("product_category", "string"), ("product_name", "string"), ("department", "string"),
    ("region", "string"), ("sub_region", "string"), ("customer_segment", "string"),
    ("shipping_mode", "string"), ("order_status", "string"), ("delivery_status", "string"),
    ("late_delivery", "int"), ("quantity", "int"), ("unit_price", "double"),
    ("revenue", "double"), ("profit", "double"), ("benefit", "double"),
    ("total_price", "double"), ("actual_shipping_days", "int"),
    ("scheduled_shipping_days", "int"), ("discount_percent", "double"),
    ("profit_margin", "double"), ("customer_city", "string"), ("customer_country", "string"),
    ("order_country", "string"), ("latitude", "double"), ("longitude", "double"),
    ("payment_type", "string"), ("order_year", "int"), ("order_month", "int"),
    ("order_quarter", "int"), ("order_day_of_week", "int"), ("delivery_delay_days", "int"),
    ("order_item_id", "string"), ("customer_id", "string"), ("customer_street", "string"),
    ("customer_state", "string"), ("customer_zipcode", "string"), ("product_id", "string"),
    ("product_image", "string"), ("order_zipcode", "string"),
]
CLEAN_COLUMNS = [name for name, _ in CLEAN_SCHEMA]

# Lines without one of these are dropped.
REQUIRED = ["order_date", "revenue"]

_DERIVED = {"order_year", "order_month", "order_quarter", "order_day_of_week", "delivery_delay_days"}


def typed_field(name: str) -> Column:
    """The typed value of a field of the export, straight from its text; null if it can't be read."""
    kind = dict(CLEAN_SCHEMA)[name]
    return parse_timestamp(F.col(name)) if kind == "timestamp_ntz" else _typed(name, kind)


def _typed(name: str, kind: str):
    c = F.col(name)
    if name in DIMENSIONS:
        return clean_dimension(c)
    if kind == "timestamp_ntz":
        # Spark compiles a projection with a higher-order function field by field. Without one, the
        # code for all fields is a single method, too long for the JVM to optimise.
        field = F.struct(c.alias("text"), F.col(f"_{name}_parts").alias("parts"))
        return F.transform(F.array(field), lambda d: parse_timestamp(d["text"], d["parts"]))[0]
    if kind == "double":
        return parse_double(c)
    if kind in ("int", "bigint"):
        return parse_whole(c, kind)
    return present(c)


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Typed, trimmed order lines from the all-text export (one row per kept line).

    The whole job is one narrow projection and filter: no shuffle, and the
    scan reads only what later operators select.
    """
    dates = [n for n, k in CLEAN_SCHEMA if k == "timestamp_ntz"]
    split = raw.withColumns({f"_{n}_parts": date_parts(F.col(n)) for n in dates})
    typed = split.select(
        *[_typed(n, k).alias(n) for n, k in CLEAN_SCHEMA if n not in _DERIVED]
    ).where(" and ".join(f"{name} is not null" for name in REQUIRED))
    d = F.col("order_date")
    derived = typed.withColumns(
        {
            "order_year": F.year(d),
            "order_month": F.month(d),
            "order_quarter": F.quarter(d),
            "order_day_of_week": F.weekday(d),
            "delivery_delay_days": F.col("actual_shipping_days") - F.col("scheduled_shipping_days"),
        }
    )
    return derived.select(*CLEAN_COLUMNS)


# Partition columns of the stored clean table: order year and month, so date
# filters read only the months they need.
PARTITION_COLUMNS = ["order_year", "order_month"]


def write_clean_lines(lines: DataFrame, path: str) -> None:
    """Write clean lines as a Parquet table partitioned by order year and month.

    Rows are dealt out by month, so that few tasks write to each one; adaptive
    execution merges small months and splits large ones. Inside each file they
    are sorted by order timestamp, so row-group statistics let the scan skip
    groups outside a date range.
    """
    (
        lines.hint("rebalance", *map(F.col, PARTITION_COLUMNS))
        .sortWithinPartitions(*PARTITION_COLUMNS, "order_date")
        .write.mode("overwrite")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_clean_lines(stored: DataFrame) -> DataFrame:
    """A stored clean table in the clean-line column order and types."""
    return stored.select(*[F.col(n).cast(k).alias(n) for n, k in CLEAN_SCHEMA])
