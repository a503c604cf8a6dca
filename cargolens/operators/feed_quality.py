"""What cleaning the order export loses, and which lines the shop system sent twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cargolens.functions.cleaning import is_missing
from cargolens.operators.ingest import CLEAN_COLUMNS, REQUIRED, typed_field
from cargolens.sources.feed import FEED_COLUMNS

REPORT_SCHEMA = "column string, total_rows bigint, missing bigint, unreadable bigint, dropped bigint"


def _lost(name: str) -> Column:
    """True if cleaning turns the field into null."""
    return typed_field(name).isNull()


def write_set_aside(raw: DataFrame, path: str) -> DataFrame:
    """Writes the rows that cleaning drops, as received, and returns the loss of each column.

    The table at ``path`` has the export's columns and ``reasons``, the required columns that are
    missing or unreadable. The report has one row for each column: all rows, those without a
    value, those whose value can't be read, and those dropped because of this column. Both come
    from one pass: the counts are observed while the rows are filtered and written.
    """
    raw = raw.select(*FEED_COLUMNS)
    counts = [F.count(F.lit(1)).alias("total")]
    for name in FEED_COLUMNS:
        missing = is_missing(F.col(name))
        counts.append(F.count_if(missing).alias(f"{name} missing"))
        counts.append(F.count_if(~missing & _lost(name)).alias(f"{name} unreadable"))
    seen = Observation()
    reasons = F.array_compact(F.array(*[F.when(_lost(name), F.lit(name)) for name in REQUIRED]))
    raw.observe(seen, *counts).withColumn("reasons", reasons).where(F.size("reasons") > 0).write.parquet(path)
    found = seen.get
    rows = []
    for name in FEED_COLUMNS:
        missing, unreadable = found[f"{name} missing"], found[f"{name} unreadable"]
        rows.append((name, found["total"], missing, unreadable, missing + unreadable if name in REQUIRED else 0))
    return raw.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def resent_lines(lines: DataFrame) -> DataFrame:
    """Lines sent more than once: how often, in how many versions, and the revenue counted twice.

    A version is told by a hash over all columns and over which of them are null, so whole rows
    never travel. Copies are counted by version first, which keeps a line sent very often small.
    Lines without an ``order_item_id`` cannot be matched and are left out.
    """
    columns = [F.col(c) for c in CLEAN_COLUMNS]
    version = F.xxhash64(*columns, F.array(*[c.isNull() for c in columns])).alias("version")
    versions = (
        lines.where(F.col("order_item_id").isNotNull())
        .groupBy("order_item_id", version)
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.first("order_status").alias("status"),
            F.sum("revenue").alias("revenue"),
            F.max("revenue").alias("largest"),
        )
    )
    return (
        versions.groupBy("order_item_id")
        .agg(
            F.sum("times").alias("times_sent"),
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
            (F.sum("revenue") - F.max("largest")).alias("extra_revenue"),
        )
        .where("times_sent > 1")
    )
