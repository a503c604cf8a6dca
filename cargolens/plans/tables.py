"""Locations of the input tables inside a tables folder, and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators.ingest import clean_order_lines, read_clean_lines
from cargolens.sources.feed import read_order_feed, read_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_feed(spark, table_path(tables_dir, "order_feed"))


CLEAN_TABLE = "order_lines"


def last_modified(spark: SparkSession, path: str) -> int | None:
    """When a table's newest file was written (milliseconds); None if there is no table."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(p):
        return None
    return max([files.getFileStatus(p).getModificationTime(), *(f.getModificationTime() for f in files.listStatus(p))])


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean order lines of a tables folder.

    If the folder holds an ingested clean table that is newer than the feed
    (``order_lines.parquet``, written by :func:`cargolens.plans.dashboard.ingest_order_feed`), it is read
    directly: it is typed, so date ranges and IN-lists are pushed down to the
    Parquet scan. Otherwise, also once the feed has grown since, the raw feed
    is cleaned on the fly.
    """
    clean = table_path(tables_dir, CLEAN_TABLE)
    ingested = last_modified(spark, clean)
    if ingested is not None and ingested >= (last_modified(spark, table_path(tables_dir, "order_feed")) or 0):
        return read_clean_lines(spark.read.parquet(clean))
    return clean_order_lines(raw_feed(spark, tables_dir))


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "order_questions"))


def scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "delivery_scenarios"))


def stock_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "stock_policies"))


def stock_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "stock_snapshots"))
