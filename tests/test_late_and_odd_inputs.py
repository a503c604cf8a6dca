"""Inputs that arrive late, change, or hold unusual values. All rows here are made up for the tests."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cargolens.functions.cleaning import parse_double, parse_timestamp, parse_whole
from cargolens.operators.ingest import clean_order_lines
from cargolens.sources.feed import FEED_COLUMNS, read_order_csv
from cargolens.streaming.feed_stream import start_ingest


def feed(spark, ids):
    rows = [{"order_item_id": str(i), "order_id": str(i), "order_date": "2023-06-03 09:05:00", "revenue": "10"} for i in ids]
    made = spark.createDataFrame(rows, "order_item_id string, order_id string, order_date string, revenue string")
    return made.select(*[F.col(c) if c in made.columns else F.lit(None).cast("string").alias(c) for c in FEED_COLUMNS])


def lines(spark, rows):
    """(order_date, product_category, region, shipping_mode, customer_segment, department)"""
    names = "order_date string, product_category string, region string, shipping_mode string, customer_segment string, department string"
    return spark.createDataFrame(rows, names).withColumn("order_date", F.col("order_date").cast("timestamp_ntz"))


def test_quoted_line_break_keeps_its_record(spark, tmp_path):
    (tmp_path / "export.csv").write_text('Order Id,Customer Street\n1,"12 Hill\nRoad"\n2,Lane\n', encoding="latin-1")
    assert read_order_csv(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize("text", ["2023-06-03 09:05:60", "2023-06-03 09:60:00", "0000-01-01", "1/1/0000 10:00"])
def test_impossible_times_are_null(spark, text):
    one = spark.createDataFrame([(text,)], "d string")
    assert one.select(parse_timestamp(F.col("d"))).first()[0] is None


@pytest.mark.parametrize(
    "text, number, whole",
    [
        ("3", 3.0, 3), ("+3", 3.0, 3), ("-.5", -0.5, None), ("3.", 3.0, 3), ("3.0", 3.0, 3), ("1e5", 1e5, 100000), ("3.7", 3.7, None),
        ("0" * 25 + "3", 3.0, 3), (" 3", None, None), ("3\n", None, None), ("1d", None, None), ("0x1p3", None, None), ("-0X1P3", None, None),
        ("Infinity", None, None), ("-Infinity", None, None), ("NaN", None, None), ("1,299.50", None, None), ("", None, None), (None, None, None),
        ("9999999999", 9999999999.0, None),
    ],
)
def test_only_plain_notation_is_a_number(spark, text, number, whole):
    one = spark.createDataFrame([(text,)], "t string")
    assert tuple(one.select(parse_double(F.col("t")), parse_whole(F.col("t"))).first()) == (number, whole)


def test_cleaning_is_compiled_field_by_field(spark):
    plan = clean_order_lines(feed(spark, [1]).repartition(2))._jdf.queryExecution().executedPlan().toString()
    typed = [line for line in plan.splitlines() if "Project" in line and "transform(" in line]
    assert typed and not any("*(" in line.split("Project")[0] for line in typed)


def test_late_export_file_is_read(spark, tmp_path):
    source, out, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    feed(spark, range(3)).coalesce(1).write.parquet(source)
    start_ingest(spark, source, out, progress).awaitTermination()
    feed(spark, range(3, 5)).coalesce(1).write.parquet(str(tmp_path / "late"))
    [part] = [n for n in os.listdir(tmp_path / "late") if n.endswith(".parquet")]
    os.utime(shutil.copy(tmp_path / "late" / part, source), (1_600_000_000, 1_600_000_000))
    start_ingest(spark, source, out, progress).awaitTermination()
    assert spark.read.parquet(out).count() == 5
