"""Slices of order lines against answers worked out by hand. All rows here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cargolens.operators import delivery, rollups
from cargolens.operators.ingest import CLEAN_SCHEMA

# order_date, product_category, region, shipping_mode, revenue, profit, late_delivery, delivery_delay_days
ROWS = [
    ("2023-06-30 12:00:00", "Tents", "West", "Air", 10.0, 1.0, 1, 2),
    ("2023-05-31 12:00:00", "Lamps", "West", "Sea", 20.0, None, 0, -1),
    ("2023-05-31 11:59:59", "Tents", "East", "Air", 30.0, 3.0, 1, 4),
    ("2022-06-30 12:00:00", "Lamps", "East", "Sea", 40.0, -4.0, None, None),
    ("2022-06-30 11:59:59", "nan", "nan", "Air", 50.0, 5.0, 0, 0),
]


@pytest.fixture(scope="module")
def lines(spark):
    made = spark.createDataFrame(
        ROWS,
        "order_date string, product_category string, region string, shipping_mode string,"
        " revenue double, profit double, late_delivery int, delivery_delay_days int",
    ).withColumn("order_date", F.col("order_date").cast("timestamp_ntz"))
    made = made.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    return made.select(*[F.col(n) if n in made.columns else F.lit(None).cast(k).alias(n) for n, k in CLEAN_SCHEMA])


def test_summary_breaks_ties_by_name(lines):
    got = rollups.slice_summary(lines, "last_year").first()
    assert (got.total_orders, got.total_revenue, got.total_profit, got.avg_order_value) == (4, 100.0, 0.0, 25.0)
    assert (got.top_category, got.top_region) == ("Lamps", "East")
    assert got.late_delivery_rate == pytest.approx(200 / 3)
    assert (str(got.first_date), str(got.last_date)) == ("2022-06-30", "2023-06-30")


@pytest.mark.parametrize(
    "metric, value", [("revenue", 40.0), ("orders", 2.0), ("profit", 4.0), ("late_delivery_rate", 1.0), ("avg_shipping_days", None)]
)
def test_one_measure_of_a_slice(lines, metric, value):
    assert [tuple(r) for r in rollups.requested_metric(lines, metric, "last_year", "TENT").collect()] == [(metric, value)]


def test_risk_of_lines_like_an_order(lines):
    got = rollups.historical_delivery_risk(lines, "tents", "north", "air").first()  # no line lies in the north
    assert (got.late_probability, got.avg_delay_days, got.matching_orders, got.risk_level) == (1.0, 3.0, 2, "High")
    assert rollups.historical_delivery_risk(lines, shipping_mode="sea").first().risk_level == "Low"


def test_codes_follow_sorted_values(lines):
    codes = {(r.column, r.value): r.code for r in delivery.label_encode(lines).collect()}
    assert [codes["product_category", v] for v in ("Lamps", "Tents", "nan")] == [0, 1, 2]
