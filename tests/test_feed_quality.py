"""What cleaning loses and which lines came twice, against reference SQL and worked out by hand."""

import os

import pytest

from cargolens.operators import feed_quality
from cargolens.operators.ingest import clean_order_lines
from cargolens.operators.reference_sql import reference_sql
from cargolens.plans import dashboard
from cargolens.sources.feed import FEED_COLUMNS, FEED_SCHEMA
from tests.support import assert_same, duck


def feed(spark, *rows):
    """Export rows made up for a test; fields not given are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in FEED_COLUMNS) for row in rows], FEED_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, tmp_path, folder):
    path = os.path.join(data_root, folder)
    report = dashboard.feed_quality_report(spark, path, f"{tmp_path}/aside")
    assert_same(report, duck(path, reference_sql("feed_quality_report")))
    assert_same(dashboard.resent_lines(spark, path), duck(path, reference_sql("resent_lines")))
    # Clean and set-aside rows add up to all rows.
    assert spark.read.parquet(f"{tmp_path}/aside").count() + dashboard.ingest_order_feed(spark, path).count() == report.first().total_rows


def test_losses_and_reasons(spark, tmp_path):
    day = "2023-06-03"
    rows = [{"order_date": day, "revenue": r, "quantity": q, "region": " "} for r, q in [("10", "3.0"), ("NA", "2.5"), (None, "9" * 12), ("x", ""), ("1,299.50", "1\n")]]
    raw = feed(spark, *rows, {"order_date": "2023-02-30", "revenue": ""}, {"order_date": "6/3/2023 9:05\n", "revenue": "5"})
    got = {r.column: tuple(r)[1:] for r in feed_quality.write_set_aside(raw, f"{tmp_path}/aside").collect()}
    assert list(got) == FEED_COLUMNS
    assert got["revenue"] == (7, 3, 2, 5) and got["order_date"] == (7, 0, 2, 2)
    assert got["quantity"] == (7, 3, 3, 0) and got["region"] == (7, 2, 0, 0)
    aside = spark.read.parquet(f"{tmp_path}/aside")
    assert sorted((r.order_date, r.revenue or "", r.reasons) for r in aside.collect()) == [
        ("2023-02-30", "", ["order_date", "revenue"]), (day, "", ["revenue"]), (day, "1,299.50", ["revenue"]),
        (day, "NA", ["revenue"]), (day, "x", ["revenue"]), ("6/3/2023 9:05\n", "5", ["order_date"]),
    ]
    assert feed_quality.write_set_aside(raw.where("false"), f"{tmp_path}/none").first().total_rows == 0


def test_long_ids_survive(spark):
    raw = feed(spark, *[{"order_date": "2023-06-03", "revenue": "1", "order_id": i} for i in ("1234567890123456789", "9999999999999999999", "7\n")])
    assert {r.order_id for r in clean_order_lines(raw).collect()} == {1234567890123456789, None}


def test_versions_of_a_line(spark):
    def line(item, revenue, **more):
        return {"order_date": "2023-06-03", "revenue": revenue, "order_item_id": item, "order_status": "PENDING", **more}

    raw = feed(
        spark, line("1", "5"), line("1", "5"), line("2", "5"), line("2", "7", order_status="COMPLETE"), line("2", "7", order_status="COMPLETE"),
        line("3", "5", sub_region="x"), line("3", "5", customer_city="x"), line("4", "1"), line("04", "1"),
    )
    got = {r.order_item_id: tuple(r)[1:] for r in feed_quality.resent_lines(clean_order_lines(raw)).collect()}
    # A value that moves from one column to the next makes another version.
    assert got == {"1": (2, 1, ["PENDING"], 5.0), "2": (3, 2, ["COMPLETE", "PENDING"], 12.0), "3": (2, 2, ["PENDING"], 5.0)}
