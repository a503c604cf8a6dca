"""Stock levels and stock status, against reference SQL and worked out by hand."""

import datetime as dt
import os

import pytest

from cargolens.operators import stock
from cargolens.operators.reference_sql import reference_sql
from cargolens.plans import inventory
from tests.support import assert_same, duck

COUNTS = "snapshot_id long, warehouse string, product_id string, product_category string, taken_at timestamp_ntz, on_hand int, on_order int"


def counts(spark, *rows):
    """Counts made up for a test: (warehouse, product, category, month and day, on hand, on order)."""
    made = [(i, w, p, c, dt.datetime(2024, *day, 21 if len(day) == 2 else 0), h, o) for i, (w, p, c, day, h, o) in enumerate(rows)]
    return spark.createDataFrame(made, COUNTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["stock_levels_by_day", "stock_status"])
def test_matches_reference(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    assert_same(getattr(inventory, name)(spark, path), duck(path, reference_sql(name)))


def levels(df):
    return {(r.date.strftime("%m-%d"), r.category): (r.on_hand, r.on_order, r.items, r.carried) for r in df.collect()}


def test_a_missing_closing_is_filled(spark):
    got = levels(stock.stock_levels_by_day(counts(spark, ("w", "p", " Kayaks\t", (5, 1), 9, None), ("w", "p", "Kayaks", (5, 3), 4, 2))))
    assert got == {("05-01", "Kayaks"): (9, 0, 1, 0), ("05-02", "Kayaks"): (9, 0, 1, 1), ("05-03", "Kayaks"): (4, 2, 1, 0)}


def test_a_count_is_carried_for_thirty_days(spark):
    rows = [("w", "p", "a", (1, 1), 5, 1), ("w", "p", "a", (2, 10), 6, 1), ("w", "q", "b", (1, 31), -2, 0), ("v", "p", "a", (2, 9), None, 1)]
    got = levels(stock.stock_levels_by_day(counts(spark, *rows)))
    assert got[("01-31", "a")] == (5, 1, 1, 1)  # thirty days old
    assert ("02-01", "a") not in got and ("02-09", "a") not in got  # too old; a count without a figure doesn't help
    assert got[("02-10", "a")] == (6, 1, 1, 0) and got[("02-10", "b")] == (-2, 0, 1, 1)
    assert max(day for day, _ in got) == "02-10" and len(got) == 31 + 1 + 11


def test_recounts_and_changed_categories(spark):
    # Two counts in the same minute: the higher number holds. The product then moves to another category.
    rows = [("w", "p", "a", (3, 1), 5, 1), ("w", "p", "a", (3, 1), 7, 1), ("w", "p", "b", (3, 2), 8, 1), ("v", "p", "a", (3, 1), 1, None), ("v", "p", None, (3, 3), 1, None)]
    got = levels(stock.stock_levels_by_day(counts(spark, *rows)))
    assert got == {
        ("03-01", "a"): (8, 1, 2, 0), ("03-02", "a"): (1, 0, 1, 1), ("03-02", "b"): (8, 1, 1, 0),
        ("03-03", "b"): (8, 1, 1, 1), ("03-03", "nan"): (1, 0, 1, 0),
    }
    assert stock.stock_levels_by_day(counts(spark, *rows).where("false")).count() == 0


def test_status(spark):
    plan = spark.createDataFrame(
        [("low", 5.0, 70.0, 10.0), ("edge", 0.0, 60.0, 0.0), ("high", 2.0, 20.0, 30.0), ("no order size", 2.0, 20.0, None), ("not counted", 1.0, 1.0, 1.0)],
        "category string, avg_daily_demand double, reorder_point_95 double, eoq double",
    )
    rows = [("w", str(i), c, (1, 1), 40, 20) for i, c in enumerate(["low", "edge", "high", "no order size", "not planned"])]
    got = {r.category: (r.days_of_cover, r.status) for r in stock.stock_status(counts(spark, *rows, ("w", "0", "low", (1, 2), None, 9)), plan).collect()}
    assert got == {
        "low": (8.0, "Understock"), "edge": (None, "Healthy"), "high": (20.0, "Overstock"),
        "no order size": (20.0, None), "not counted": (None, None), "not planned": (None, None),
    }
