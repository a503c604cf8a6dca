"""Stock classes, products ordered together and the replay of a stock plan."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cargolens.operators import products, replay
from cargolens.operators.reference_sql import reference_sql
from cargolens.plans import inventory
from cargolens.plans.tables import clean_lines
from tests.support import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["product_stock_classes", "products_bought_together"])
def test_matches_reference(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    assert_same(getattr(inventory, name)(spark, path), duck(path, reference_sql(name)))


def sold(spark, *rows):
    """Lines made up for a test: (product, month of 2024, revenue, quantity)."""
    made = [(p, dt.datetime(2024, m, 28), float(r), q) for p, m, r, q in rows]
    return spark.createDataFrame(made, "product_id string, order_date timestamp_ntz, revenue double, quantity int")


def test_classes_at_their_limits(spark):
    rows = [("1", 1, 80, 4), ("1", 2, 0, 4), ("1", 3, 0, 4), ("2", 2, 15, 3), ("3", 1, 5, 2), ("3", 2, 0, 2), ("3", 3, 0, None), (None, 9, 900, 1)]
    got = {r.product_id: r for r in products.product_stock_classes(sold(spark, *rows)).collect()}
    assert {p: (r["rank"], r.share_before, r.value_class, r.demand_class) for p, r in got.items()} == {
        "1": (1, 0.0, "A", "X"), "2": (2, 0.8, "B", "Z"), "3": (3, 0.95, "C", "Z"),
    }
    assert got["1"].demand_cv == 0 and math.isclose(got["2"].demand_cv, 100 * math.sqrt(3))


def test_one_month_no_revenue_and_no_lines(spark):
    rows = sold(spark, ("b", 1, 0, 1), ("a", 1, 0, 1))
    got = sorted(tuple(r) for r in products.product_stock_classes(rows).collect())
    assert got == [("a", 0.0, 1, None, None, None, None), ("b", 0.0, 2, None, None, None, None)]
    assert products.product_stock_classes(rows.where("false")).count() == 0


@pytest.mark.parametrize("slice_size", [1000, 1])
def test_products_of_three_orders(spark, monkeypatch, slice_size):
    monkeypatch.setattr(products, "PAIRING_SLICE", slice_size)
    rows = [(1, "1"), (1, "2"), (2, "1"), (2, "2"), (2, "3"), (2, "3"), (3, "3"), (None, "1"), (4, None)]
    lines = spark.createDataFrame(rows, "order_id long, product_id string")
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in products.products_bought_together(lines).collect()}
    assert got == {("1", "2"): (2, 2, 2, 1.5), ("1", "3"): (1, 2, 2, 0.75), ("2", "3"): (1, 2, 2, 0.75)}


def replayed(reorder, lot, lead, demand):
    """The same replay in plain Python, one plan and one unit of stock at a time."""
    stock, arrivals, lost, stockouts, orders, closing = reorder + lot, {}, 0, 0, 0, 0
    for day, wanted in enumerate(demand):
        stock += arrivals.pop(day, 0)
        served = min(stock, wanted)
        stock -= served
        lost += wanted - served
        stockouts += served < wanted
        new = 0
        while stock + sum(arrivals.values()) + new <= reorder:
            new += lot
        if new:
            arrivals[day + max(1, math.ceil(lead))] = new
            orders += 1
        closing += stock
    return sum(demand), lost, stockouts, orders, closing / len(demand), 1 - lost / sum(demand) if sum(demand) else None


def test_replayed_lines_never_change_the_plan(spark, sf_dir):
    lines = clean_lines(spark, sf_dir)
    last = lines.agg(F.max(F.to_date("order_date"))).first()[0]
    recent = F.to_date("order_date") > F.lit(last - dt.timedelta(days=365))
    changed = lines.withColumn("quantity", F.when(recent, F.lit(0)).otherwise(F.col("quantity")))
    plans = [{tuple(r)[:4] for r in replay.reorder_plan_replay(some).collect()} for some in (lines, changed)]
    assert plans[0] == plans[1]
    quiet = replay.reorder_plan_replay(changed).first()
    assert quiet.demand == quiet.units_lost == quiet.orders_placed == 0 and quiet.fill_rate is None
    assert quiet.avg_stock == quiet.reorder_point + quiet.eoq
    assert replay.reorder_plan_replay(lines.where("false")).count() == 0
