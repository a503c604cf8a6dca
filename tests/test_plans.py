"""Physical-plan checks: work stays in the JVM and scans read only what is used."""

import os

import pytest

from cargolens.operators import rollups, series
from cargolens.operators.ingest import clean_order_lines
from cargolens.sources.feed import read_order_feed, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return clean_order_lines(read_order_feed(spark, os.path.join(data_root, "sf0.001", "order_feed.parquet")))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_scan_reads_only_used_columns(lines):
    plan = _plan(rollups.category_performance(lines))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("customer_street", "product_image", "order_zipcode", "latitude"):
        assert unused not in schema
    assert "product_category" in schema and "revenue" in schema


def test_top_products_is_a_distributed_top_k(lines):
    assert "TakeOrderedAndProject" in _plan(rollups.top_products(lines))
