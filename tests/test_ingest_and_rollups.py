import os

import pytest

from cargolens.operators import rollups
from cargolens.operators.ingest import CLEAN_SCHEMA, clean_order_lines
from cargolens.operators.reference_sql import reference_sql
from cargolens.sources.feed import read_order_feed
from tests.support import assert_same, duck

ROLLUPS = {
    "kpi_metrics": rollups.kpi_metrics,
    "monthly_trends": rollups.monthly_trends,
    "category_performance": rollups.category_performance,
    "department_performance": rollups.department_performance,
    "region_performance": rollups.region_performance,
    "shipping_performance": rollups.shipping_performance,
    "compare_regions": rollups.compare_regions,
    "on_time_vs_target": rollups.on_time_vs_target,
    "top_products": rollups.top_products,
    "top_category_share": rollups.top_category_share,
    "late_risk_by_lane": rollups.late_risk_by_lane,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    lines = clean_order_lines(read_order_feed(spark, os.path.join(folder, "order_feed.parquet"))).cache()
    yield folder, lines
    lines.unpersist()


def test_clean_schema(dataset):
    _, lines = dataset
    assert [(f.name, f.dataType.simpleString()) for f in lines.schema.fields] == CLEAN_SCHEMA


def test_clean_matches_reference(dataset):
    folder, lines = dataset
    assert_same(lines, duck(folder, reference_sql("clean_order_lines")))
