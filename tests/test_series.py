import os

import pytest

from cargolens.operators import series
from cargolens.operators.ingest import clean_order_lines
from cargolens.sources.feed import read_order_feed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def daily(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    lines = clean_order_lines(read_order_feed(spark, os.path.join(folder, "order_feed.parquet")))
    d = series.daily_demand(lines).cache()
    yield folder, d
    d.unpersist()


def test_single_category_series(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = clean_order_lines(read_order_feed(spark, os.path.join(folder, "order_feed.parquet")))
    one = series.daily_demand(lines, category="Kayaks")
    every = series.daily_demand(lines).where("series = 'Kayaks'")
    assert sorted(one.collect()) == sorted(every.collect())


def test_split_uses_exact_fifth(spark):
    # 15 made-up days in one series: exactly 3 go to test.
    rows = [("s", f"2024-01-{d:02d}") for d in range(1, 16)]
    frame = spark.createDataFrame(rows, "series string, order_date string").selectExpr("series", "to_date(order_date) AS order_date")
    out = series.chronological_split(frame).groupBy("split").count().collect()
    assert dict((r["split"], r["count"]) for r in out) == {"train": 12, "test": 3}
