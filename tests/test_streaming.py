import os

import pyarrow.parquet as pq
import pytest

from cargolens.operators import rollups, series
from cargolens.operators.ingest import clean_order_lines, read_clean_lines
from cargolens.sources.feed import read_order_feed
from cargolens.streaming import feed_stream
from tests.support import assert_same


def _land(src: str, folder: str, parts: range, total: int) -> None:
    """Copy slices of the feed into a landing folder as separate export files, in arrival order."""
    table = pq.read_table(src)
    size = -(-table.num_rows // total)
    for i in parts:
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"export-{i:03d}.parquet"))


@pytest.fixture()
def landing(tmp_path, data_root):
    src = os.path.join(data_root, "odd", "order_feed.parquet")
    folder = tmp_path / "landing"
    folder.mkdir()
    return src, str(folder), tmp_path


def _batch_lines(spark, src):
    return clean_order_lines(read_order_feed(spark, src))


def test_ingest_survives_restart(spark, landing):
    src, folder, tmp = landing
    out, ck = str(tmp / "out"), str(tmp / "ck")
    _land(src, folder, range(0, 2), 5)
    feed_stream.start_ingest(spark, folder, out, ck, max_files_per_trigger=1).awaitTermination()
    first = read_clean_lines(spark.read.parquet(out)).count()
    _land(src, folder, range(2, 5), 5)
    feed_stream.start_ingest(spark, folder, out, ck, max_files_per_trigger=2).awaitTermination()
    # A third run with nothing new must not write anything again.
    feed_stream.start_ingest(spark, folder, out, ck).awaitTermination()
    result = read_clean_lines(spark.read.parquet(out))
    expected = _batch_lines(spark, src)
    assert 0 < first < result.count()
    assert_same(result, expected.toPandas())


def test_kpi_and_daily_demand_survive_restart(spark, landing):
    src, folder, tmp = landing
    _land(src, folder, range(0, 3), 6)
    kpi_out, kpi_ck = str(tmp / "kpi"), str(tmp / "kpi_ck")
    day_out, day_ck = str(tmp / "day"), str(tmp / "day_ck")
    feed_stream.start_kpi(spark, folder, kpi_out, kpi_ck, max_files_per_trigger=1).awaitTermination()
    feed_stream.start_daily_demand(spark, folder, day_out, day_ck, max_files_per_trigger=1).awaitTermination()
    _land(src, folder, range(3, 6), 6)
    feed_stream.start_kpi(spark, folder, kpi_out, kpi_ck, max_files_per_trigger=2).awaitTermination()
    feed_stream.start_daily_demand(spark, folder, day_out, day_ck, max_files_per_trigger=2).awaitTermination()
    lines = _batch_lines(spark, src)
    assert_same(feed_stream.read_kpi(spark, kpi_out), rollups.kpi_metrics(lines).toPandas())
    assert_same(feed_stream.read_daily_demand(spark, day_out), series.daily_demand(lines).toPandas())


def test_kpi_before_any_line(spark, tmp_path):
    row = feed_stream.read_kpi(spark, str(tmp_path / "nothing")).collect()[0]
    assert row.total_orders == 0 and row.total_revenue == 0.0 and row.avg_order_value is None
