"""Dashboard jobs: ingest, filters, KPIs and roll-ups over a tables folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import feed_quality, filters, rollups
from cargolens.plans.tables import clean_lines, raw_feed
from cargolens.operators.ingest import clean_order_lines, read_clean_lines, write_clean_lines
from cargolens.session import scratch_path


def ingest_order_feed(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the raw feed and write the clean lines as a Parquet table; return the table.

    Without ``out_path`` the table goes to a fresh folder under the session's
    shared folder. Written as ``order_lines.parquet`` in a tables folder, it is
    what the other jobs read instead of the raw feed, so cleaning runs once
    and filters reach the scan.
    """
    target = out_path or scratch_path(spark, "order_lines")
    write_clean_lines(clean_order_lines(raw_feed(spark, tables_dir)), target)
    return read_clean_lines(spark.read.parquet(target))


def feed_quality_report(spark: SparkSession, tables_dir: str, set_aside_path: str | None = None) -> DataFrame:
    """Missing and unreadable values per column of the feed, and the lines dropped for them.

    The dropped lines are written as received, with their reasons, to ``set_aside_path`` (by
    default a fresh folder under the session's shared folder).
    """
    return feed_quality.write_set_aside(raw_feed(spark, tables_dir), set_aside_path or scratch_path(spark, "set_aside_lines"))


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_quality.resent_lines(clean_lines(spark, tables_dir))


def filter_date_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Clean lines ordered between two inclusive bounds (a date bound means its midnight)."""
    return filters.filter_date_range(clean_lines(spark, tables_dir), start, end)


def filter_dimensions(
    spark: SparkSession,
    tables_dir: str,
    categories: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    shipping_modes: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
    departments: Sequence[str] | None = None,
) -> DataFrame:
    """Clean lines in the given category, region, mode, segment and department lists."""
    return filters.filter_dimensions(clean_lines(spark, tables_dir), categories, regions, shipping_modes, segments, departments)


def filter_trailing_period(spark: SparkSession, tables_dir: str, period: str = "all") -> DataFrame:
    """Clean lines of the last 30, 90 or 365 days before the latest order."""
    return filters.filter_trailing_period(clean_lines(spark, tables_dir), period)


def filter_pattern(spark: SparkSession, tables_dir: str, category: str | None = None, region: str | None = None, department: str | None = None) -> DataFrame:
    """Clean lines whose category, region and department match case-insensitive patterns."""
    return filters.filter_pattern(clean_lines(spark, tables_dir), category, region, department)


def filter_with_fallback(spark: SparkSession, tables_dir: str, category: str | None = None, region: str | None = None, shipping_mode: str | None = None) -> DataFrame:
    """Clean lines narrowed by category, region and mode patterns, skipping steps that match nothing."""
    return filters.filter_with_fallback(clean_lines(spark, tables_dir), category, region, shipping_mode)


def filtered_kpi_metrics(
    spark: SparkSession,
    tables_dir: str,
    start=None,
    end=None,
    categories: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    shipping_modes: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
    departments: Sequence[str] | None = None,
) -> DataFrame:
    """Headline KPIs of the lines left after the date and dimension filters; of all lines without any."""
    lines = filters.filter_date_range(clean_lines(spark, tables_dir), start, end)
    lines = filters.filter_dimensions(lines, categories, regions, shipping_modes, segments, departments)
    return rollups.kpi_metrics(lines)


def kpi_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.kpi_metrics(clean_lines(spark, tables_dir))


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.monthly_trends(clean_lines(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.category_performance(clean_lines(spark, tables_dir))


def department_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.department_performance(clean_lines(spark, tables_dir))


def region_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.region_performance(clean_lines(spark, tables_dir))


def shipping_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.shipping_performance(clean_lines(spark, tables_dir))


def compare_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.compare_regions(clean_lines(spark, tables_dir))


def on_time_vs_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.on_time_vs_target(clean_lines(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str, metric: str = "revenue", n: int = 10) -> DataFrame:
    return rollups.top_products(clean_lines(spark, tables_dir), metric, n)


def top_category_share(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return rollups.top_category_share(clean_lines(spark, tables_dir), k)


def late_risk_by_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly late-delivery rate per market region and shipping mode, with its trend."""
    return rollups.late_risk_by_lane(clean_lines(spark, tables_dir))
