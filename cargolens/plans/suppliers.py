"""Supplier scoring jobs over a tables folder (a supplier is a department)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import suppliers
from cargolens.plans.tables import clean_lines


def supplier_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_stats(clean_lines(spark, tables_dir))


def supplier_dimension_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_dimension_scores(suppliers.supplier_stats(clean_lines(spark, tables_dir)))


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_scorecard(clean_lines(spark, tables_dir))


def supplier_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_risk_summary(suppliers.supplier_scorecard(clean_lines(spark, tables_dir)))


def supplier_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_suggestions(suppliers.supplier_scorecard(clean_lines(spark, tables_dir)))


def supplier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_profile(suppliers.supplier_scorecard(clean_lines(spark, tables_dir)))


def supplier_lookup(spark: SparkSession, tables_dir: str, pattern: str = "trail") -> DataFrame:
    return suppliers.supplier_lookup(suppliers.supplier_scorecard(clean_lines(spark, tables_dir)), pattern)


def supplier_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_leaderboard(suppliers.supplier_scorecard(clean_lines(spark, tables_dir)))


def supplier_scorecard_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_scorecard_by_quarter(clean_lines(spark, tables_dir))
