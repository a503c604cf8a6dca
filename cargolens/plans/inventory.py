"""Inventory planning jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import inventory, products, replay, stock
from cargolens.plans.tables import clean_lines, stock_policies, stock_snapshots


def demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.demand_profile(clean_lines(spark, tables_dir))


def eoq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.eoq(stock_policies(spark, tables_dir))


def safety_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.safety_stock(stock_policies(spark, tables_dir))


def inventory_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_plan(clean_lines(spark, tables_dir))


def inventory_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_recommendations(inventory.inventory_plan(clean_lines(spark, tables_dir)))


def inventory_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_overview(inventory.inventory_plan(clean_lines(spark, tables_dir)))


def inventory_lookup(spark: SparkSession, tables_dir: str, pattern: str = "cycling") -> DataFrame:
    return inventory.inventory_lookup(inventory.inventory_plan(clean_lines(spark, tables_dir)), pattern)


def stock_levels_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_levels_by_day(stock_snapshots(spark, tables_dir))


def stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock per category against the reorder points that past demand asks for."""
    return stock.stock_status(stock_snapshots(spark, tables_dir), inventory.inventory_plan(clean_lines(spark, tables_dir)))


def product_stock_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_stock_classes(clean_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.products_bought_together(clean_lines(spark, tables_dir))


def reorder_plan_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost sales of the last year, had stock followed the plan made from the lines before it."""
    return replay.reorder_plan_replay(clean_lines(spark, tables_dir))
