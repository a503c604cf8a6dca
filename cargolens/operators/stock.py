"""Counted stock: levels by day, and the current stock against the inventory plan.

Warehouses count each product in the evening. Some closings are missing and some are counted
twice, so the last count of an evening is that day's closing, and a missing closing is filled
from the count before it for a limited time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.cleaning import clean_dimension

#: Days for which a count stands in for the missing closings after it.
MAX_CARRY_DAYS = 30

_PAIR = ["warehouse", "product_id"]
_MEASURES = ["on_hand", "on_order", "items"]


def _last_count(snapshots: DataFrame, *by) -> DataFrame:
    """For each pair (and ``by``) its latest count with a stock figure; ties go to the higher number."""
    latest = F.max_by(
        F.struct(
            clean_dimension(F.col("product_category")).alias("category"),
            F.col("on_hand").cast("bigint").alias("on_hand"),
            F.coalesce("on_order", F.lit(0)).cast("bigint").alias("on_order"),
        ),
        F.struct("taken_at", "snapshot_id"),
    )
    counted = snapshots.where(F.col("on_hand").isNotNull()).groupBy(*_PAIR, *by).agg(latest.alias("count"))
    return counted.select(*_PAIR, *[c for c in counted.columns if c not in (*_PAIR, "count")], "count.*")


def stock_levels_by_day(snapshots: DataFrame, max_carry_days: int = MAX_CARRY_DAYS) -> DataFrame:
    """Closing stock per category and day over all warehouses.

    A closing count holds until the pair's next one, for ``max_carry_days`` days at most and not
    beyond the last day that anything was counted. Each such span adds its figures on its first
    day and takes them off after its last. Summed by category and day, these changes give the
    levels as running totals, so no count is ever repeated for the days that it fills.
    """
    day = F.to_date("taken_at").alias("day")
    closings = _last_count(snapshots, day)
    last_day = snapshots.where(F.col("on_hand").isNotNull()).agg(F.max(day).alias("last_day"))
    following = F.lead("day").over(Window.partitionBy(*_PAIR).orderBy("day"))
    # The last day is a single row.
    spans = closings.withColumn("next", following).crossJoin(F.broadcast(last_day)).select(
        "category",
        F.col("day").alias("start"),
        F.least(F.date_add("day", max_carry_days + 1), F.date_add("last_day", 1), "next").alias("stop"),
        "on_hand",
        "on_order",
        F.lit(1).cast("bigint").alias("items"),
    )
    starts = spans.select("category", F.col("start").alias("day"), *_MEASURES, F.col("items").alias("counted"))
    stops = spans.select("category", F.col("stop").alias("day"), *[(-F.col(m)).alias(m) for m in _MEASURES], F.lit(0).alias("counted"))
    changes = starts.union(stops).groupBy("category", "day").agg(*[F.sum(c).alias(c) for c in (*_MEASURES, "counted")])
    # One row for each category and day with a change: running totals, then the days up to the next change.
    by_day = Window.partitionBy("category").orderBy("day")
    levels = changes.select(
        "category", "day", "counted", F.lead("day").over(by_day).alias("next"), *[F.sum(m).over(by_day).alias(m) for m in _MEASURES]
    ).where("items > 0")
    days = levels.withColumn("date", F.explode(F.sequence("day", F.date_sub("next", 1))))
    fresh = F.when(F.col("date") == F.col("day"), F.col("counted")).otherwise(0)
    return days.select("date", "category", "on_hand", "on_order", "items", (F.col("items") - fresh).cast("bigint").alias("carried"))


def stock_status(snapshots: DataFrame, plan: DataFrame) -> DataFrame:
    """Each category's current stock against its reorder point and order quantity.

    ``plan`` is :func:`cargolens.operators.inventory.inventory_plan`. Categories found on one side
    only stay, with nulls for the other side and no status.
    """
    stock = _last_count(snapshots).groupBy("category").agg(F.sum("on_hand").alias("on_hand"), F.sum("on_order").alias("on_order"))
    planned = plan.select("category", "avg_daily_demand", "reorder_point_95", "eoq")
    available, reorder = F.col("on_hand") + F.col("on_order"), F.col("reorder_point_95")
    status = (
        F.when((available + reorder + F.col("eoq")).isNull(), None)
        .when(available < reorder, "Understock")
        .when(available > reorder + F.col("eoq"), "Overstock")
        .otherwise("Healthy")
    )
    return stock.join(planned, "category", "full").select(
        "category",
        "on_hand",
        "on_order",
        "avg_daily_demand",
        "reorder_point_95",
        "eoq",
        F.try_divide("on_hand", "avg_daily_demand").alias("days_of_cover"),
        status.alias("status"),
    )
