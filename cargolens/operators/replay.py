"""Replay of a stock plan over the demand that followed it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.operators.inventory import inventory_plan

REPLAYED_DAYS = 365


def _replay(plans: pd.DataFrame) -> pd.DataFrame:
    """The outcome of each plan (a row), day by day for all rows at once."""
    demand = np.stack(plans["units"]).astype(float)
    count, days = demand.shape
    reorder, lot = plans["reorder_point"].to_numpy(), plans["eoq"].to_numpy()
    lead = np.clip(np.ceil(plans["avg_lead_time"].to_numpy()), 1, days).astype(int)
    stock, ordered, due = reorder + lot, np.zeros(count), np.zeros((count, 2 * days))
    lost, stockouts, orders, closing = np.zeros((4, count))
    for day in range(days):
        stock = stock + due[:, day]
        ordered -= due[:, day]
        missing = demand[:, day] - np.minimum(demand[:, day], np.maximum(stock, 0))
        stock = stock - (demand[:, day] - missing)
        short = reorder - (stock + ordered)
        new = np.where(short >= 0, (np.floor(short / lot) + 1) * lot, 0)
        due[np.arange(count), day + lead] += new
        ordered += new
        lost += missing
        stockouts += missing > 0
        orders += new > 0
        closing += stock
    total = demand.sum(axis=1)
    return plans[["category", "service_level", "reorder_point", "eoq"]].assign(
        demand=total.astype("int64"),
        units_lost=lost.astype("int64"),
        stockout_days=stockouts.astype("int64"),
        orders_placed=orders.astype("int64"),
        avg_stock=closing / days,
        fill_rate=[1 - part / whole if whole else None for part, whole in zip(lost, total)],
    )


def reorder_plan_replay(lines: DataFrame, days: int = REPLAYED_DAYS) -> DataFrame:
    """How each category's reorder points would have held over the last ``days`` days of the feed.

    The inventory plan comes from the lines before those days. Stock starts at reorder point plus
    order quantity. Each day deliveries arrive, demand is served while stock lasts, and an order is
    placed if stock and open orders are at or below the reorder point. One row for each category
    and service level; categories without a usable plan are left out.
    """
    day = F.to_date("order_date")
    # The latest day is a single row.
    dated = lines.crossJoin(F.broadcast(lines.agg(F.max(day).alias("latest")))).withColumn("age", F.date_diff("latest", day))
    plan = inventory_plan(dated.where(F.col("age") >= days))
    demand = (
        dated.where(F.col("age") < days)
        .groupBy(F.col("product_category").alias("category"), (F.lit(days - 1) - F.col("age")).alias("day"))
        .agg(F.greatest(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
        .groupBy("category")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "units"))).alias("by_day"))  # at most one entry a day
    )
    levels = F.array(*[F.struct(F.lit(level).alias("service_level"), F.col(f"reorder_point_{level}").alias("reorder_point")) for level in (95, 99)])
    units = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.try_element_at("by_day", d), F.lit(0)))
    plans = (
        plan.where("eoq > 0 and avg_lead_time is not null")
        .join(demand, "category", "left")
        .select("category", "eoq", "avg_lead_time", units.alias("units"), F.inline(levels))
        .where("reorder_point is not null")
    )

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_replay(batch) for batch in batches if len(batch))

    return plans.mapInPandas(
        replay,
        "category string, service_level int, reorder_point double, eoq double, demand bigint, units_lost bigint, "
        "stockout_days bigint, orders_placed bigint, avg_stock double, fill_rate double",
    )
