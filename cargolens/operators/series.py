"""Daily demand series and the features a demand model learns from.

A series is one product category, or ``ALL`` for the total. The lines are
reduced to one row per (series, day) first, so every window below runs over
day rows partitioned by series (a few thousand rows per series, however many
lines the feed has). Windows count rows, not calendar days: days without
orders are absent, and lags step over them.
"""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.numeric import no_negative_zero

TOTAL_SERIES = "ALL"
LAGS = (1, 7, 14, 28)
ROLLING = (7, 14, 30)

SAME_DAY_FEATURES = ["revenue", "num_orders", "avg_price", "avg_discount"]
LAG_FEATURES = [f"demand_lag_{k}" for k in LAGS]
ROLLING_FEATURES = [f"demand_rolling_{s}_{k}" for k in ROLLING for s in ("mean", "std")]
CALENDAR_FEATURES = [
    "year", "month", "quarter", "day_of_week", "day_of_year", "week_of_year",
    "is_weekend", "is_month_start", "is_month_end", "is_quarter_start", "is_holiday_season",
]
CYCLICAL_FEATURES = ["month_sin", "month_cos", "dow_sin", "dow_cos"]
# The 29 model features, in training order.
DEMAND_FEATURES = SAME_DAY_FEATURES + LAG_FEATURES + ROLLING_FEATURES + CALENDAR_FEATURES + CYCLICAL_FEATURES


def _by_series() -> Window:
    return Window.partitionBy("series").orderBy("order_date")


def daily_demand(lines: DataFrame, category: str | None = None) -> DataFrame:
    """Units, revenue, line count, mean price and mean discount per series and day.

    Without a category, every category is a series and ``ALL`` is their total.
    The total is rolled up from the per-category day rows, not from the lines,
    so the lines are scanned and shuffled once.
    """
    day = F.to_date("order_date").alias("order_date")
    if category is not None:
        src = lines.where(F.col("product_category") == category)
        series = F.lit(category).alias("series")
    else:
        src = lines
        series = F.col("product_category").alias("series")
    parts = src.groupBy(series, day).agg(
        F.sum("quantity").alias("_q"),
        F.sum("revenue").alias("_rev"),
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("unit_price").alias("_p"),
        F.count("unit_price").alias("_pn"),
        F.sum("discount_percent").alias("_d"),
        F.count("discount_percent").alias("_dn"),
    )
    if category is None:
        total = parts.groupBy(F.lit(TOTAL_SERIES).alias("series"), "order_date").agg(
            F.sum("_q").alias("_q"), F.sum("_rev").alias("_rev"),
            F.sum("num_orders").alias("num_orders"), F.sum("_p").alias("_p"),
            F.sum("_pn").alias("_pn"), F.sum("_d").alias("_d"), F.sum("_dn").alias("_dn"),
        )
        parts = parts.unionByName(total)
    return parts.select(
        "series",
        "order_date",
        F.coalesce(F.col("_q"), F.lit(0)).cast("bigint").alias("demand"),
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue"),
        F.col("num_orders").cast("bigint").alias("num_orders"),
        F.try_divide(F.col("_p"), F.col("_pn")).alias("avg_price"),
        F.try_divide(F.col("_d"), F.col("_dn")).alias("avg_discount"),
    )


def _lag_columns() -> dict[str, Column]:
    w = _by_series()
    return {f"demand_lag_{k}": F.lag("demand", k).over(w) for k in LAGS}


def _rolling_columns() -> dict[str, Column]:
    out = {}
    for k in ROLLING:
        w = _by_series().rowsBetween(1 - k, Window.currentRow)
        out[f"demand_rolling_mean_{k}"] = F.avg("demand").over(w)
        out[f"demand_rolling_std_{k}"] = F.coalesce(F.stddev_samp("demand").over(w), F.lit(0.0))
    return out


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar attributes of a date column (weekday with Monday 0, ISO week)."""
    def flag(cond: Column) -> Column:
        return cond.cast("int")

    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_of_week": F.weekday(d),
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
        "is_weekend": flag(F.weekday(d) >= 5),
        "is_month_start": flag(F.dayofmonth(d) == 1),
        "is_month_end": flag(d == F.last_day(d)),
        "is_quarter_start": flag(d == F.trunc(d, "quarter")),
        "is_holiday_season": flag(F.month(d).isin(11, 12)),
    }


def cyclical_columns(d: Column) -> dict[str, Column]:
    """Sine and cosine of month (period 12) and weekday (period 7)."""
    two_pi = 2.0 * math.pi
    m = F.month(d)
    w = F.weekday(d)
    return {
        "month_sin": no_negative_zero(F.sin(F.lit(two_pi) * m / 12.0)),
        "month_cos": no_negative_zero(F.cos(F.lit(two_pi) * m / 12.0)),
        "dow_sin": no_negative_zero(F.sin(F.lit(two_pi) * w / 7.0)),
        "dow_cos": no_negative_zero(F.cos(F.lit(two_pi) * w / 7.0)),
    }


def demand_lags(daily: DataFrame) -> DataFrame:
    """Demand 1, 7, 14 and 28 rows earlier within each series."""
    return daily.select("series", "order_date", "demand", *[c.alias(n) for n, c in _lag_columns().items()])


def demand_rolling(daily: DataFrame) -> DataFrame:
    """Trailing mean and sample std of demand over 7, 14 and 30 rows (current row included)."""
    return daily.select("series", "order_date", "demand", *[c.alias(n) for n, c in _rolling_columns().items()])


def calendar_features(daily: DataFrame) -> DataFrame:
    """Calendar attributes of each series day."""
    d = F.col("order_date")
    return daily.select("series", "order_date", *[c.alias(n) for n, c in calendar_columns(d).items()])


def cyclical_features(daily: DataFrame) -> DataFrame:
    """Cyclical encodings of each series day."""
    d = F.col("order_date")
    return daily.select("series", "order_date", *[c.alias(n) for n, c in cyclical_columns(d).items()])


def demand_training_frame(daily: DataFrame) -> DataFrame:
    """The 29 features (as doubles) and the demand label; rows with any null dropped.

    All feature windows share one partitioning (series) and ordering (date),
    so Spark evaluates them in a single sort per series. Same-day measures and
    rolling statistics include the labelled day, so hold-out scores overstate
    true forecast skill.
    """
    d = F.col("order_date")
    cols = {**_lag_columns(), **_rolling_columns(), **calendar_columns(d), **cyclical_columns(d)}
    wide = daily.select("series", "order_date", "demand", *SAME_DAY_FEATURES, *[c.alias(n) for n, c in cols.items()])
    typed = wide.select("series", "order_date", "demand", *[F.col(c).cast("double").alias(c) for c in DEMAND_FEATURES])
    # Only three features can be null: the longest lag (null for each series'
    # first 28 rows, and then so are the shorter lags) and the two means of
    # possibly missing values. The demand label, sums, counts, rolling
    # statistics and calendar values never are. Testing just these three keeps
    # the optimizer's constraint propagation small; a filter over all thirty
    # aliased window columns makes it grow out of memory.
    complete = F.col("demand_lag_28").isNotNull() & F.col("avg_price").isNotNull() & F.col("avg_discount").isNotNull()
    return typed.where(complete)


def chronological_split(frame: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Per series, the last ceil(test_fraction * n) days are ``test``; the rest ``train``.

    The fraction is applied in decimal arithmetic, so 0.2 of 15 days is exactly 3.
    """
    w = _by_series()
    n = F.count(F.lit(1)).over(Window.partitionBy("series"))
    n_test = F.ceil(n * F.lit(Decimal(str(test_fraction))))
    rn = F.row_number().over(w)
    return frame.select(
        "series", "order_date", F.when(rn > n - n_test, "test").otherwise("train").alias("split")
    )


HISTORY_LENGTH = 30


def forecast_seed(frame: DataFrame, horizon: int = 90, history: int = HISTORY_LENGTH, after: date | None = None) -> DataFrame:
    """Starting state of a forecast: future days, fixed same-day measures, recent demand.

    The first day follows the series' last row, or the date ``after``, where given.

    Per series, the last ``history`` rows are picked with a window first, so
    the collected history array is bounded by ``history`` values whatever the
    series length.
    """
    recent = Window.partitionBy("series").orderBy(F.col("order_date").desc())
    tail = frame.withColumn("_back", F.row_number().over(recent)).where(F.col("_back") <= history)
    state = tail.groupBy("series").agg(
        F.max("order_date").alias("_last"),
        *[F.max_by(c, "order_date").alias(c) for c in SAME_DAY_FEATURES],
        F.transform(
            F.array_sort(F.collect_list(F.struct("order_date", "demand"))), lambda s: s["demand"]
        ).alias("history"),
    )
    steps = state.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(int(horizon))))).withColumn(
        "date", F.date_add("_last" if after is None else F.lit(after), F.col("step"))
    )
    d = F.col("date")
    feats = {**calendar_columns(d), **cyclical_columns(d)}
    return steps.select(
        "series",
        F.col("step").cast("int").alias("step"),
        "date",
        *[F.col(c).cast("double").alias(c) for c in SAME_DAY_FEATURES],
        *[c.cast("double").alias(n) for n, c in feats.items()],
        F.col("history").cast("array<double>").alias("history"),
    )
