"""Dashboard KPIs, roll-ups, rankings and the assistant's summary queries.

Each roll-up is one ``groupBy().agg()``: Spark computes partial aggregates
map-side, so only one small row per group and partition is shuffled, however
skewed the lines are (a product with a tenth of all lines is just a large
partial sum). Ranks are computed after aggregation, over one row per group.

"Orders" always counts lines (repeats included), and "order value" is the
mean revenue per line. Sums over no values are 0; means over no values are
null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.operators.filters import filter_pattern, filter_trailing_period, filter_with_fallback


def _sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def _rank(order: list[Column]) -> Column:
    # The window runs over one row per group (a handful of dimension values).
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def _ranked(agg: DataFrame, key: str, by: str) -> DataFrame:
    return agg.withColumn("rank", _rank([F.col(by).desc(), F.col(key).asc()]))


def kpi_metrics(lines: DataFrame) -> DataFrame:
    """One row of headline KPIs over the lines (percentages are 0-100)."""
    n = F.count(F.lit(1))
    return lines.agg(
        n.alias("total_orders"),
        _sum("revenue").alias("total_revenue"),
        _sum("profit").alias("total_profit"),
        F.avg("revenue").alias("avg_order_value"),
        (F.lit(100.0) * (F.lit(1.0) - F.avg("late_delivery"))).alias("on_time_rate"),
        F.avg("actual_shipping_days").alias("avg_shipping_days"),
        F.coalesce(F.lit(100.0) * F.try_divide(F.count_if(F.col("order_status") == "CANCELED"), n), F.lit(0.0)).alias("cancellation_rate"),
        F.coalesce(F.lit(100.0) * F.try_divide(F.count_if(F.col("order_status") == "SUSPECTED_FRAUD"), n), F.lit(0.0)).alias("fraud_rate"),
        (F.lit(100.0) * F.avg("discount_percent")).alias("avg_discount"),
    )


def monthly_trends(lines: DataFrame) -> DataFrame:
    """Revenue, line count, profit and mean line value per calendar month."""
    return lines.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month")).agg(
        _sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        _sum("profit").alias("profit"),
        F.avg("revenue").alias("avg_order_value"),
    )


def category_performance(lines: DataFrame) -> DataFrame:
    """Per category: revenue, lines, profit, mean price, late rate; ranked by revenue."""
    agg = lines.groupBy("product_category").agg(
        _sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        _sum("profit").alias("profit"),
        F.avg("unit_price").alias("avg_price"),
        F.avg("late_delivery").alias("late_rate"),
    )
    return _ranked(agg, "product_category", "revenue")


def department_performance(lines: DataFrame) -> DataFrame:
    """Per department: revenue, lines, profit, late rate; ranked by revenue.

    Input without a department column gives an empty result of the same shape.
    """
    src = lines
    if "department" not in lines.columns:
        src = lines.withColumn("department", F.lit(None).cast("string")).limit(0)
    agg = src.groupBy("department").agg(
        _sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        _sum("profit").alias("profit"),
        F.avg("late_delivery").alias("late_rate"),
    )
    return _ranked(agg, "department", "revenue")


def region_performance(lines: DataFrame) -> DataFrame:
    """Per market region: revenue, lines, profit, mean shipping days, late rate; ranked by revenue."""
    agg = lines.groupBy("region").agg(
        _sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        _sum("profit").alias("profit"),
        F.avg("actual_shipping_days").alias("avg_shipping"),
        F.avg("late_delivery").alias("late_rate"),
    )
    return _ranked(agg, "region", "revenue")


def shipping_performance(lines: DataFrame) -> DataFrame:
    """Per shipping mode: lines, revenue, mean shipping days, late rate; ranked by lines."""
    agg = lines.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        _sum("revenue").alias("revenue"),
        F.avg("actual_shipping_days").alias("avg_shipping_days"),
        F.avg("late_delivery").alias("late_rate"),
    ).withColumn("late_pct", F.lit(100.0) * F.col("late_rate"))
    return _ranked(agg, "shipping_mode", "orders")


def compare_regions(lines: DataFrame) -> DataFrame:
    """Side-by-side measures of every market region."""
    return lines.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_orders"),
        _sum("revenue").alias("total_revenue"),
        _sum("profit").alias("total_profit"),
        F.avg("actual_shipping_days").alias("avg_delivery_days"),
        F.avg("late_delivery").alias("late_rate"),
        F.avg("revenue").alias("avg_order_value"),
    )


ON_TIME_TARGET = 85.0


def on_time_vs_target(lines: DataFrame, target: float = ON_TIME_TARGET) -> DataFrame:
    """On-time percentage, its gap to the target, and its gauge band."""
    pct = F.col("on_time_pct")
    return (
        lines.agg((F.lit(100.0) * (F.lit(1.0) - F.avg("late_delivery"))).alias("on_time_pct"))
        .withColumns(
            {
                "target": F.lit(float(target)),
                "gap": pct - F.lit(float(target)),
                "band": F.when(pct < 60, "0-60").when(pct < 80, "60-80").when(pct.isNotNull(), "80-100"),
            }
        )
    )


_PRODUCT_MEASURES = {
    "revenue": lambda: _sum("revenue"),
    "profit": lambda: _sum("profit"),
    "orders": lambda: F.count(F.lit(1)).cast("double"),
}


def top_products(lines: DataFrame, metric: str = "revenue", n: int = 10) -> DataFrame:
    """Top n (category, product) pairs by revenue, profit or line count.

    Unknown metrics mean revenue. The cut is a distributed top-k
    (``TakeOrderedAndProject``): each partition keeps its best n groups, so
    the product count never has to fit in one task.
    """
    measure = _PRODUCT_MEASURES.get(metric, _PRODUCT_MEASURES["revenue"])()
    order = [F.col("value").desc(), F.col("product_category").asc(), F.col("product_name").asc()]
    top = (
        lines.groupBy("product_category", "product_name")
        .agg(measure.alias("value"), F.avg("unit_price").alias("avg_price"))
        .orderBy(*order)
        .limit(int(n))
    )
    return top.withColumn("rank", _rank(order)).select("rank", "product_category", "product_name", "value", "avg_price")


def top_category_share(lines: DataFrame, k: int = 20) -> DataFrame:
    """Revenue share of each of the top k categories among those k categories; null if they sum to 0."""
    top = category_performance(lines).where(F.col("rank") <= k)
    total = F.sum("revenue").over(Window.partitionBy())
    return top.select("rank", "product_category", "revenue", F.try_divide("revenue", total).alias("share"))


def _slice(lines: DataFrame, period, category, region, department) -> DataFrame:
    return filter_pattern(filter_trailing_period(lines, period), category, region, department)


def slice_summary(
    lines: DataFrame,
    period: str = "all",
    category: str | None = None,
    region: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Summary of a trailing period and pattern slice; no row when nothing matches."""
    rows = _slice(lines, period, category, region, department)
    return rows.agg(
        F.count(F.lit(1)).alias("total_orders"),
        _sum("revenue").alias("total_revenue"),
        _sum("profit").alias("total_profit"),
        F.avg("revenue").alias("avg_order_value"),
        (F.lit(100.0) * F.avg("late_delivery")).alias("late_delivery_rate"),
        F.avg("actual_shipping_days").alias("avg_shipping_days"),
        F.mode("product_category", deterministic=True).alias("top_category"),
        F.mode("region", deterministic=True).alias("top_region"),
        F.min(F.to_date("order_date")).alias("first_date"),
        F.max(F.to_date("order_date")).alias("last_date"),
    ).where(F.col("total_orders") > 0)


_SLICE_METRICS = {
    "revenue": lambda: _sum("revenue"),
    "orders": lambda: F.count(F.lit(1)).cast("double"),
    "profit": lambda: _sum("profit"),
    "late_delivery_rate": lambda: F.avg("late_delivery"),
    "avg_shipping_days": lambda: F.avg("actual_shipping_days"),
}


def requested_metric(
    lines: DataFrame,
    metric: str,
    period: str = "all",
    category: str | None = None,
    region: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """One named measure over the slice; unknown names or an empty slice give no row."""
    rows = _slice(lines, period, category, region, department)
    if metric not in _SLICE_METRICS:
        return rows.sparkSession.createDataFrame([], "metric string, value double")
    return (
        rows.agg(F.count(F.lit(1)).alias("_n"), _SLICE_METRICS[metric]().cast("double").alias("value"))
        .where(F.col("_n") > 0)
        .select(F.lit(metric).alias("metric"), "value")
    )


RISK_ADVICE = {
    "High": "Late deliveries are common for orders like this: choose a faster shipping mode and tell the customer to expect a delay.",
    "Medium": "Some orders like this arrive late: watch the shipment and keep the customer informed.",
    "Low": "Orders like this usually arrive on time: the standard shipping plan is fine.",
}


def historical_delivery_risk(
    lines: DataFrame,
    category: str | None = None,
    region: str | None = None,
    shipping_mode: str | None = None,
    quantity: int | None = None,
) -> DataFrame:
    """Historical late rate and mean delay of lines like the described order.

    The rows are those :func:`filter_with_fallback` keeps. ``quantity`` is
    accepted for the caller's convenience and does not change the result.
    """
    rows = filter_with_fallback(lines, category, region, shipping_mode)
    p = F.col("late_probability")
    level = F.when(p > 0.5, "High").when(p > 0.3, "Medium").otherwise("Low")
    advice = F.create_map(*[x for k, v in RISK_ADVICE.items() for x in (F.lit(k), F.lit(v))])
    return (
        rows.agg(
            F.avg("late_delivery").alias("late_probability"),
            F.avg("delivery_delay_days").alias("avg_delay_days"),
            F.count(F.lit(1)).alias("matching_orders"),
        )
        .withColumn("risk_level", level)
        .withColumn("recommendation", advice[F.col("risk_level")])
    )


# A lane's late rate must move by more than this fraction between months to count as a trend.
TREND_THRESHOLD = 0.05


def late_risk_by_lane(lines: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Late rate, mean delay and lines per (region, shipping mode, month), with a trend flag.

    trend compares a lane's late rate with its previous month that has lines:
    ``worse`` above it by more than ``threshold``, ``better`` below by more,
    else ``steady``; null for a lane's first month. The window runs over a
    lane's months only.
    """
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    lanes = lines.groupBy("region", "shipping_mode", month).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("late_delivery").alias("late_rate"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
    )
    prev = F.lag("late_rate").over(Window.partitionBy("region", "shipping_mode").orderBy("month"))
    staged = lanes.withColumn("prev_late_rate", prev)
    diff = F.col("late_rate") - F.col("prev_late_rate")
    trend = F.when(diff > threshold, "worse").when(diff < -threshold, "better").when(diff.isNotNull(), "steady")
    return staged.withColumn("trend", trend)
