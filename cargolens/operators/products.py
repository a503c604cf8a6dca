"""Products: which deserve tight stock control, and which are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.numeric import round_half_even

#: Products of one order that are paired with all others in the same task.
PAIRING_SLICE = 1000


def product_stock_classes(lines: DataFrame) -> DataFrame:
    """Every product's revenue class (A to C) and the steadiness of its monthly demand (X to Z).

    A: the best-selling products up to 80% of all revenue; B: up to 95%; C: the rest. X: monthly
    demand varies by under 30%; Z: by over 80%; Y: between. Months without lines count as 0.

    Products are sorted in ranges, and one total for each range makes ranks and running revenue
    global, so no task sees all products. Revenue adds up in whole cents.
    """
    by_month = (
        lines.where("product_id is not null")
        .groupBy("product_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("revenue").alias("revenue"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
    )
    products = by_month.groupBy("product_id").agg(
        F.round(round_half_even(F.sum("revenue"), 2) * 100).alias("cents"),
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("units")).alias("squares"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
    )
    best_first = [F.desc("cents"), F.asc("product_id")]
    # Stored, as every later step must see the same ranges.
    ranged = products.repartitionByRange(*best_first).withColumn("range", F.spark_partition_id()).checkpoint()
    better, all_ranges = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranges = (
        ranged.groupBy("range")
        .agg(F.sum("cents").alias("cents"), F.count("*").alias("products"), F.min("first").alias("first"), F.max("last").alias("last"))
        .select(
            "range",
            F.coalesce(F.sum("cents").over(better), F.lit(0.0)).alias("cents_before"),
            F.coalesce(F.sum("products").over(better), F.lit(0)).alias("products_before"),
            F.sum("cents").over(all_ranges).alias("all_cents"),
            (F.months_between(F.max("last").over(all_ranges), F.min("first").over(all_ranges)) + 1).alias("months"),
        )
    )
    inside = Window.partitionBy("range").orderBy(*best_first)
    # One row for each range.
    ranked = ranged.join(F.broadcast(ranges), "range").select(
        "*",
        (F.col("products_before") + F.row_number().over(inside)).cast("int").alias("rank"),
        (F.col("cents_before") + F.sum("cents").over(inside) - F.col("cents")).alias("better"),
    )
    share, n, total = F.col("share_before"), F.col("months"), F.col("units")
    spread = F.sqrt(F.greatest(n * F.col("squares") - total * total, F.lit(0.0)) / (n * (n - 1)))
    cv = F.col("demand_cv")
    return (
        ranked.withColumn("share_before", F.when(F.col("all_cents") > 0, F.col("better") / F.col("all_cents")))
        .withColumn("demand_cv", F.when((n > 1) & (total > 0), F.lit(100.0) * spread / (total / n)))
        .select(
            "product_id",
            (F.col("cents") / 100).alias("revenue"),
            "rank",
            "share_before",
            F.when(share < 0.8, "A").when(share < 0.95, "B").when(share.isNotNull(), "C").alias("value_class"),
            "demand_cv",
            F.when(cv < 30, "X").when(cv > 80, "Z").when(cv.isNotNull(), "Y").alias("demand_class"),
        )
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance (``lift``).

    A product counts once for each order. Pairs come from a join of the orders' products with
    themselves; an order with very many products is dealt out in slices, each joined with all of
    its products, so that it doesn't fill one task.
    """
    known = lines.where("order_id is not null and product_id is not null")
    baskets = known.select("order_id", "product_id").distinct().checkpoint()
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("products"))
    slices = F.ceil(F.col("products") / PAIRING_SLICE).cast("int")
    shared = baskets.join(sizes.where("products > 1"), "order_id").withColumn("slices", slices)
    left = shared.select("order_id", F.col("product_id").alias("product_a"), F.expr("pmod(xxhash64(product_id), slices)").cast("int").alias("slice"))
    right = shared.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    pairs = left.join(right, ["order_id", "slice"]).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    # The number of all orders is a single row.
    return (
        together.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(sizes.agg(F.count("*").alias("all_orders"))))
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )
