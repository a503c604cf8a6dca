"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.storage import stored


def connected_classes(links: DataFrame) -> DataFrame:
    """(node, class) for every node of ``links`` (a, b); the class is its smallest node.

    Each pass hangs every node and its neighbours below the smallest of them, which shortens
    chains by half or more and ends in one star for each component. Repeated links are merged
    before they are dealt out. It ends once a pass changes nothing.
    """
    now = stored(links.select("a", "b").distinct(), "links")
    seen = None
    while True:
        both = now.select("a", "b").union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        # Larger neighbours, and then the node itself, point to the smallest one.
        hung = both.join(least, "a").select(F.col("least").alias("a"), F.col("b")).union(least.select("least", "a"))
        now = stored(hung.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = now.select(F.col("a").alias("node"), F.col("a").alias("class")).distinct()
    return now.select(F.col("b").alias("node"), F.col("a").alias("class")).union(roots)
