"""Row numbers within groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.storage import stored


def ranked(rows: DataFrame, group: str, rank: str) -> DataFrame:
    """``rows`` with the column ``rank``: each row's number in its group, from 0 and without gaps.

    Rows count in their present order, partition by partition; the rows of a group must lie side
    by side within a partition. Only one small row for each partition and group is brought
    together. ``group`` must not be null.
    """
    placed = stored(rows.withColumns({"__part": F.spark_partition_id(), "__place": F.monotonically_increasing_id()}), "ranks")
    runs = placed.groupBy(group, "__part").agg(F.count("*").alias("__rows"), F.min("__place").alias("__first"))
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).drop("__rows")
    return (
        placed.join(starts, [group, "__part"])
        .withColumn(rank, F.col("__place") - F.col("__first") + F.col("__before"))
        .drop("__part", "__place", "__first", "__before")
    )
