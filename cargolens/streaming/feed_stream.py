"""Structured Streaming jobs over the order feed.

The feed is read as a file stream (new export files are picked up as they
land) with the same all-text schema and cleaning as the batch jobs. Progress
lives in a checkpoint folder, so a stopped job restarts where it left off.

* Ingest appends clean lines to a Parquet table through the file sink, which
  commits each micro-batch exactly once.
* The KPI row and the daily demand series are stateful aggregations with no
  watermark: a line that arrives months late still updates its own day. Each
  micro-batch writes the rows it changed into its own ``batch_id=<n>`` folder
  (a replayed batch overwrites its folder, so replays never double count);
  readers keep the newest version of each key.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargolens import __version__
from cargolens.operators import series
from cargolens.operators.ingest import PARTITION_COLUMNS, clean_order_lines, read_clean_lines
from cargolens.plans.tables import table_path
from cargolens.session import shared_dir
from cargolens.plans.tables import last_modified
from cargolens.sources.feed import FEED_SCHEMA


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream of all-text rows.

    ``source`` is a folder that receives export files, or a single export
    file (then its folder is watched for files of that name only).
    """
    # By default files a week older than the newest one are skipped; a late export must not be.
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, source):
        return reader.parquet(source)
    folder, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def state_paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Default (output, checkpoint) folders of a job over a source, under the shared folder.

    They depend only on the job, the source and the library version, so
    running the job again resumes from its saved progress instead of
    starting over. A single export file that was replaced is a new source.
    """
    version = "" if _is_dir(spark, source) else last_modified(spark, source)
    tag = hashlib.sha1(f"{__version__}:{source}:{version}".encode()).hexdigest()[:16]
    base = f"{shared_dir(spark)}/cargolens/streams/{job}-{tag}"
    return f"{base}/table", f"{base}/checkpoint"


def start_ingest(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending clean lines from the feed stream to a Parquet table."""
    clean = clean_order_lines(feed_stream(spark, source, max_files_per_trigger))
    writer = (
        clean.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .partitionBy(*PARTITION_COLUMNS)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out_path)


def _versioned_sink(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def _start_versioned(agg: DataFrame, out_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_versioned_sink(out_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_versions(spark: SparkSession, out_path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest version of each key written by a versioned aggregation."""
    if not _is_dir(spark, out_path):
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(out_path)
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, "_v.*")


# Additive parts of the KPI row: counts and sums, finalised when read.
def _kpi_part_columns() -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("revenue").alias("rev"), F.count("revenue").alias("rev_n"),
        F.sum("profit").alias("profit"),
        F.sum("late_delivery").alias("late"), F.count("late_delivery").alias("late_n"),
        F.sum("actual_shipping_days").alias("ship"), F.count("actual_shipping_days").alias("ship_n"),
        F.count_if(F.col("order_status") == "CANCELED").alias("canceled"),
        F.count_if(F.col("order_status") == "SUSPECTED_FRAUD").alias("fraud"),
        F.sum("discount_percent").alias("disc"), F.count("discount_percent").alias("disc_n"),
    ]


_KPI_PARTS_SCHEMA = (
    "kpi int, n bigint, rev double, rev_n bigint, profit double, late bigint, late_n bigint, ship bigint, "
    "ship_n bigint, canceled bigint, fraud bigint, disc double, disc_n bigint"
)


def _kpi_from_parts(parts: DataFrame) -> DataFrame:
    n = F.coalesce(F.sum("n"), F.lit(0))
    return parts.agg(
        n.cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("rev"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"),
        F.try_divide(F.sum("rev"), F.sum("rev_n")).alias("avg_order_value"),
        (F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.sum("late").cast("double"), F.sum("late_n")))).alias("on_time_rate"),
        F.try_divide(F.sum("ship").cast("double"), F.sum("ship_n")).alias("avg_shipping_days"),
        F.coalesce(F.lit(100.0) * F.try_divide(F.sum("canceled").cast("double"), n), F.lit(0.0)).alias("cancellation_rate"),
        F.coalesce(F.lit(100.0) * F.try_divide(F.sum("fraud").cast("double"), n), F.lit(0.0)).alias("fraud_rate"),
        (F.lit(100.0) * F.try_divide(F.sum("disc"), F.sum("disc_n"))).alias("avg_discount"),
    )


def start_kpi(spark: SparkSession, source: str, out_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the KPI row's running parts current from the feed stream."""
    lines = clean_order_lines(feed_stream(spark, source, max_files_per_trigger))
    parts = lines.groupBy(F.lit(1).alias("kpi")).agg(*_kpi_part_columns())
    return _start_versioned(parts, out_path, checkpoint, available_now)


def read_kpi(spark: SparkSession, out_path: str) -> DataFrame:
    """The current KPI row (the empty-input row before any line has arrived)."""
    return _kpi_from_parts(latest_versions(spark, out_path, ["kpi"], _KPI_PARTS_SCHEMA))


_DAILY_PARTS_SCHEMA = (
    "series string, order_date date, q bigint, rev double, num_orders bigint, p double, pn bigint, d double, dn bigint"
)


def start_daily_demand(spark: SparkSession, source: str, out_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping every series' daily demand current from the feed stream (late lines included)."""
    lines = clean_order_lines(feed_stream(spark, source, max_files_per_trigger))
    tagged = lines.withColumn(
        "series", F.explode(F.array(F.col("product_category"), F.lit(series.TOTAL_SERIES)))
    ).withColumn("order_date", F.to_date("order_date"))
    parts = tagged.groupBy("series", "order_date").agg(
        F.sum("quantity").alias("q"), F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("num_orders"),
        F.sum("unit_price").alias("p"), F.count("unit_price").alias("pn"),
        F.sum("discount_percent").alias("d"), F.count("discount_percent").alias("dn"),
    )
    return _start_versioned(parts, out_path, checkpoint, available_now)


def read_daily_demand(spark: SparkSession, out_path: str) -> DataFrame:
    """The current daily demand series, as :func:`cargolens.operators.series.daily_demand` returns."""
    parts = latest_versions(spark, out_path, ["series", "order_date"], _DAILY_PARTS_SCHEMA)
    return parts.select(
        "series", "order_date",
        F.coalesce(F.col("q"), F.lit(0)).cast("bigint").alias("demand"),
        F.coalesce(F.col("rev"), F.lit(0.0)).alias("revenue"),
        F.col("num_orders").cast("bigint").alias("num_orders"),
        F.try_divide(F.col("p"), F.col("pn")).alias("avg_price"),
        F.try_divide(F.col("d"), F.col("dn")).alias("avg_discount"),
    )


def stream_ingest_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming ingest over everything the feed holds now; return the clean table."""
    source = table_path(tables_dir, "order_feed")
    out, ck = state_paths(spark, "ingest", source)
    start_ingest(spark, source, out, ck).awaitTermination()
    return read_clean_lines(spark.read.parquet(out))


def streaming_kpi_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming KPI job over everything the feed holds now; return the KPI row."""
    source = table_path(tables_dir, "order_feed")
    out, ck = state_paths(spark, "kpi", source)
    start_kpi(spark, source, out, ck).awaitTermination()
    return read_kpi(spark, out)


def streaming_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming daily-demand job over everything the feed holds now; return the series."""
    source = table_path(tables_dir, "order_feed")
    out, ck = state_paths(spark, "daily", source)
    start_daily_demand(spark, source, out, ck).awaitTermination()
    return read_daily_demand(spark, out)
