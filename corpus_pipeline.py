"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; all but the last return
the columns of ``docs``. ``run`` writes each stage's result to the shared folder and passes on
what it reads back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.decontamination import benchmark_search
from cargolens.llm.line_dedup import drop_common_lines
from cargolens.llm.near_duplicates import first_of_each_class
from cargolens.llm.packing import pack
from cargolens.llm.quality_model import judge_quality
from cargolens.llm.storage import documents, stored
from cargolens.llm.tokens import vocabulary_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is within their language's threshold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    # The other columns are packed, so that the model's own don't replace any of them.
    read = ["doc_id", "text", "lang"]
    rest = [c for c in docs.columns if c not in read]
    judged = judge_quality(docs.select(*read, F.struct(*rest).alias("rest")), labels).where("keep")
    return judged.select(*[c if c in read else f"rest.{c}" for c in docs.columns])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents hold.

    One of them keeps the line, so that a text with many whole copies stays in the corpus once.
    """
    return drop_common_lines(docs, keep_first=True).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return first_of_each_class(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    search = benchmark_search(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.where(F.size(search("text")) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048, alike documents side by side."""
    # The executors still hold memory of the stages before, so workers remember fewer pieces.
    return pack(docs, vocabulary_path("byte_bpe_50k.json"), remembered=200_000)


STAGES = [
    ("quality", drop_low_quality),
    ("shared_lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
