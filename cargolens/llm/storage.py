"""Intermediate tables in the cluster's shared folder, and identities of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit identity of a row from its id and text.

    Rows that share an id but not a text stay apart; exact repeats of a row share
    the key, and so every decision about them.
    """
    return F.xxhash64(F.col(doc_id), F.col(text))


def documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
