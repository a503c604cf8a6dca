"""Shards of equal bytes, on documents made up for these tests."""

import zlib

from pyspark.sql import functions as F

from cargolens.llm import sharding


def sizes(got):
    """Bytes by shard, after a check that slots have no gaps."""
    rows = got.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert all(r.n == r.slots == r.last + 1 for r in rows)
    return {r.shard: r.bytes for r in rows}


def test_document_shards(spark, tmp_path):
    # A third of the rows are copies of one text; other copies come in pairs.
    texts = {i: "hot copy " * 20 if i % 3 == 0 else f"text {i // 6} " * (i // 6 % 90) for i in range(9000)} | {9001: None, 9002: "", 9003: "é" * 10}
    rows = [(i, t, ["en", "de", None][i % 2 if t and "hot" not in t else 2], "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.document_shards(spark, str(tmp_path)).cache()
    assert got.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert {(r.doc_id, r["size"], r.text_crc32) for r in got.collect()} == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    total = sizes(got)
    assert sorted(total) == list(range(16))
    assert max(total.values()) - min(total.values()) < 0.05 * sum(total.values()) / 16


def test_like_documents_lie_together(spark):
    docs = spark.range(4000).select(
        F.format_string("text of %05d", "id").alias("text"), F.concat(F.lit("site "), F.col("id") % 2).alias("site"), (F.col("id") % 100 + 1).alias("age"),
        F.lit("taken").alias("shard"), F.lit("taken").alias("__text"),
    )
    got = sharding.shard_documents(docs, 4, ["site", "age"])
    spread = got.groupBy("shard").agg(F.countDistinct("site").alias("sites"), F.countDistinct("age").alias("ages"), F.count("*").alias("n")).collect()
    assert len(spread) == 4 and all(r.sites == 1 and r.ages <= 26 and abs(r.n - 1000) <= 20 for r in spread)
    assert got.select("__text").distinct().collect() == [("taken",)]


def test_odd_numbers_of_shards_and_rows(spark):
    docs = spark.createDataFrame([(i, "x" * 9, None if i % 5 else float("nan")) for i in range(700)], "doc_id long, text string, score double")
    sized = sharding.shard_documents(docs, 7, ["score"]).withColumn("size", F.lit(10))
    assert all(abs(b - 1000) <= 40 for b in sizes(sized).values())
    same = docs.withColumn("doc_id", F.lit(1)).drop("score").withColumn("score", F.lit(1.0))  # one row, over and over
    assert sharding.shard_documents(same, 3, ["score"]).select("shard").distinct().count() == 1
    assert sharding.shard_documents(docs, 1, ["score"]).agg(F.max("slot")).first()[0] == 699
    assert sharding.shard_documents(docs.where("false"), 4, ["score"]).count() == 0
