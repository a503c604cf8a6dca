"""Exact top-k inner-product search with an impact-ordered index, read score at a time.

Vectors become whole numbers: floor(scale * x). The index holds blocks of vectors. In a block
the postings (vector, dimension, value) are cut into segments by quantised impact, the power
of two below \\|value\\|; these vectors have a value in every dimension, so a segment is a
matrix that is zero elsewhere. A query adds up segments from the highest impact down. What the
segments still unread can add to a vector's score is at most the query's norm times the norm
of that vector's unread part. Once this bound proves that only few vectors can still be among
the best k, reading stops and those are scored exactly; a query without such a proof reads on
to the last segment.

Vectors that are null, or hold a null, NaN or infinite component, take no part. Shorter
vectors count as zero in the dimensions they lack. Equal scores go to the smaller id; rows
that repeat an id are separate candidates, but never match a query with that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BLOCKS = "block long, ids binary, width int, values binary"
_HITS = "query_id long, vec_id long, score long"
#: Lower ends of the quantised impacts, in reading order; the last segment takes all the rest.
_IMPACTS = (16, 8, 4, 2, 0)


def _whole_vectors(scale: int, rows: int):
    """Packs up to ``rows`` vectors of a partition into one row: ids and a matrix of int32."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for begin in range(0, len(batch), rows):
                part = batch.slice(begin, rows)
                vectors = part["vector"].to_pylist()
                width = max(map(len, vectors))
                values = np.zeros((len(vectors), width))
                for row, vector in zip(values, vectors):
                    row[: len(vector)] = vector
                values = np.clip(np.floor(scale * values), -(2**31), 2**31 - 1).astype("<i4")
                ids = part["id"].to_numpy().astype("<i8")
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([block], pa.int64()),
                        "ids": pa.array([ids.tobytes()], pa.binary()),
                        "width": pa.array([width], pa.int32()),
                        "values": pa.array([values.tobytes()], pa.binary()),
                    }
                )
                block += 1

    return pack


def _matrix(values: bytes, width: int, wide: int) -> np.ndarray:
    matrix = np.frombuffer(values, dtype="<i4").reshape(-1, width) if width else np.zeros((0, 0), "<i4")
    return np.pad(matrix, ((0, 0), (0, wide - width)))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query the k best vectors of a block (``ids`` ascending): lists of positions and scores."""
    exact = vectors.astype(np.float64)
    asked = queries.astype(np.float64)
    norms = np.linalg.norm(asked, axis=1)
    scores = np.zeros((len(asked), len(exact)))
    unread = exact.copy()
    waiting = np.arange(len(asked))
    found: dict[int, np.ndarray] = {}
    for impact in _IMPACTS:
        segment = np.where(np.abs(unread) >= impact, unread, 0)
        unread -= segment
        scores[waiting] += asked[waiting] @ segment.T
        if impact > 4 or len(exact) <= 4 * k:
            continue
        slack = norms[waiting, None] * np.linalg.norm(unread, axis=1)[None, :] + 0.5
        now = scores[waiting]
        # k + 1, as the query itself may be among them.
        sure = np.partition(now - slack, len(exact) - k - 1, axis=1)[:, len(exact) - k - 1]
        possible = now + slack >= sure[:, None]
        proved = possible.sum(axis=1) <= max(8 * k, len(exact) // 16)
        for row in np.flatnonzero(proved).tolist():
            found[int(waiting[row])] = np.flatnonzero(possible[row])
        waiting = waiting[~proved]
        if not len(waiting):
            break
    for q in range(len(asked)):
        members = found.get(q)
        if members is None:
            members = np.arange(len(exact))
        members = members[ids[members] != query_ids[q]]
        sums = exact[members] @ asked[q]
        if len(sums) > k:
            least = np.partition(sums, len(sums) - k)[len(sums) - k]
            members, sums = members[sums >= least], sums[sums >= least]
        order = np.lexsort((ids[members], -sums))[:k]
        yield members[order], sums[order].astype(np.int64)


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, block_rows: int = 4096, lanes: int = 64
) -> DataFrame:
    """The k highest-scoring ``vectors`` for each row of ``queries`` (both: id, vector).

    Returns query_id, rank (from 1), vec_id and score. Blocks of queries meet blocks of
    vectors in ``lanes`` parallel groups; each pair of blocks leaves at most k rows a query.
    """

    def whole(df: DataFrame, rows: int) -> DataFrame:
        sound = F.col("vector").isNotNull() & ~F.exists(
            "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        )
        checked = df.select("id", F.col("vector").cast("array<double>").alias("vector")).where(F.coalesce(sound, F.lit(False)))
        return checked.mapInArrow(_whole_vectors(scale, rows), _BLOCKS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch[name][row].as_py() for name in batch.schema.names}
                wide = max(one["width"], one["q_width"])
                ids = np.frombuffer(one["ids"], "<i8")
                order = np.argsort(ids, kind="stable")
                block = _matrix(one["values"], one["width"], wide)[order] if one["width"] else np.zeros((len(ids), wide), "<i4")
                query_ids = np.frombuffer(one["q_ids"], "<i8")
                asked = _matrix(one["q_values"], one["q_width"], wide) if one["q_width"] else np.zeros((len(query_ids), wide), "<i4")
                for begin in range(0, len(asked), 512):
                    some = slice(begin, begin + 512)
                    out = list(best_in_block(asked[some], query_ids[some], block, ids[order], k))
                    counts = [len(members) for members, _ in out]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(query_ids[some], counts)),
                            pa.array(ids[order][np.concatenate([m for m, _ in out])]),
                            pa.array(np.concatenate([s for _, s in out])),
                        ],
                        names=["query_id", "vec_id", "score"],
                    )

    blocks = whole(vectors, block_rows).withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)))
    asked = whole(queries, 1024).select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "width", "values")])
    asked = asked.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    hits = blocks.join(asked, "lane").drop("lane", "block").mapInArrow(search, _HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    return top_inner_products(vectors, vectors.where(F.col("id") % 20 == 0))
