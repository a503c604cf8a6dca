"""Removal of lines that many documents share: menus, licence notes, repeated banners.

The lines never travel as text. Each document contributes (line hash, document, positions)
rows, which are dealt out by ranges of (hash, document) and sorted within them. One pass over
a range counts the documents of each hash as it meets them. A very common line spans several
ranges; only the tallies at the ranges' edges are then brought together. The result is a
compressed bitmap per document that says which lines stay.

Rows with a null text count as one empty line. Exact repeats of a row (same id, same text)
are one document; rows that share only an id are separate ones. Hashes are 64 bits wide.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.llm.storage import document_key, documents, stored

_PLACES = "line long, document long, places array<int>"
_DECIDED = "line long, document long, places array<int>, documents long, dropped boolean"


def _line_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct non-empty line key of a document with its positions there.

    ``bytes.strip`` and ``bytes.lower`` touch ASCII only, as the line key asks for.
    """
    for batch in batches:
        lines, owners, places = [], [], []
        for owner, text in zip(batch["document"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            at: dict[bytes, list[int]] = {}
            for place, line in enumerate((text or b"").split(b"\n")):
                if key := line.strip().lower():
                    at.setdefault(key, []).append(place)
            lines.extend(map(xxhash.xxh3_64_intdigest, at))
            owners.extend([owner] * len(at))
            places.extend(at.values())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.array(lines, dtype=np.uint64).view(np.int64)),
                pa.array(owners, pa.int64()),
                pa.array(places, pa.list_(pa.int32())),
            ],
            names=["line", "document", "places"],
        )


def _decide(min_documents: int):
    """Streams one sorted range and settles every line whose documents all lie in it."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        line, last, count, waiting, first = None, None, 0, [], True

        def close(edge: bool) -> None:
            # An edge line may go on in the next range: leave its tally and its few open rows.
            if line is not None and edge:
                out.append((line, None, None, count, False))
                out.extend((line, owner, places, None, False) for owner, places in waiting)

        for batch in batches:
            for key, owner, places in zip(*(batch[name].to_pylist() for name in ("line", "document", "places"))):
                if key != line:
                    close(edge=first)
                    first = first and line is None
                    line, last, count, waiting = key, None, 0, []
                if owner == last:  # the same row again
                    continue
                last = owner
                count += 1
                if count < min_documents:
                    waiting.append((owner, places))
                    continue
                out.extend((line, *row, None, True) for row in waiting)
                out.append((line, owner, places, None, True))
                waiting = []
            yield _decided_batch(out)
            out.clear()
        close(edge=True)
        yield _decided_batch(out)

    return decide


def _decided_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.bool_()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    names = ["line", "document", "places", "documents", "dropped"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


@F.arrow_udf(T.BinaryType())
def _keep_bitmap(places: pa.Array) -> pa.Array:
    """One bit for each line up to the last dropped one: 1 stays, 0 goes."""
    out = []
    for dropped in places.to_pylist():
        keep = np.ones((max(dropped) // 8 + 1) * 8, dtype=np.uint8)
        keep[dropped] = 0
        out.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return pa.array(out, pa.binary())


def line_keep_bitmaps(docs: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Returns (document, keep): a bitmap for each document that loses at least one line.

    A line goes, in all its places, if at least ``min_documents`` documents hold it. Lines
    are compared without ASCII white space at the ends and with A-Z in lower case; lines that
    are empty then always stay. ``document`` is the row's ``document_key``. With ``keep_first``,
    a common line stays once: at its first place in the document with the smallest key.
    """
    places = (
        docs.select(document_key().alias("document"), "text")
        .mapInArrow(_line_places, _PLACES)
        .repartitionByRange("line", "document")
        .sortWithinPartitions("line", "document")
    )
    decided = stored(places.mapInArrow(_decide(min_documents), _DECIDED), "line_verdicts")
    tallies = decided.where("documents is not null").groupBy("line").agg(F.sum("documents").alias("documents"))
    common = tallies.where(F.col("documents") >= min_documents).select("line")
    open_rows = decided.where("places is not null and not dropped").join(common, "line", "left_semi")
    gone = decided.where("dropped").union(open_rows.select(decided.columns)).select("line", "document", "places")
    places = F.flatten(F.collect_set("places"))
    if keep_first:
        first = gone.groupBy("line").agg(F.min(F.struct("document", F.col("places")[0].alias("place"))).alias("first"))
        gone = gone.withColumn("stays", F.lit(None).cast("int")).unionByName(
            first.select("line", "first.document", F.lit(None).cast("array<int>").alias("places"), F.col("first.place").alias("stays"))
        )
        places = F.array_except(places, F.collect_set("stays"))
    return (
        gone.groupBy("document")
        .agg(places.alias("places"))
        .where(F.size("places") > 0)
        .select("document", _keep_bitmap("places").alias("keep"))
    )


_KEPT = T.StructType(
    [T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
)


@F.arrow_udf(_KEPT)
def _kept_lines(texts: pa.Array, keeps: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for text, keep in zip(texts.cast(pa.binary()).to_pylist(), keeps.to_pylist()):
        text = text or b""
        total = text.count(b"\n") + 1
        if keep is not None:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).tolist()
            lines = [line for line, stays in zip_longest(text.split(b"\n"), bits[:total], fillvalue=1) if stays]
            text = b"\n".join(lines)
            n_dropped.append(total - len(lines))
        else:
            n_dropped.append(0)
        kept.append(text)
        n_lines.append(total)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        names=["text", "n_lines", "n_dropped"],
    )


def drop_common_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """``docs`` with the common lines cut from ``text``, and a struct column ``lines``
    (text, n_lines before, n_dropped). A null text becomes an empty one. With ``keep_first``,
    one document keeps each common line."""
    bitmaps = line_keep_bitmaps(docs, min_documents, keep_first)
    keyed = docs.withColumn("__document", document_key())
    joined = keyed.join(bitmaps.toDF("__document", "__keep"), "__document", "left")
    return joined.withColumn("lines", _kept_lines("text", "__keep")).withColumn("text", F.col("lines.text")).drop(
        "__document", "__keep"
    )


def common_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once lines found in ten or more documents are gone."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id",
        "lines.n_lines",
        "lines.n_dropped",
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )
