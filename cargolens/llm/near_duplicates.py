"""Near-duplicate classes of documents with dart-throwing MinHash signatures.

A document is the set of its five-word shingles; two documents are linked if their sets have a
Jaccard similarity of 0.8 or more, and linked documents form a class.

Signatures: every element throws darts from a random stream of its own, so equal elements throw
equal darts. A dart has a coordinate and a time; an element of weight w owns w unit regions, and
the earliest dart in each coordinate is the document's entry there. Darts are only thrown up to
the time by which all coordinates are very likely hit, about k log k darts in all, so long
documents cost little more than reading them; a document with a coordinate still empty throws on.

Exact copies share one signature from the start. Signatures are cut into bands, and documents that
share a band form a bucket. The member with the most company is compared with the rest of its
bucket, which settles most buckets. Members of the others are put into new buckets by their rarest
shingles: two sets of the wanted similarity always share one of those. Pivots are then taken out of
these buckets until all that is left in each is one class, so every two members are in one class
or have been compared. Signatures only rule out pairs that are far from the limit; all others are
compared by their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.llm.components import connected_classes
from cargolens.llm.shingles import mixed, shingles, text_words
from cargolens.llm.storage import document_key, documents, stored

COORDINATES, BANDS = 128, 32
_LONG = np.uint64(0xD6E8FEB86659FD93)


def unit_regions(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Hashed elements of whole weights as elements of weight 1: one for each unit region."""
    region = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    return mixed(np.repeat(elements, weights) + region.astype(np.uint64) * _LONG)


def dart_signatures(elements: np.ndarray, sizes: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """Signatures (a row of k entries each) of consecutive non-empty sets of unit-weight elements."""
    best = np.full((len(sizes), k), np.inf)
    entries = np.zeros((len(sizes), k), dtype=np.uint64)
    darts = k * (np.log(k) + 3)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    while len(owners):
        until = darts / sizes
        stream, time, owner = elements, np.zeros(len(elements)), owners
        while len(stream):
            stream = mixed(stream + _LONG)
            time = time - np.log(((stream >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
            inside = time < until[owner]
            stream, time, owner = stream[inside], time[inside], owner[inside]
            at = owner * k + (mixed(stream) % np.uint64(k)).astype(np.int64)
            np.minimum.at(best.reshape(-1), at, time)
            first = best.reshape(-1)[at] == time
            entries.reshape(-1)[at[first]] = stream[first]
        unhit = np.isinf(best).any(axis=1)[owners]
        elements, owners, darts = elements[unhit], owners[unhit], 2 * darts
    return (entries >> np.uint64(32)).astype(np.uint32)


def _bands(signatures: np.ndarray) -> np.ndarray:
    rows = signatures.reshape(-1, BANDS, COORDINATES // BANDS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for i in range(rows.shape[2]):
        keys = mixed(keys * _LONG + rows[:, :, i])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys, signature (the lowest byte of each entry) and shingle set of each text."""
    for batch in batches:
        bands, signatures, sets = [], [], []
        for group in batched(map(shingles, text_words(batch["text"])), 256):
            rows = dart_signatures(np.concatenate(group), np.array([len(elements) for elements in group]))
            bands.extend(_bands(rows))
            signatures.extend(row.tobytes() for row in rows.astype(np.uint8))
            sets.extend((elements >> np.uint64(32)).astype("<u4").tobytes() for elements in group)
        yield pa.RecordBatch.from_arrays(
            [
                batch["node"],
                batch["document"],
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(signatures, pa.binary()),
                pa.array(sets, pa.binary()),
            ],
            names=["node", "document", "bands", "signature", "shingles"],
        )


def least_agreement(similarity: float, lost: float = 1e-12) -> int:
    """The fewest equal coordinates that a pair of this similarity has, but for a share ``lost`` of such pairs."""
    below = 0.0
    for equal in range(COORDINATES + 1):
        below += comb(COORDINATES, equal) * similarity**equal * (1 - similarity) ** (COORDINATES - equal)
        if below > lost:
            return equal
    return COORDINATES


@F.arrow_udf(T.LongType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of equal coordinates; unequal entries seldom share their byte, which only adds to it."""
    x, y = (np.frombuffer(b"".join(s.to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES) for s in (a, b))
    return pa.array((x == y).sum(axis=1))


@F.arrow_udf(T.DoubleType())
def _jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        both = len(np.intersect1d(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")))
        out.append(both / (len(x) // 4 + len(y) // 4 - both))
    return pa.array(out, pa.float64())


@F.arrow_udf(T.ArrayType(T.LongType()))
def _elements(sets: pa.Array) -> pa.Array:
    return pa.array([np.unique(np.frombuffer(x, "<u4")).astype(np.int64) for x in sets.to_pylist()], pa.list_(pa.int64()))


def _by_rarest_shingles(sketches: DataFrame, similarity: float) -> DataFrame:
    """(bucket, node, length, rest): each text's rarest n - similarity * n + 1 shingles of n.

    Any similar text has one of them among its own. ``rest`` counts the shingles from this one on.
    """
    elements = stored(sketches.select("node", F.explode(_elements("shingles")).alias("bucket")), "shingles")
    counts = elements.groupBy("bucket").agg(F.count("*").alias("texts"))
    ordered = (
        elements.join(counts, "bucket")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set(F.struct("texts", "bucket"))).alias("ordered"))
    )
    length = (F.floor(F.size("ordered") * (1 - similarity) + 1e-6) + 1).cast("int")
    rarest = ordered.select("node", F.size("ordered").alias("length"), F.posexplode(F.slice("ordered", F.lit(1), length)))
    return rarest.where("col.texts > 1").select("col.bucket", "node", "length", (F.col("length") - F.col("pos")).alias("rest"))


def _buckets(places: DataFrame) -> DataFrame:
    """``places`` with ``company``, for texts that share a bucket; of buckets with equal members, the one with most rest.

    ``company`` is the size of all the text's buckets: highest for a text that others were made from.
    """
    sizes = places.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"), F.sum("rest").alias("rests")
    )
    shared = sizes.where("size > 1").groupBy("size", "members").agg(F.max_by("bucket", "rests").alias("bucket"))
    members = stored(places.join(shared.select("bucket", "size"), "bucket"), "buckets")
    return members.join(members.groupBy("node").agg(F.sum("size").alias("company")), "node").drop("size")


def _open(members: DataFrame, classes: DataFrame | None, similarity: float) -> DataFrame:
    """The members of buckets that hold more than one class, with their class and the number of leads left.

    If a similar pair's first common shingle is the bucket's, all that they share is in the rest of both.
    So the shorter text has nearly everything in its rest: it is a lead, and only leads need to be pivots.
    """
    if classes is not None:
        members = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    else:
        members = members.withColumn("class", F.col("node"))
    lead = F.col("rest") >= 2 * similarity / (1 + similarity) * F.col("length") - 1e-6
    members = members.withColumn("lead", lead)
    left = members.groupBy("bucket").agg(F.count_if("lead").alias("left"), F.min("class").alias("low"), F.max("class").alias("high"))
    return stored(members.join(left.where("low < high and left > 0").select("bucket", "left"), "bucket"), "open_buckets")


def _linked(sketches: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """(node, class) for the linked ones among ``members``, the texts that share a band."""

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        side = sketches.select("node", column)
        return pairs.join(side.toDF("a", "of_a"), "a").join(side.toDF("b", "of_b"), "b")

    def compare(members: DataFrame, pivots: int, classes: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """The members without their buckets' pivots, and the classes with the links found."""
        # One pivot of each cell; all members of a small bucket are pivots.
        cell = F.when(F.col("left") <= pivots, F.col("node")).otherwise(F.pmod(F.xxhash64("node"), F.lit(pivots)))
        best = F.max(F.struct("company", "node", "class", "length", "rest")).alias("pivot")
        chosen = members.where("lead").groupBy("bucket", cell.alias("cell")).agg(best)
        chosen = stored(chosen.select("bucket", "pivot.node", "pivot.class", "pivot.length", "pivot.rest"), "pivots")
        common = similarity / (1 + similarity) * (F.col("length") + F.col("pivot_length")) - 1e-6
        pairs = (
            members.join(chosen.toDF("bucket", "pivot", "pivot_class", "pivot_length", "pivot_rest"), "bucket")
            .where((F.col("class") != F.col("pivot_class")) & (F.least("rest", "pivot_rest") >= common))
            .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
            .distinct()
        )
        likely = with_both(pairs, "signature").where(_agreement("of_a", "of_b") >= least_agreement(similarity))
        likely = stored(likely.select("a", "b"), "candidate_pairs")
        links = with_both(likely, "shingles").where(_jaccard("of_a", "of_b") >= similarity).select("a", "b")
        if classes is not None:
            links = links.union(classes.select("class", "node"))
        rest = members.join(chosen, ["bucket", "node"], "left_anti").drop("class", "lead", "left")
        return rest, connected_classes(links)

    rest, classes = compare(_open(members, None, similarity), 1, None)
    nodes = _open(rest, classes, similarity).select("node").distinct()
    members = _open(_buckets(_by_rarest_shingles(sketches.join(nodes, "node", "left_semi"), similarity)), classes, similarity)
    pivots = 8
    while not members.isEmpty():
        rest, classes = compare(members, pivots, classes)
        members = _open(rest, classes, similarity)
        pivots *= 8
    return classes


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Class of each document: (document, class), where ``document`` is the row's ``document_key``.

    Words are compared without regard to A-Z case and white space. Texts without a word, null
    ones included, are copies of each other.
    """
    keyed = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), document_key().alias("document"), "text")
    sketches = stored(
        keyed.mapInArrow(_sketch, "node long, document long, bands array<long>, signature binary, shingles binary"), "sketches"
    )
    # One row for each distinct text.
    first = sketches.groupBy("node").agg(F.min("document").alias("document"))
    distinct = sketches.join(first, ["node", "document"], "left_semi")
    # A band says nothing about the shingles, so all members of its bucket are alike.
    places = distinct.select(F.explode("bands").alias("bucket"), "node", F.lit(1).alias("length"), F.lit(1).alias("rest"))
    members = stored(_buckets(places), "buckets")
    nodes = first.join(members, "node", "left_semi")
    near = stored(sketches.join(nodes, ["node", "document"], "left_semi").select("node", "signature", "shingles"), "near_sketches")
    classes = _linked(near, members, similarity)
    return (
        sketches.select("node", "document")
        .join(classes, "node", "left")
        .select("document", F.coalesce("class", "node").alias("class"))
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the id of its near-duplicate class (the smallest doc_id in it) and the class's size."""
    docs = documents(spark, tables_dir)
    classes = near_duplicate_classes(docs).distinct()
    members = docs.select("doc_id", document_key().alias("document")).join(classes, "document")
    named = members.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return members.join(named, "class").select("doc_id", "class_id", "class_size")


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest doc_id."""
    keyed = docs.withColumn("__document", document_key())
    classes = near_duplicate_classes(docs).distinct().toDF("__document", "__class")
    ids = keyed.select("__document", "doc_id").join(classes, "__document")
    chosen = ids.groupBy("__class").agg(F.min(F.struct("doc_id", "__document")).alias("chosen"))
    kept = chosen.select("chosen.__document")
    return keyed.join(kept, "__document", "left_semi").dropDuplicates(["__document"]).drop("__document")
