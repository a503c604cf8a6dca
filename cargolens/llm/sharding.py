"""Shards of near equal bytes that hold documents with like metadata.

A k-d tree divides the documents: each node is cut along the metadata column in which its
documents lie furthest apart, at the weighted median of their bytes, until every leaf holds one
shard's bytes. All nodes of a level are cut together. The median comes from byte counts in
ever finer intervals, so it is exact without sorting or gathering rows; only one row for each
node reaches the driver. The finished tree, a few numbers for each shard, then goes out to the
tasks that place the documents.

Numbers lie on a logarithmic scale and texts at their hash; a null lies at the lower end. Within
one place on that scale, documents follow each other by text, so equal texts with equal metadata
share a shard unless the shard sizes forbid it. Then a cut goes between copies, by a hash of the
whole row. Only rows that are equal in all columns are never parted. A null text has no bytes.
With fewer documents than shards, some shards stay empty; an empty table stays empty.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.llm.ranks import ranked
from cargolens.llm.storage import documents, stored

#: A document's sort key has two halves of 63 bits: place and text, then row. These are the
#: lower ends of the intervals in which the median is sought, (half, bits below).
_ROUNDS = [(half, bits) for half in (0, 1) for bits in (48, 32, 16, 0)]
_PLACES = 2**15


@dataclass
class _Tree:
    """Nodes as parallel lists. A node covers ``count`` shards from ``first``; a row goes right
    if its key is at or above the cut."""

    first: list[int] = field(default_factory=lambda: [0])
    count: list[int] = field(default_factory=lambda: [1])
    axis: list[int] = field(default_factory=lambda: [0])
    cut: list[tuple[int, int]] = field(default_factory=lambda: [(0, 0)])
    left: list[int] = field(default_factory=lambda: [-1])  # the right child follows it

    def split(self, node: int, axis: int, cut: tuple[int, int]) -> list[int]:
        half = self.count[node] // 2
        self.axis[node], self.cut[node], self.left[node] = axis, cut, len(self.first)
        self.first += [self.first[node], self.first[node] + half]
        self.count += [half, self.count[node] - half]
        self.axis += [0, 0]
        self.cut += [(0, 0), (0, 0)]
        self.left += [-1, -1]
        return [self.left[node], self.left[node] + 1]


def _keys(places: np.ndarray, text: np.ndarray, axis: np.ndarray) -> np.ndarray:
    return (places[axis, np.arange(len(text))] << 48) | text


def _nodes(tree: _Tree, places: np.ndarray, text: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The lowest node of the tree in which each document lies."""
    axis, left, cuts = np.array(tree.axis), np.array(tree.left), np.array(tree.cut, dtype=np.int64)
    node = np.zeros(len(text), dtype=np.int64)
    while True:
        below = left[node] >= 0
        if not below.any():
            return node
        key, (high, low) = _keys(places, text, axis[node]), cuts[node].T
        right = (key > high) | ((key == high) & (row >= low))
        node = np.where(below, left[node] + right, node)


def _columns(*arrays: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    *places, text, row = (a.to_numpy(zero_copy_only=False).astype(np.int64) for a in arrays)
    return np.array(places), text, row


def _node(tree: _Tree, points: list[str]) -> Column:
    @F.arrow_udf(T.IntegerType())
    def place(*arrays: pa.Array) -> pa.Array:
        return pa.array(_nodes(tree, *_columns(*arrays)).astype(np.int32))

    return place(*points)


def _interval(tree: _Tree, axes: dict[int, int], lows: dict[int, tuple[int, int]], half: int, bits: int, names: list[str]) -> Column:
    """``node * 2^16 + interval`` of a document, null outside the searched nodes and intervals."""
    axis, low, searched = np.zeros(len(tree.first), np.int64), np.zeros((len(tree.first), 2), np.int64), np.zeros(len(tree.first), bool)
    for node, start in lows.items():
        axis[node], low[node], searched[node] = axes[node], start, True

    @F.arrow_udf(T.LongType())
    def interval(*arrays: pa.Array) -> pa.Array:
        places, text, row = _columns(*arrays)
        node = _nodes(tree, places, text, row)
        keys = (_keys(places, text, axis[node]), row)
        inside = searched[node]
        if half:
            inside &= keys[0] == low[node, 0]
        if bits < 48:
            inside &= keys[half] >> (bits + 16) == low[node, half] >> (bits + 16)
        return pa.array((node << 16) | ((keys[half] >> bits) & 0xFFFF), mask=~inside)

    return interval(*names)


def _cuts(points: DataFrame, names: list[str], tree: _Tree, axes: dict[int, int], wanted: dict[int, float], slack: float):
    """For each node the key below which ``wanted`` bytes lie, or up to ``slack`` bytes more or less."""
    found: dict[int, tuple[int, int]] = {}
    lows = dict.fromkeys(axes, (0, 0))  # the lower end of the interval that holds the median
    aims = dict(wanted)  # bytes still to pass from there
    for half, bits in _ROUNDS:
        if not lows:
            break
        counted = (
            points.select(_interval(tree, axes, lows, half, bits, names).alias("interval"), "bytes")
            .where("interval is not null")
            .groupBy("interval")
            .agg(F.sum("bytes").alias("bytes"))
            .withColumn("node", F.shiftright("interval", 16))
            .withColumn("upto", F.sum("bytes").over(Window.partitionBy("node").orderBy("interval")))
        )
        goals = points.sparkSession.createDataFrame([(node, float(aim)) for node, aim in aims.items()], "node long, aim double")
        for r in counted.join(F.broadcast(goals), "node").where("upto >= aim and upto - bytes < aim").collect():
            under, over = r.aim - (r.upto - r.bytes), r.upto - r.aim
            start = list(lows[r.node])
            start[half] |= (r.interval & 0xFFFF) << bits
            if min(under, over) <= slack or (half, bits) == _ROUNDS[-1]:
                start[half] += (1 << bits) * (over < under)
                found[r.node] = tuple(start)
                del lows[r.node], aims[r.node]
            else:
                lows[r.node], aims[r.node] = tuple(start), under
    return found


def shard_documents(docs: DataFrame, shards: int, dimensions: list[str], slack: float = 0.01) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its number in the shard from 0.

    ``dimensions`` are text or number columns. A cut may miss the median by ``slack`` of a
    shard's bytes to keep equal texts together. Existing columns of these two names are replaced.
    """
    docs = docs.drop("shard", "slot")
    kinds = dict(docs.dtypes)
    positions = [f"place{i}" for i in range(len(dimensions))]
    names = [*positions, "text_key", "row_key"]

    def place(name: str) -> Column:
        if kinds[name] == "string":
            found = F.pmod(F.xxhash64(name), F.lit(_PLACES - 1)) + 1
        else:
            number = F.nanvl(F.col(name).cast("double"), F.lit(0.0))
            reach = F.least(F.log1p(F.abs(number)) / 710, F.lit(1.0))  # 710: the logarithm of the largest double
            found = F.signum(number) * reach * (_PLACES // 2 - 1) + _PLACES // 2
        return F.when(F.col(name).isNull(), 0).otherwise(found)

    keyed = docs.select(
        F.struct("*").alias("document"),
        text_bytes("text").alias("bytes"),
        *[place(name).cast("int").alias(position) for name, position in zip(dimensions, positions)],
        F.shiftrightunsigned(F.xxhash64("text"), 16).alias("text_key"),
        F.shiftrightunsigned(F.xxhash64(*docs.columns), 1).alias("row_key"),
    )
    points = stored(keyed.select(*names, "bytes"), "shard_points")
    tree, frontier, whole = _Tree(count=[shards]), [0] if shards > 1 else [], None
    while frontier:
        ends = [F.struct(F.min(p).alias("low"), F.max(p).alias("high")).alias(p) for p in positions]
        found = points.groupBy(_node(tree, names).alias("node")).agg(F.sum("bytes").alias("bytes"), *ends).collect()
        nodes = {r.node: r for r in found if r.node in set(frontier)}
        widths = {n: np.array([r[p].high - r[p].low for p in positions]) for n, r in nodes.items()}
        whole = np.maximum(widths.get(0, 1), 1) if whole is None else whole  # a width counts as a share of the whole table's
        axes = {n: int(np.argmax(width / whole)) for n, width in widths.items()}
        wanted = {n: r.bytes * (tree.count[n] // 2) / tree.count[n] for n, r in nodes.items()}
        slacks = min((slack * r.bytes / tree.count[n] for n, r in nodes.items()), default=0)
        cuts = _cuts(points, names, tree, axes, wanted, slacks)
        below = [child for n in frontier for child in tree.split(n, axes.get(n, 0), cuts.get(n, (0, 0)))]
        frontier = [n for n in below if tree.count[n] > 1]
    first = F.array(*map(F.lit, tree.first))
    placed = keyed.select("document", F.get(first, _node(tree, names)).alias("shard"))
    return ranked(placed.sortWithinPartitions("shard"), "shard", "slot").select("document.*", "shard", "slot")


def text_bytes(text: str) -> Column:
    """A document's size: its UTF-8 bytes and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sixteen shards of near equal bytes, by language and length, which copies of a text share."""
    sharded = shard_documents(documents(spark, tables_dir), 16, ["lang", "n_chars"])
    return sharded.select(
        "doc_id",
        text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
