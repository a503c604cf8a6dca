"""A manifest of a dataset as a tree of digests, and proofs that a document belongs to it.

A document's leaf is the digest of its columns. Leaves stand in order in one tree for each
group; every eight neighbours are hashed together until one node, the group's root, is left.
The groups' roots form the top tree in the same way.

A node is labelled with the interval of leaf ranks that it covers. Nodes of one level lie in
buckets of equal width, so a node finds its parent by an equality of buckets, checked by
containment. The parent's other children, those with another interval, are the node's siblings.
Each join hands the path of a parent down to its children, from the root to the leaves.

Documents that repeat an id stand in the order of their digests. An empty table has no leaves,
and so no rows. Nulls are values of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.ranks import ranked
from cargolens.llm.storage import documents, stored

#: Children of a node.
FAN = 8
_STEPS = "array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """SHA-256 as lowercase hex of each value's length in bytes and the value; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to, with the digests on its path."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "").cast("binary"), 256)


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes above, as wide as ``width`` leaves, each with its children from left to right.

    A tree of one node has none: its root is found.
    """
    return (
        nodes.groupBy("tree", F.expr(f"low div {width}").alias("bucket"))
        .agg(F.array_sort(F.collect_list(F.struct("low", "high", "node"))).alias("children"))
        .where("bucket > 0 or size(children) > 1")
        .select(
            "tree",
            F.col("children")[0]["low"].alias("low"),
            F.element_at("children", -1)["high"].alias("high"),
            F.sha2(F.array_join("children.node", "").cast("binary"), 256).alias("node"),
            "children",
        )
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes (tree, low, high, node), level by level from the leaves up."""
    levels = [leaves.select("tree", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "node")]
    while True:
        above = stored(_parents(levels[-1], FAN ** len(levels)), "manifest_level")
        if above.isEmpty():
            return levels
        levels.append(above)


def _roots(levels: list[DataFrame]) -> DataFrame:
    """(tree, level, node): the highest of the nodes at each tree's left edge."""
    edge = [nodes.where("low = 0").select("tree", F.lit(i).alias("level"), "node") for i, nodes in enumerate(levels)]
    top = edge[0]
    for nodes in edge[1:]:
        top = top.union(nodes)
    return top.groupBy("tree").agg(F.max(F.struct("level", "node")).alias("top")).select("tree", "top.*")


def _inherited(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` with the path of the parent that contains them, their own siblings put first."""
    above = parents.select(
        "tree", F.expr(f"low div {width}").alias("bucket"),
        F.struct("low", "high").alias("range"),
        F.col("children").alias("family"), "subroot", "path",
    )
    inside = (F.col("low") >= F.col("range.low")) & (F.col("high") <= F.col("range.high"))
    joined = nodes.withColumn("bucket", F.expr(f"low div {width}")).join(above, ["tree", "bucket"]).where(inside)

    def side(chosen: str) -> Column:
        return F.expr(f"array_join(transform(filter(family, c -> {chosen}), c -> c.node), '')")

    siblings = F.struct(side("c.high <= low").alias("left"), side("c.low >= high").alias("right"))
    return joined.withColumn("path", F.concat(F.array(siblings), "path")).drop("bucket", "range", "family")


def _with_paths(leaves: DataFrame, levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot`` and ``path``, handed down from ``ends`` (tree, level, subroot, path)."""
    parents = None
    for i in reversed(range(len(levels))):
        nodes = levels[i] if i else leaves.withColumns({"low": F.col("rank"), "high": F.col("rank") + 1})
        own = nodes.where("low = 0").join(ends.where(F.col("level") == i).drop("level"), "tree")
        parents = own if parents is None else own.unionByName(_inherited(nodes, parents, FAN ** (i + 1)))
    return parents.drop("low", "high")


def manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` (with their digest in ``node``) with the columns ``subroot``, ``root`` and ``path``.

    Leaves form one tree for each value of the text column ``group``, ascending by ``order``;
    the trees' roots follow each other by group, null first, in the order of UTF-8 bytes.
    ``fold(node, path)`` gives the root. Columns that already have one of these names are replaced.
    """
    own = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(order).alias("place"), "node", F.struct(*own).alias("row")
    )
    keys = ["tree", "place", "node"]
    rows = ranked(rows.repartitionByRange(*keys).sortWithinPartitions(*keys), "tree", "rank")
    levels = _levels(rows)
    subroots = _roots(levels).withColumnsRenamed({"tree": "name", "level": "height"}).withColumn("tree", F.lit(""))
    subroots = ranked(subroots.repartitionByRange("name").sortWithinPartitions("name"), "tree", "rank")
    tops = _levels(subroots)
    root = stored(_roots(tops), "manifest_root").withColumns({"subroot": F.col("node"), "path": F.array().cast(_STEPS)}).drop("node")
    ends = _with_paths(subroots, tops, root)
    ends = stored(ends.select(F.col("name").alias("tree"), F.col("height").alias("level"), F.col("node").alias("subroot"), "path"), "subroots")
    top = root.first()
    return _with_paths(rows, levels, ends).select("row.*", "subroot", F.lit(top and top.subroot).alias("root"), "path")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether its proof still holds for a changed text.

    The text shown to the proof has A-Z in lower case for about a third of the documents.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text, rest = F.col("text"), [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = digest(*rest, text)
    leaves = documents(spark, tables_dir).select(
        "doc_id", "lang", leaf.alias("node"), F.when(changed, digest(*rest, F.translate(text, capitals, capitals.lower()))).alias("shown")
    )
    placed = manifest(stored(leaves, "leaves"), "lang", "doc_id")
    folded = placed.withColumn("folded_root", fold(F.coalesce("shown", "node"), F.col("path")))
    return folded.select(
        "doc_id",
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
