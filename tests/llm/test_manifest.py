"""The dataset manifest against a plain Python tree, on documents made up for these tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from cargolens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root, and for each node the siblings (left, right) on its way there."""
    paths, level = [[] for _ in nodes], [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for run in (level[at : at + 8] for at in range(0, len(level), 8)):
            for place, (_, members) in enumerate(run):
                for i in members:
                    paths[i].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1 :])))
            above.append((digest(*(d for d, _ in run)), [i for _, members in run for i in members]))
        level = above
    return level[0][0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaf = {r[0]: digest(*map(field, (r[0], r[3], r[2], r[4], r[1]))) for r in rows}
    trees = [tree([leaf[r[0]] for r in groups[lang]]) for lang in order]
    root, tops = tree([subroot for subroot, _ in trees])
    for lang, (subroot, paths), top in zip(order, trees, tops):
        for row, path in zip(groups[lang], paths):
            i, text = row[0], row[1]
            shown = text and text.translate(LOWER) if zlib.crc32(str(i).encode()) % 3 == 0 else text
            folded = digest(*map(field, (i, row[3], lang, row[4], shown)))
            for left, right in path + top:
                folded = digest(left, folded, right)
            yield (i, leaf[i], subroot, root, digest(*(a + b for a, b in path + top)), folded, folded == root)


@pytest.mark.parametrize("languages", [["en"], ["en", None, "", "é", "z"], [f"l{i}" for i in range(70)]])
def test_manifest_matches_a_plain_tree(spark, tmp_path, languages):
    # A large group, groups of one, odd texts.
    texts = ["Some Text", "", None, "ÄÖ and A", "lower only", "X" * 50_000]
    rows = [(i, texts[i % 6], languages[0 if i % 2 else i // 2 % len(languages)], "s" if i % 5 else None, i if i % 4 else None) for i in range(600)]
    spark.createDataFrame(rows, SCHEMA).repartition(9).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))


def test_repeats_clashing_names_and_no_rows(spark):
    # Two copies of one document at the border of two runs, and columns that the manifest uses itself.
    leaves = spark.createDataFrame([(min(i, 8) if i > 6 else i, "g") for i in range(20)], "doc_id long, kind string")
    leaves = leaves.select("*", *[F.lit(1).alias(c) for c in ("tree", "rank", "low", "path", "children", "level")]).withColumn("node", manifest.digest(F.col("doc_id")))
    got = manifest.manifest(leaves, "kind", "doc_id")
    assert got.count() == 20 and got.where(manifest.fold(F.col("node"), F.col("path")) != F.col("root")).isEmpty()
    assert got.select("rank", "low", "tree").distinct().collect() == [(1, 1, 1)]
    assert manifest.manifest(leaves.where("false"), "kind", "doc_id").count() == 0
    alone = manifest.manifest(leaves.limit(1), "kind", "doc_id").first()
    assert alone.node == alone.subroot == alone.root and alone.path == []
