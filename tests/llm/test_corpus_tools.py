"""Corpus tools against plain Python versions, on small documents made up for these tests."""

import os
import random
from array import array

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cargolens.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from cargolens.llm import shingles, token_files, url_filter, vector_search
from cargolens.llm.components import connected_classes
from cargolens.llm.shingles import hashed_words
from cargolens.llm.tokens import PieceEncoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, count):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(count))


PASSAGE = words("passage", 40)
TEXTS = {
    1: words(1, 300),
    2: words(1, 300),  # an exact copy
    3: words(1, 300) + " and a few more words",  # a near copy
    4: words(4, 50) + " " + PASSAGE + " " + words(5, 50),
    5: words(6, 80) + "\n" + PASSAGE.upper(),
    6: None,
    7: "",
    8: "\n\n  \n",
    9: "x" * 30_000,
    10: "日本語 ß É 🙂\tdon't <|endoftext|> \x1c a  b",
    **{i: f"{words(i, 20)}\n  Accept ALL cookies \n{words(-i, 5)}" for i in range(20, 32)},
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 4 else "en", "s", None) for i, t in TEXTS.items()]
    made = spark.createDataFrame([*rows, rows[0]], SCHEMA)  # one row twice
    # Names that the tools use inside must not clash.
    return made.withColumn("document", F.lit(1)).withColumn("class", F.lit("c")).withColumn("keep", F.lit("k")).repartition(5)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_the_whole_text(name):
    encoder = PieceEncoder(vocabulary_path(name), memory=50)
    for text in [t for t in TEXTS.values() if t]:
        ids = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == array("I", ids).tobytes()


def test_common_lines_go_everywhere(docs, none):
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs).select("doc_id", "text", "lines").collect()}
    for i, text in TEXTS.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if line.strip().lower() != "accept all cookies"]
        assert (got[i].text, got[i].lines.n_lines, got[i].lines.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_common_lines(none).count() == 0


def test_a_text_with_many_copies_stays_once(spark):
    text = "\n".join(words(f"line {i}", 8) for i in range(5))
    rows = [(i, text, "en", "s", None) for i in range(12)] + [(20, "alone", "en", "s", None)]
    got = corpus_pipeline.drop_shared_lines(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.text for r in got.collect()) == [""] * 11 + sorted(["alone", text])


def test_a_line_spread_over_ranges_is_still_counted(spark):
    docs = spark.createDataFrame([(i, f"same\n{i}") for i in range(40)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert line_dedup.drop_common_lines(docs).agg(F.sum("lines.n_dropped")).first()[0] == 40
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_best_vectors_match_brute_force(spark):
    pick = np.random.default_rng(1)
    rows = [(i, [float(x) for x in pick.normal(size=8)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 330)]  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, []), (904, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = vector_search.top_inner_products(vectors, vectors.where("id % 20 = 0"), k=5, block_rows=150, lanes=3)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows} | {903: np.zeros(8, int)}
    expected = set()
    for q in [i for i in whole if i % 20 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == expected


def test_longest_rule_wins(spark):
    urls = ["http://a.Example.ORG/es/1", "http://example.org/en/12", "https://x.org?q", "http://b.com/de/", None, "no address", "http://badexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.fit_url_classifier(url_filter.labelled_addresses(spark))
    got = {r.page_id: r for r in url_filter.judge_urls(pages, model).collect()}
    assert [got[i].rule for i in range(7)] == ["example.org/es/", "example.org/en/1", None, "com/de/", None, None, "org/"]
    assert [got[i].verdict for i in (0, 1, 3, 6)] == ["block", "block", "block", "allow"]
    assert (got[0].host, got[4].host, got[5].path) == ("a.example.org", "", "")


def test_token_files_round_trip(docs, none):
    path = vocabulary_path("word_bpe_49k.json")
    manifest = token_files.write_token_files(docs, path)
    encoder, start = PieceEncoder(path), 0
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*TEXTS, 1])
    for row in rows:
        assert (row.start, bytes(row.ids)) == (start, encoder.encode(TEXTS[row.doc_id]) + array("I", [1]).tobytes())
        start += len(row.ids) // 4
    assert {r.doc_id for r in token_files.read_token_files(manifest, [5, 7]).collect()} == {5, 7}
    assert token_files.read_token_files(token_files.write_token_files(none, path)).count() == 0


def test_language_by_compression(spark, docs, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.pmod("doc_id", F.lit(4)) == 2
    guess = language_id.language_guess(language_id.language_samples(table.where(~held_out)))
    right = table.where(held_out).agg(F.avg((guess("text").getField("lang") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95
    odd = {r.doc_id: r.g.lang for r in docs.select("doc_id", guess("text").alias("g")).collect()}
    assert odd[6] == odd[7] == odd[8] == "und" != odd[1]


def test_benchmark_passages_are_found(spark, docs, none):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, words("other", 40)), (3, None), (4, "too short")], "item_id long, text string")
    reworded = " ".join(w if i % 5 else "other" for i, w in enumerate(PASSAGE.split()))
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(50, words(9, 30) + " " + reworded)], "doc_id long, text string"))
    search = decontamination.benchmark_search(more, benchmark)
    hits = more.select("doc_id", F.explode(search("text")).alias("hit")).select("doc_id", "hit.item_id").collect()
    assert {tuple(r) for r in hits} == {(4, 1), (5, 1), (50, 1)}
    assert none.where(F.size(decontamination.benchmark_search(none, benchmark)("text")) == 0).count() == 0


def test_a_large_benchmark_is_searched_as_surely(spark):
    # 2,000 short items; a fifth of the words of each is replaced where a document quotes it.
    items = [(i, words(f"item {i}", 8 + i % 6)) for i in range(2000)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pick = random.Random(3)
    quotes = [(i, [w if pick.random() > 0.2 else "other" for w in text.split()]) for i, text in items[::5]]
    docs = spark.createDataFrame([(i, f"{words(i, 60)} {' '.join(q)} {words(-i, 60)}") for i, q in quotes], "doc_id long, text string")
    exact = {i for i, quote in quotes if quote.count("other") <= 0.2 * len(quote)}
    found = docs.select("doc_id", F.explode(decontamination.benchmark_search(docs, benchmark)("text")).alias("hit"))
    hits = {r.doc_id for r in found.where("doc_id = hit.item_id").collect()}
    assert len(exact) > 200 and len(hits & exact) >= 0.98 * len(exact)


def test_a_benchmark_too_large_for_a_task_is_refused(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_CHARACTERS", 100)
    with pytest.raises(ValueError, match="in portions"):
        decontamination.benchmark_search(docs, docs.withColumnRenamed("doc_id", "item_id"))


def test_near_copies_share_a_class(docs, none):
    kept = {r.doc_id for r in near_duplicates.first_of_each_class(docs).collect()}
    assert kept == set(TEXTS) - {2, 3, 7, 8}  # texts without a word are copies
    assert near_duplicates.first_of_each_class(none).count() == 0


def test_copies_unlike_each_other_meet_through_their_original(spark):
    pick, original = random.Random(7), words("original", 204).split()
    texts = [" ".join(original)]
    for copy in range(1000):  # 0.82 similar to the original, about 0.70 to each other
        changed = {at: f"new{copy}" for at in pick.sample(range(5, 200, 10), 4)}
        texts.append(" ".join(changed.get(at, word) for at, word in enumerate(original)))
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.near_duplicate_classes(made).select("class").distinct().count() == 1


def test_classes_equal_those_of_all_pairs(spark):
    pick, base = random.Random(8), words("base", 60).split()
    texts = [" ".join(w if pick.random() > i % 7 / 100 else f"w{i}" for w in base[: pick.randint(45, 60)]) for i in range(150)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    expected = list(range(len(texts)))
    for a, b in ((a, b) for a in range(len(texts)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
        expected = [expected[b] if c == expected[a] else c for c in expected]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("document", F.xxhash64("doc_id", "text"))
    got = {r.doc_id: r["class"] for r in made.join(near_duplicates.near_duplicate_classes(made), "document").collect()}
    assert len(set(got.values())) == len(set(expected)) == len({(got[i], c) for i, c in enumerate(expected)})


def test_signatures_estimate_similarity():
    a = np.random.default_rng(3).integers(0, 2**63, 1000).astype(np.uint64)
    x, y = near_duplicates.dart_signatures(np.concatenate([a[:900], a[100:]]), np.array([900, 900]), k=2048)
    assert abs((x == y).mean() - 0.8) < 0.04
    weights = np.array([3, 1])
    assert len(np.unique(near_duplicates.unit_regions(a[:2], weights))) == 4


def test_chains_become_one_class(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(50, 60), (60, 50)], "a long, b long")
    got = {r.node: r["class"] for r in connected_classes(links).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {50: 50, 60: 50}


def test_packed_pieces_give_back_every_document(docs, none):
    path = vocabulary_path("byte_bpe_50k.json")
    pieces = packing.pack(docs, path, size=64).collect()
    encoder, texts, sequences = PieceEncoder(path), {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start, p.sequence_id)):
        if p.doc_id != 1:
            texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.ids)
    assert texts == {i: encoder.encode(t) + array("I", [1]).tobytes() for i, t in TEXTS.items() if i != 1}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack(none, path).count() == 0


def test_a_text_has_one_place_beside_any_neighbour(monkeypatch):
    place = packing.curve_place.func
    texts = [words(i, 30) for i in range(20)] + ["", "ab", None, "é", words("long", 3000)]
    alone = [place(pa.array([t], pa.string()))[0] for t in texts]
    assert place(pa.array(texts)).to_pylist() == [p.as_py() for p in alone]
    monkeypatch.setattr(packing, "_CHUNK", 100)
    assert place(pa.array(texts)).to_pylist() == [p.as_py() for p in alone]
    assert len({p.as_py() for p in alone[:20]}) > 10 and alone[20] == alone[21] == alone[22]


@pytest.mark.parametrize("chunk", [3, 50, 1 << 17])
def test_words_of_long_texts_are_hashed_in_parts(monkeypatch, chunk):
    texts = [words(1, 50), "  ", None, "A" * 200, "a" * 200 + "\n\tb", words(2, 3)]
    expected = [hashed_words(np.frombuffer((t or "").encode(), np.uint8))[0].tolist() for t in texts]
    monkeypatch.setattr(shingles, "_CHUNK", chunk)
    assert [w.tolist() for w in shingles.text_words(pa.array(texts))] == expected
    assert expected[3][0] == expected[4][0]


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = packing.hilbert_place(grid, bits=3)
    walk = grid[np.argsort(place)]
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_pipeline_keeps_the_columns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, docs, folder).columns == docs.columns
