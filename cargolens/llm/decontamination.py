"""Documents that hold passages of a benchmark, verbatim or reworded.

1. All documents are cut into passages; their words, hashed to a fixed number of terms, give
   document frequencies and so TF-IDF vectors.
2. A randomised decomposition finds the passages' main directions: the image of random mixtures
   S of the benchmark's vectors under A'A, where A is the matrix of all passages. Each task sums
   its passages' share of A'A S; only the sums travel. What all texts have in common lies there,
   so the latent space is that of the benchmark without them. A large benchmark is searched in
   blocks of 256 parts, each with a space of its own, so an item is found as surely as in a small one.
3. Overlapping windows of each document are compared with the benchmark by cosine in that space.
4. A candidate counts if its words and the item's have a long common subsequence: at least 0.8
   of the item, or at least 0.6 and half of the words of its answer, the item's last quarter.

Every task holds the benchmark whole, so its size is checked first; a larger one is refused and can
be searched in portions. Items longer than a passage are matched part by part; items under eight
words say too little and are left out, as are null texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.llm.shingles import text_words
from cargolens.llm.storage import documents

TERMS = 1 << 12
PASSAGE = 64
#: Benchmark parts that share a latent space, and main directions of the corpus.
_SPAN, _IMAGE = 256, 16
#: The largest benchmark: its characters, and its parts of up to PASSAGE words.
MOST_CHARACTERS, MOST_PARTS = 8_000_000, 8192
_ROWS = 64
_LEAST_WORDS = 8
SURE, LIKELY = 0.8, 0.6

_HITS = T.ArrayType(
    T.StructType(
        [T.StructField("item_id", T.LongType()), T.StructField("overlap", T.DoubleType()), T.StructField("cosine", T.DoubleType())]
    )
)


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.int64) & (TERMS - 1)


def _count_matrix(rows: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(rows * TERMS + terms, minlength=count * TERMS).reshape(count, TERMS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def _passage_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Term counts of all passages, some hundred passages at a time."""
    rows, terms, filled = [], [], 0
    for batch in batches:
        for words in text_words(batch["text"]):
            for begin in range(0, len(words), PASSAGE * _ROWS):
                part = words[begin : begin + PASSAGE * _ROWS]
                rows.append(filled + np.arange(len(part)) // PASSAGE)
                terms.append(_terms(part))
                filled += -(-len(part) // PASSAGE)
                if filled >= _ROWS:
                    yield _count_matrix(np.concatenate(rows), np.concatenate(terms), filled)
                    rows, terms, filled = [], [], 0
    if filled:
        yield _count_matrix(np.concatenate(rows), np.concatenate(terms), filled)


def _summed(docs: DataFrame, width: int, share) -> np.ndarray:
    """Sum over all passages of ``share(counts)``, a matrix of TERMS rows; Spark adds it up by term."""
    names = [f"s{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TERMS, width))
        for counts in _passage_counts(batches):
            total += share(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS)), *map(pa.array, total.T)], names=["term", *names])

    parts = docs.select("text").mapInArrow(run, "term long, " + ", ".join(f"{n} double" for n in names))
    rows = parts.groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    out = np.zeros((TERMS, width))
    if len(rows):
        out[rows["term"].to_numpy()] = np.column_stack([rows[n].to_numpy() for n in names])
    return out


@dataclass
class _Part:
    """A passage of a benchmark item, ready for comparison with windows of documents."""

    item_id: int | None
    words: np.ndarray
    places: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for place, word in enumerate(self.words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << place
        self.answer = Counter(self.words[-(len(self.words) // 4) :].tolist())

    def common_subsequence(self, window: list[int]) -> int:
        """Length of the longest common subsequence, a bit for each word of the item."""
        full = (1 << len(self.words)) - 1
        free = full
        for word in window:
            if places := self.places.get(word):
                hit = free & places
                free = ((free + hit) | (free - hit)) & full
        return len(self.words) - free.bit_count()

    def matches(self, window: list[int]) -> float | None:
        share = self.common_subsequence(window) / len(self.words)
        if share >= SURE:
            return share
        if share >= LIKELY and 2 * (self.answer & Counter(window)).total() >= self.answer.total():
            return share
        return None


def _benchmark_parts(benchmark: DataFrame) -> list[_Part]:
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text") + 1), F.lit(0))).first()[0]
    if size > MOST_CHARACTERS:
        raise ValueError(f"The benchmark has {size} characters, more than {MOST_CHARACTERS}: search it in portions")
    parts = []
    if not size:
        return parts
    rows = items.toArrow()
    for item_id, words in zip(rows["item_id"].to_pylist(), text_words(rows["text"].combine_chunks())):
        count = max(1, -(-len(words) // PASSAGE))
        parts.extend(_Part(item_id, part) for part in np.array_split(words, count) if len(part) >= _LEAST_WORDS)
    if len(parts) > MOST_PARTS:
        raise ValueError(f"The benchmark has {len(parts)} parts, more than {MOST_PARTS}: search it in portions")
    return parts


class _Space:
    """The latent space of some benchmark parts: their span without the corpus' main directions."""

    def __init__(self, parts: list[_Part], items: np.ndarray, common: np.ndarray, idf: np.ndarray) -> None:
        self.parts = parts
        latent = np.hstack([common, np.linalg.qr(items.T - common @ (common.T @ items.T))[0]]).astype(np.float32)
        placed = items @ latent
        # A passage that very many documents hold is a main direction itself: compare it in the whole space.
        self.whole = np.linalg.norm(placed[:, _IMAGE:], axis=1) < 0.5 * np.linalg.norm(placed, axis=1)
        self.placed, self.placed_whole = _unit(placed[:, _IMAGE:]), _unit(placed[self.whole])
        self.projection = latent * idf[:, None]

    def cosines(self, terms: np.ndarray) -> np.ndarray:
        """Of each window of two passages with each part."""
        passages = np.add.reduceat(self.projection[terms], np.arange(0, len(terms), PASSAGE), axis=0)
        windows = passages[:-1] + passages[1:] if len(passages) > 1 else passages
        cosines = _unit(windows[:, _IMAGE:]) @ self.placed.T
        cosines[:, self.whole] = _unit(windows) @ self.placed_whole.T
        return cosines


def benchmark_search(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.25):
    """A column function from text to the benchmark items found in it: (item_id, overlap, cosine)."""
    parts = _benchmark_parts(benchmark)
    if not parts:
        return lambda text: F.array().cast(_HITS)
    frequency = _summed(docs, 1, lambda counts: (counts > 0).sum(axis=0)[:, None])[:, 0]
    idf = np.log((frequency.max() + 2) / (frequency + 1)).astype(np.float32)
    items = _count_matrix(
        np.repeat(np.arange(len(parts)), [len(p.words) for p in parts]), _terms(np.concatenate([p.words for p in parts])), len(parts)
    )
    items *= idf
    items = _unit(items)
    random = np.random.default_rng(11)
    mixtures = (random.standard_normal((_IMAGE, len(parts))) @ items).T.astype(np.float32)

    def image(counts: np.ndarray) -> np.ndarray:
        counts = _unit(counts * idf)
        return counts.T @ (counts @ mixtures)

    common = np.linalg.qr(_summed(docs, _IMAGE, image))[0]
    spaces = [_Space(parts[i : i + _SPAN], items[i : i + _SPAN], common, idf) for i in range(0, len(parts), _SPAN)]

    @F.arrow_udf(_HITS)
    def search(texts: pa.Array) -> pa.Array:
        found = []
        for words in text_words(texts):
            best: dict[int | None, tuple] = {}
            for first in range(0, len(words), PASSAGE * _ROWS):
                # One block more than is advanced by, so that windows of two blocks overlap.
                some = words[first : first + PASSAGE * (_ROWS + 1)]
                terms = _terms(some)
                for space in spaces:
                    cosines = space.cosines(terms)
                    for row, item in np.argwhere(cosines >= least_cosine).tolist():
                        part = space.parts[item]
                        window = some[row * PASSAGE : (row + 2) * PASSAGE].tolist()
                        if (share := part.matches(window)) is not None:
                            hit = (share, float(cosines[row, item]))
                            best[part.item_id] = max(best.get(part.item_id, hit), hit)
            found.append([{"item_id": i, "overlap": o, "cosine": c} for i, (o, c) in best.items()])
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64()), ("cosine", pa.float64())]))
        return pa.array(found, kind)

    return search


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item: one row for each document and item."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    search = benchmark_search(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(search("text")).alias("hit")).select("doc_id", "hit.*")
