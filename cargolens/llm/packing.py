"""Packing of documents into training sequences along a space-filling curve.

Each document gets a point in three dimensions: the mean of random directions over its hashed
byte trigrams. Documents are range-sorted by the point's place on a Hilbert curve, so that
alike texts become neighbours, and their token streams are cut into full sequences in that
order. What is left at the end of a range is cut into sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.llm.storage import documents
from cargolens.llm.tokens import id_bytes, piece_encoder, vocabulary_path
from cargolens.llm.utf8 import flat_bytes

_BITS = 10
_HASHES = 1 << 12
_CHUNK = 1 << 16
#: Means of the random directions lie well within this distance of 0 but for tiny texts.
_SPREAD = 0.25


def hilbert_place(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Place of each row of whole coordinates (0 to 2**bits - 1) along the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for i in range(dims):
            high = (x[i] & step) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    step = 1 << (bits - 1)
    while step > 1:
        flips ^= np.where((x[-1] & step) != 0, step - 1, 0)
        step >>= 1
    x ^= flips
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            place = (place << 1) | ((x[i] >> bit) & 1)
    return place


@F.arrow_udf(T.LongType())
def curve_place(texts: pa.Array) -> pa.Array:
    """Hilbert place of each text; null texts and those under three bytes lie at the centre."""
    # Whole numbers add up exactly, so a text has the same place whatever stands beside it.
    directions = np.rint(1024 * np.random.default_rng(7).standard_normal((_HASHES, 3))).astype(np.int64)
    data, offsets = flat_bytes(texts)
    starts, ends = offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1])  # of the trigrams within each text
    sums = np.zeros((len(texts), 3), dtype=np.int64)
    for begin in range(0, len(data), _CHUNK):  # bounds the arrays, however long a text is
        part = data[begin : begin + _CHUNK + 2].astype(np.uint32)
        code = (part[:-2] * 961 + part[1:-1] * 31 + part[2:]) & (_HASHES - 1)
        totals = np.zeros((len(code) + 1, 3), dtype=np.int64)
        np.cumsum(directions[code], axis=0, out=totals[1:])
        first, last = np.searchsorted(ends, begin, side="right"), np.searchsorted(starts, begin + len(code))
        some = slice(first, max(first, last))
        sums[some] += totals[np.clip(ends[some] - begin, 0, len(code))] - totals[np.clip(starts[some] - begin, 0, len(code))]
    means = sums / 1024 / np.maximum(ends - starts, 1)[:, None]
    cells = np.clip((means / _SPREAD + 1) * (1 << (_BITS - 1)), 0, (1 << _BITS) - 1)
    return pa.array(hilbert_place(cells))


_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
_PIECES_DDL = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class _Sequences:
    """Fills sequences of a given length one after the other, from one range's documents."""

    def __init__(self, first_id: int) -> None:
        self.sequence_id = first_id
        self.filled = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, start: int, ids: bytes | memoryview, doc_tokens: int, size: int) -> bytes | memoryview:
        """Puts in as many ids as there is room for and returns the rest."""
        piece = bytes(ids[: 4 * (size - self.filled)])
        self.rows.append((doc_id, start, len(piece) // 4, piece, doc_tokens, self.sequence_id, self.filled))
        self.filled += len(piece) // 4
        if self.filled == size:
            self.sequence_id, self.filled = self.sequence_id + 1, 0
        return ids[len(piece) :]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_PIECES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)


def pack(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1, remembered: int = 800_000) -> DataFrame:
    """Cuts the documents' tokens into sequences of ``size`` (a power of two).

    Returns one row per piece: doc_id, start (tokens of its document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.
    Every token, the end id of each document included, is in exactly one piece. Null and
    empty texts have just the end id; repeated rows are packed as often as they occur.
    A worker remembers the ids of about ``remembered`` pieces of text (a fifth of a kilobyte each).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary, remembered)
        sequences = _Sequences(TaskContext.get().partitionId() << 33)
        unfinished: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + id_bytes([end_id])
                tokens, left = len(ids) // 4, memoryview(ids)  # its slices copy nothing, however long the text
                while left:
                    left = sequences.add(doc_id, tokens - len(left) // 4, left, tokens, size)
                if len(sequences.rows) >= 2000:
                    done = [row for row in sequences.rows if row[5] < sequences.sequence_id]
                    yield _batch(done)
                    sequences.rows = sequences.rows[len(done) :]
        full = [row for row in sequences.rows if row[5] < sequences.sequence_id]
        unfinished = sequences.rows[len(full) :]
        yield _batch(full)
        # The rest, at most size - 1 tokens: sequences of 1024, 512, ... as its length has bits.
        lengths = [1 << b for b in range(size.bit_length(), -1, -1) if sequences.filled >> b & 1]
        rest = _Sequences(sequences.sequence_id)
        for doc_id, start, length, ids, tokens, _, _ in unfinished:
            left = ids
            while left:
                before = rest.sequence_id - sequences.sequence_id
                left = rest.add(doc_id, start + length - len(left) // 4, left, tokens, lengths[before])
        yield _batch(rest.rows)
        encoder.forget()

    return (
        docs.select("doc_id", "text", curve_place("text").alias("place"))
        .repartitionByRange("place", "doc_id")
        .sortWithinPartitions("place", "doc_id", "text")
        .mapInArrow(cut, _PIECES_DDL)
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, each piece's ids as a checksum."""
    pieces = pack(documents(spark, tables_dir), vocabulary_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.col("offset")
    )
