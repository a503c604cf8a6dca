"""Whitening of embeddings: uncorrelated coordinates of unit variance along the main axes.

Vectors become whole numbers, floor(scale * x). The axes are fitted to every distinct vector
once, so that copies carry no weight. One pass sums the vectors, a second adds up their centred
products, each task for its own part; only the sums and one matrix as wide as a vector reach the
driver, which finds the leading eigenvectors there. The axes, a few vectors, then go out to all
tasks. A third pass measures how far the whitened vectors' covariance is from the identity.

Vectors that are null, or hold a null, NaN or infinite component, are dropped. Shorter vectors
count as zero in the dimensions they lack. A component whose whole number exceeds a long counts
as the long next to it. Repeated rows stay. There are fewer components where the vectors span
fewer directions, and no rows at all where they don't vary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.llm.eigen import leading_eigenvectors
from cargolens.llm.storage import stored

#: The driver holds a few matrices of this width; wider vectors raise an error.
MAX_WIDTH = 8192
_SAFE = 2**62
_EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """Axes of a set of vectors, and how well they whiten it."""

    scale: int
    n: int
    sums: list[int]
    axes: np.ndarray  # one column for each component, divided by its standard deviation
    explained: list[float]
    identity_error: float


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null and holds only finite components."""
    return rows.where(F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), F.lit(False)))


def _whole(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """A column of lists as a matrix of floor(scale * x)."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(vectors), width))
    matrix[np.repeat(np.arange(len(vectors)), lengths), np.arange(len(starts)) - starts] = vectors.flatten().to_numpy()
    with np.errstate(over="ignore"):
        return np.clip(np.floor(scale * matrix), -(2.0**63), 2.0**63 - 1024).astype(np.int64)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums without rounding: in longs where they suffice, else in Python's integers."""
    if n * int(np.abs(x, dtype=float).max(initial=0)) + max(map(abs, sums), default=0) < _SAFE:
        return n * x - np.array(sums, dtype=np.int64)
    return n * x.astype(object) - np.array(sums, dtype=object)


def _total(x: np.ndarray) -> list[int]:
    fits = len(x) * float(np.abs(x, dtype=float).max(initial=0)) < _SAFE
    return [int(s) for s in x.sum(axis=0, dtype=np.int64 if fits else object)]


def _unpacked(batch: pa.RecordBatch, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch["x"].to_pylist()), dtype=kind).reshape(len(batch), -1).astype(np.int64)


def _sums(distinct: DataFrame, kind: str) -> tuple[int, list[int]]:
    """How many vectors there are, and their sum in each dimension."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if len(batch):
                sums = _total(_unpacked(batch, kind))
                n, total = n + len(batch), sums if total is None else [a + b for a, b in zip(total, sums)]
        if total is not None:
            columns = [pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total)), pa.array(map(Decimal, total), _EXACT)]
            yield pa.RecordBatch.from_arrays(columns, names=["dimension", "n", "total"])

    parts = distinct.mapInArrow(part, "dimension int, n long, total decimal(38,0)")
    found = parts.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    return (found[0].n if found else 0), [int(r.total) for r in found]


def _mean_products(distinct: DataFrame, width: int, n: int, values: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The mean of v v' over the vectors v that ``values`` makes; matrix rows are added up apart."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            v = values(batch)
            total += v.T @ v
        yield from rows(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch["i"].to_pylist(), batch["row"].to_pylist()):
                total[i] = total.get(i, 0) + np.frombuffer(row)
        yield from rows(total)

    def rows(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        columns = [pa.array(list(total), pa.int32()), pa.array([row.tobytes() for row in total.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["i", "row"])

    schema = "i int, row binary"
    found = distinct.mapInArrow(products, schema).repartition("i").mapInArrow(add, schema).collect()
    return np.array([np.frombuffer(r.row) for r in sorted(found, key=lambda r: r.i)]).reshape(width, width) / n


def fit_whitening(rows: DataFrame, vector: str, components: int = 4, scale: int = 256) -> Whitening:
    """The leading axes of the distinct vectors, by falling variance."""
    usable = usable_vectors(rows, vector).select(F.col(vector).cast("array<double>").alias("v"))
    size = usable.agg(F.max(F.size("v")).alias("width"), F.max(F.array_max(F.transform("v", F.abs))).alias("largest")).first()
    width = size.width or 0
    if width > MAX_WIDTH:
        raise ValueError(f"vectors of {width} dimensions; at most {MAX_WIDTH} are supported")
    if not width:
        return Whitening(scale, 0, [], np.zeros((0, 0)), [], 0.0)
    # Whole numbers travel in as few bytes as the largest needs.
    reach = min(scale * (size.largest or 0.0) + 1, 2.0**63)
    kind = np.min_scalar_type(-int(reach)).str

    @F.arrow_udf(T.BinaryType())
    def packed(vectors: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in _whole(vectors, width, scale).astype(kind)], pa.binary())

    distinct = stored(usable.select(packed("v").alias("x")).distinct(), "distinct_vectors")
    n, sums = _sums(distinct, kind)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return _deviations(_unpacked(batch, kind), n, sums).astype(float) / n

    covariance = _mean_products(distinct, width, n, centred)
    variances, axes = leading_eigenvectors(covariance, components)
    kept = variances > width * np.finfo(float).eps * variances.max(initial=0) * 8
    axes = axes[:, kept] / np.sqrt(variances[kept])
    explained = (variances[kept] / np.trace(covariance)).tolist() if kept.any() else []
    found = _mean_products(distinct, len(explained), n, lambda batch: centred(batch) @ axes) if explained else np.zeros((0, 0))
    return Whitening(scale, n, sums, axes, explained, float(np.abs(found - np.eye(len(found))).max(initial=0)))


def whitened(vector: str, fit: Whitening) -> Column:
    """A struct of ``deviation``, the exact squared length of n * x - sums (null beyond 38 digits),
    and ``whitened``, the vector's coordinate on each axis."""
    kind = T.StructType([T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    @F.arrow_udf(kind)
    def project(vectors: pa.Array) -> pa.Array:
        away = _deviations(_whole(vectors, len(fit.sums), fit.scale), fit.n, fit.sums)
        places = (away.astype(float) / max(fit.n, 1)) @ fit.axes
        if away.dtype == object or len(fit.sums) * np.abs(away).max(initial=0).astype(float) ** 2 >= _SAFE:
            squares = (away.astype(object) ** 2).sum(axis=1)
            lengths = pa.array([Decimal(int(s)) if s < 10**38 else None for s in squares], _EXACT)
        else:
            lengths = pa.array((away**2).sum(axis=1)).cast(_EXACT)
        ends = np.arange(len(places) + 1, dtype=np.int32) * places.shape[1]
        return pa.StructArray.from_arrays([lengths, pa.ListArray.from_arrays(ends, places.ravel())], names=["deviation", "whitened"])

    return project(F.col(vector).cast("array<double>"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates on the four main axes, one row for each.

    ``deviation`` is null where it exceeds a long.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    fit = fit_whitening(rows, "embedding")
    placed = usable_vectors(rows, "embedding").select("vec_id", whitened("embedding", fit).alias("w"))
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return placed.select("vec_id", F.col("w.deviation").try_cast("long").alias("deviation"), F.posexplode("w.whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained, F.col("pos")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
