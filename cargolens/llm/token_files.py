"""Token files: each document's ids in a zstandard frame of its own, with a seek table at the end.

Layout of a file:

- one zstandard frame for each document: its ids as little-endian unsigned 32-bit integers;
- a skippable zstandard frame with the seek table: for each document its id, the frame's
  length, the number of tokens and the CRC-32 of the ids;
- inside that frame's last 12 bytes: the number of documents and the mark ``TOKS``.

A file is thus a valid zstandard stream, and a reader that wants a few documents reads the
table and decompresses only their frames. A null ``doc_id`` is kept as the smallest 64-bit integer.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.storage import documents, stored
from cargolens.llm.tokens import id_bytes, piece_encoder, vocabulary_path
from cargolens.session import scratch_path

_ENTRY = np.dtype([("doc_id", "<i8"), ("length", "<u8"), ("tokens", "<u8"), ("crc", "<u4")])
_SKIPPABLE = 0x184D2A5E
_MARK = b"TOKS"
_NO_ID = -(2**63)
_MANIFEST = "part int, path string, documents long, tokens long"


def _store(uri: str):
    """The file system and path of a folder or file in the shared storage."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri)


def seek_table(entries: list[tuple]) -> bytes:
    body = np.array(entries, dtype=_ENTRY).tobytes() + struct.pack("<Q", len(entries)) + _MARK
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file) -> np.ndarray:
    """The entries of an open token file, with each frame's place in it as ``begin``."""
    size = file.size()
    file.seek(size - 12)
    count, mark = struct.unpack("<Q4s", file.read(12))
    if mark != _MARK:
        raise ValueError("not a token file: the end mark is missing")
    file.seek(size - 12 - count * _ENTRY.itemsize)
    return np.frombuffer(file.read(count * _ENTRY.itemsize), dtype=_ENTRY)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int = 1) -> DataFrame:
    """Encodes ``text`` and writes token files in ascending ``doc_id`` order.

    Returns one row per file (part, path, documents, tokens); parts are in document order.
    Each attempt of a task writes a file of its own name, and only that of the attempt
    which succeeded is listed. A null text has just the end id.
    """
    folder = scratch_path(docs.sparkSession, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        files, top = _store(folder)
        files.create_dir(top, recursive=True)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.tok"
        encoder, compressor = piece_encoder(vocabulary), zstandard.ZstdCompressor(level=1)
        entries: list[tuple] = []
        with files.open_output_stream(f"{top}/{name}") as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = encoder.encode(text.as_py()) + id_bytes([end_id])
                    frame = compressor.compress(ids)
                    out.write(frame)
                    entries.append((_NO_ID if doc_id is None else doc_id, len(frame), len(ids) // 4, zlib.crc32(ids)))
            out.write(seek_table(entries))
        encoder.forget()
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "path": [f"{folder}/{name}"], "documents": [len(entries)], "tokens": [sum(e[2] for e in entries)]},
            schema=pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]),
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, _MANIFEST), "token_manifest")


def read_token_files(manifest: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the listed files: doc_id, start (tokens before it in all files), ids (binary).

    With ``doc_ids`` only their frames are read and decompressed. A frame whose ids do not
    match their checksum raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                files, at = _store(path)
                with files.open_input_file(at) as file:
                    table = read_seek_table(file)
                    begins = np.cumsum(table["length"]) - table["length"]
                    starts = before + np.cumsum(table["tokens"]) - table["tokens"]
                    wanted = np.arange(len(table)) if doc_ids is None else np.flatnonzero(np.isin(table["doc_id"], doc_ids))
                    for group in np.array_split(wanted, len(wanted) // 500 + 1):
                        rows = []
                        for i in group.tolist():
                            file.seek(int(begins[i]))
                            ids = unpack(file.read(int(table["length"][i])))
                            if zlib.crc32(ids) != table["crc"][i]:
                                raise ValueError(f"damaged frame {i} in {path}")
                            rows.append(ids)
                        owners = table["doc_id"][group]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(owners, mask=owners == _NO_ID),
                                pa.array(starts[group].astype(np.int64)),
                                pa.array(rows, pa.binary()),
                            ],
                            names=["doc_id", "start", "ids"],
                        )

    # One small row per file, so that a single ordered window over them is cheap.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    return placed.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and describes each document's ids."""
    manifest = write_token_files(documents(spark, tables_dir), vocabulary_path("word_bpe_49k.json"))
    return read_token_files(manifest).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
