"""Language identification by compression.

For each language a raw-content zstandard dictionary is filled with sample texts. A text is
compressed with every dictionary, in pieces so that the dictionary helps throughout a long
text, and the language with the smallest total is chosen. If the second best is almost as
small, the choice is marked as narrow.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.llm.storage import documents

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_PIECE = 2048
#: Digits, punctuation and symbols say nothing about the language.
_NO_LETTERS = bytes(c for c in range(128) if c != 32 and not chr(c).isalpha())
_GUESS = T.StructType(
    [T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("narrow", T.BooleanType())]
)


def _letters(text: str) -> bytes:
    return text.lower().replace("\n", " ").encode().translate(None, _NO_LETTERS)


def language_samples(labelled: DataFrame, texts: int = 64, chars: int = 1024) -> dict[str, bytes]:
    """Sample text of each language from rows with a text and a ``lang``.

    A bounded sample: at most ``texts`` texts a language, one for each hash bucket, and
    ``chars`` characters of each. This also bounds what the driver receives.
    """
    known = labelled.where("lang is not null and length(text) > 0").select("lang", "text")
    known = known.withColumn("order", F.xxhash64("text")).withColumn("bucket", F.pmod("order", F.lit(texts)))
    chosen = known.groupBy("lang", "bucket").agg(F.min("order").alias("order"))
    rows = (
        known.join(F.broadcast(chosen), ["lang", "bucket", "order"])
        .groupBy("lang", "bucket")
        .agg(F.min(F.substring("text", 1, chars)).alias("text"))
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(rows):
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: _letters(" ".join(parts)) for lang, parts in samples.items()}


@lru_cache(maxsize=2)
def _compressors(samples: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, sample in samples:
        # Samples under the smallest dictionary that zstandard takes still stand for their language.
        sample = sample.rjust(8)
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=6)
        made.append((lang, zstandard.ZstdCompressor(level=6, dict_data=dictionary, write_content_size=False, write_dict_id=False)))
    return made


def language_guess(samples: dict[str, bytes], margin: float = 0.01):
    """A column function from text to (lang, score, narrow).

    ``score`` is how much larger the second best total is, as a share of it; ``narrow`` says
    that this is under ``margin``. Null texts and texts without a letter are undetermined.
    """
    fixed = tuple(sorted(samples.items()))

    @F.arrow_udf(_GUESS)
    def guess(texts: pa.Array) -> pa.Array:
        languages = _compressors(fixed)
        out = []
        for value in texts:
            text = value.as_py()
            if not text or not languages or not _LETTER.search(text):
                out.append((UNDETERMINED, 0.0, True))
                continue
            data = _letters(text)
            pieces = [data[i : i + _PIECE] for i in range(0, len(data), _PIECE)]
            sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in languages)
            best, lang = sizes[0]
            share = 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0
            out.append((lang, share, share < margin))
        langs, scores, narrow = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(narrow, pa.bool_())],
            names=["lang", "score", "narrow"],
        )

    return guess


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out quarter."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    guess = language_guess(language_samples(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), guess("text").alias("g")).select(
        "doc_id", "held_out", F.col("g.lang").alias("lang_pred"), "g.score", "g.narrow"
    )
