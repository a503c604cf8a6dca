"""Hashed word shingles of whole texts, computed a column at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cargolens.llm.utf8 import flat_bytes

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bytes hashed at once, which bounds the arrays, however long a text is.
_CHUNK = 1 << 17


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _lower_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word: bytes between ASCII white space, A-Z in lower case.

    A word's hash is a difference of running polynomial sums, brought back to power 0.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _is_space(data), [True]])))
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data) + 1, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_lower_case()[data].astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mixed((sums[ends] - sums[starts]) * back[starts]), starts


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """The hashed words of one text, a part at a time; parts end at white space."""
    words, begin = [np.zeros(0, np.uint64)], 0
    while begin < len(data):
        end = begin + _CHUNK
        while end < len(data):
            gaps = np.flatnonzero(_is_space(data[end : end + _CHUNK]))
            if len(gaps):
                end += gaps[0]
                break
            end += _CHUNK
        words.append(hashed_words(data[begin:end])[0])
        begin = end
    return np.concatenate(words)


def text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed words of each text, in order; empty for null."""
    data, offsets = flat_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK, side="right")) - 1)
        if offsets[end] - offsets[row] > _CHUNK:
            yield _long_text_words(data[offsets[row] : offsets[end]])
            row = end
            continue
        # A line break between rows keeps their words apart.
        part = np.insert(data[offsets[row] : offsets[end]], offsets[row + 1 : end] - offsets[row], 10)
        words, starts = hashed_words(part)
        cuts = np.searchsorted(starts, offsets[row + 1 : end] - offsets[row] + np.arange(end - row - 1))
        yield from np.split(words, cuts)
        row = end


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Distinct hashed runs of ``size`` words; a shorter text is a single run of all its words."""
    if len(words) < size:
        words = np.pad(words, (0, size - len(words)))
    count = len(words) - size + 1
    runs = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        runs = runs * _BASE + words[i : i + count]
    return np.unique(mixed(runs))
