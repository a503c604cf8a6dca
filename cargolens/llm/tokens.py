"""Token ids from a `tokenizers` vocabulary file, with a memory of pieces met before."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import pyarrow as pa

#: A text is cut before each run of white space. Neither byte-level nor word-level BPE merges
#: across such a cut, so a piece has the same ids wherever it stands.
_PIECES = re.compile(r"\s*\S+|\s+")
#: Characters that Python counts as white space and the tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Most pieces: at most one space or line break, a word of Latin letters, and punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"([ \n]?)([{_LETTERS}]+)([.,;:!?|#$%&*]*)")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class PieceEncoder(dict):
    """Encodes whole texts; as a dict it holds the ids (bytes) of the pieces met so far.

    Words repeat, so most pieces are looked up. A new plain word goes straight to the
    BPE model; any other piece through the whole tokenizer. At most about ``memory``
    pieces are held, which bounds a worker's memory.
    """

    def __init__(self, path: str, memory: int = 800_000) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._memory = memory
        self._words: dict[str, bytes] = {}
        self._lowers = self._whole("A") == self._whole("a")
        self._drops_space = self._whole(" a") == self._whole("a")
        self._line_break = b"" if self._drops_space else self._whole("\n")
        to_model = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._alphabet = {c: to_model(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self._space = "" if self._drops_space else to_model(" ")[0][0]

    def _whole(self, text: str) -> bytes:
        return id_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            tokens = self._model.tokenize(word)
            ids = self._words[word] = id_bytes([token.id for token in tokens])
        return ids

    def __missing__(self, piece: str) -> bytes:
        if plain := _PLAIN.fullmatch(piece):
            space, word, marks = plain.groups()
            if self._lowers:
                word = word.lower()
            if not word.isascii():
                word = word.translate(self._alphabet)
            ids = self._word(self._space + word if space == " " else word)
            if marks:
                ids += self._word(marks)
            if space == "\n":
                ids = self._line_break + ids
        else:
            ids = self._whole(piece)
        self[piece] = ids
        return ids

    def forget(self) -> None:
        """Frees the memory of pieces; a worker that outlives its task then holds none."""
        self.clear()
        self._words.clear()
        pa.default_memory_pool().release_unused()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a null or empty one."""
        if not text:
            return b""
        if _SEPARATORS.search(text):
            return self._whole(text)
        if len(self) + len(self._words) > self._memory:
            self.forget()
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))


@lru_cache(maxsize=2)
def piece_encoder(path: str, memory: int = 800_000) -> PieceEncoder:
    """One encoder for each vocabulary and Python worker."""
    return PieceEncoder(path, memory)
