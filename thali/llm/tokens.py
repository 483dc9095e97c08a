"""Encoding whole texts with a byte-level BPE tokenizer, each distinct word once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

# A single space between two visible characters: no piece of a byte-level split crosses it.
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of the tokenizer file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


# ASCII signs that end a word. The apostrophe is left out: it can open a contraction.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_characters() -> list[str]:
    """The printable character by which byte-level BPE files write each byte: itself if visible, else one from 256 up."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class _Pieces(dict):
    """Little-endian 32-bit ids of each piece of text; a piece is encoded when it is first looked up."""

    def __init__(self, tokenizer, prefix: str, whole: bool, most: int):
        super().__init__()
        self.most = most
        self.tokenizer, self.prefix, self.whole = tokenizer, prefix, whole
        self.model, self.characters = tokenizer.model, dict(enumerate(_byte_characters()))

    def __missing__(self, piece: str):
        if len(self) >= self.most:
            self.clear()
        letters = piece.rstrip(_SIGNS)
        if self.whole:
            ids = self._encode(self.prefix + piece)
        elif not piece or piece[0].isspace() or piece[-1].isspace():
            ids = None
        elif not letters.isalpha():
            ids = self._encode(self.prefix + piece)
        elif len(letters) < len(piece):
            # The split puts letters and the signs after them into separate pieces.
            ids = self[letters] + self._merge(piece[len(letters):])
        else:
            ids = self._merge(self.prefix + piece)
        self[piece] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merge(self, piece: str) -> bytes:
        """Ids of text that the split leaves whole."""
        if piece.isascii():
            written = piece.replace(" ", self.characters[32])
        else:
            written = piece.encode().decode("latin-1").translate(self.characters)
        return array("I", [token.id for token in self.model.tokenize(written)]).tobytes()


class TextEncoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    The split of a byte-level BPE tokenizer never crosses a single space or
    line break between two visible characters, so a text's ids are those of
    its words in order. Texts with runs of white space are split at the safe
    gaps only. What a worker has encoded is kept in a dictionary
    that starts anew when it holds ``most_words``; this changes speed and memory, never ids.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.size = tokenizer.get_vocab_size()
        self._tokenizer = tokenizer
        self._first, self._rest = (_Pieces(tokenizer, p, False, most_words) for p in ("", " "))
        self._break = self._first._encode("\n")
        self._first_run, self._rest_run = (_Pieces(tokenizer, p, True, most_words) for p in ("", " "))

    def encode_bytes(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit integers; none for an empty or missing text."""
        if not text:
            return b""
        first, rest = self._first, self._rest.__getitem__
        try:
            lines = []
            for line in text.split("\n"):
                words = line.split(" ")
                lines.append(first[words[0]] + b"".join(map(rest, words[1:])))
            return self._break.join(lines)
        except TypeError:
            runs = _WORD_GAP.split(text)
            return self._first_run[runs[0]] + b"".join(map(self._rest_run.__getitem__, runs[1:]))

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.encode_bytes(text), dtype="<u4")

    def forget(self) -> None:
        """Free what was kept of texts encoded so far, for other work in the same process."""
        for pieces in (self._first, self._rest, self._first_run, self._rest_run):
            pieces.clear()

    def byte_lengths(self) -> np.ndarray:
        """By id: how many bytes of UTF-8 text the token stands for."""
        lengths = np.zeros(self.size, dtype=np.int64)
        special = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        for piece, i in self._tokenizer.get_vocab().items():
            lengths[i] = len(piece.encode()) if piece in special else len(piece)
        return lengths


@lru_cache(maxsize=2)
def text_encoder(path: str, most_words: int = 1_000_000) -> TextEncoder:
    """One encoder per worker process, tokenizer file and bound on the words kept."""
    return TextEncoder(path, most_words)
