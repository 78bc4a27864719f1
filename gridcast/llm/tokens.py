"""Token ids of whole texts from a lower-casing word tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import regex

# The tokenizer's own split of lower-cased text into pieces, none of which holds white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters that str.split() takes for white space and the tokenizer does not, and special tokens.
WHOLE_TEXT = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")
# Up to here, lower case is the whole normalisation of a word.
LATIN_END = "ɐ"
CACHED = 400_000


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Known(dict):
    """Remembers what ``find`` returns for each key; keys not asked for lately are forgotten."""

    def __init__(self, find):
        super().__init__()
        self.find = find
        self.before: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.before.get(key)
        if value is None:
            value = self.find(key)
        self[key] = value
        return value

    def forget(self) -> None:
        """Once full, start anew; what was known until now stays at hand for one more turn."""
        if len(self) > CACHED:
            self.before = self.copy()
            self.clear()


class WordEncoder:
    """Encodes texts word by word and remembers words.

    Pieces never span white space, so a text's ids are those of its words in
    order.  The library encodes each new piece; words outside Latin script,
    and texts with characters that the split by words would treat otherwise,
    go through its whole encoder.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.codes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words = _Known(self._word)
        self.pieces = _Known(self._piece)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)
        codes = self.codes
        return b"".join([codes[t.id] for t in self.model.tokenize(spelled)])

    def _word(self, word: str) -> bytes:
        if not word.isascii() and max(word) >= LATIN_END:
            return self._whole(word)
        word = word.lower()
        letters = word.rstrip(string.punctuation)
        if letters.isalpha():
            marks = word[len(letters) :]
            return self.pieces[letters] + self.pieces[marks] if marks else self.pieces[letters]
        return b"".join([self.pieces[p] for p in PIECE.findall(word)])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (NULL: none) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(mark in text for mark in WHOLE_TEXT):
            return self._whole(text)
        self.words.forget()
        self.pieces.forget()
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The process's encoder for ``path``; workers keep it from task to task."""
    return WordEncoder(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
