"""Token ids of whole texts by a word-level BPE vocabulary file, with repeated words looked up."""

from __future__ import annotations

import os
import unicodedata
from array import array

import numpy as np

# Characters that split or lower-case differently on their own than within a text.
ODD = ("\x1c", "\x1d", "\x1e", "\x1f", "Σ", "<|")
# Marks that end a word; the vocabulary never joins them with the letters before.
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
# Distinct words whose ids a worker keeps; beyond it starts anew.
KEPT_WORDS = 400_000


def _byte_letters() -> str:
    """The character by which a byte-level vocabulary spells each byte: its own if it prints, else one from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


BYTE_LETTERS = _byte_letters()


# The library's tokenizer of each vocabulary file, which a worker loads once.
_loaded: dict = {}


class WordTokenizer(dict):
    """Ids by the ``tokenizers`` library for a vocabulary that never joins across white space.

    Such a text's ids are its words' ids in a row, so each distinct word is
    encoded once and kept as the bytes of its ids. Words of letters alone go
    straight to the vocabulary's merges, and marks after them are looked up by
    themselves; every other word, and any text with odd characters, goes
    through the library's whole pipeline, as does a text that normalising a
    second time would change. The ids found go with the object.
    """

    def __init__(self, file: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        if file not in _loaded:
            _loaded[file] = Tokenizer.from_file(file)
        self.whole = _loaded[file]
        self.merge = self.whole.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = _packed([t.id for t in self.merge(spelled)])
        elif (letters := word.rstrip(MARKS)).isalpha() and letters != word:
            ids = self[letters] + self[word[len(letters) :]]
        else:
            ids = _packed(self.whole.encode(word, add_special_tokens=False).ids)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        lower = unicodedata.normalize("NFC", text).lower()
        if any(c in text for c in ODD) or not unicodedata.is_normalized("NFC", lower):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.frombuffer(b"".join(map(self.__getitem__, lower.split())), np.uint32)


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
