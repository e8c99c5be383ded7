"""Token ids of whole texts, with the tokenizers library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from loanlens.llm.recent import MOST_CHARACTERS

CACHED_WORDS = 1_000_000

# A space in a longer run of white space may belong to the token before it. Other spaces begin a token.
_SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
# Latin letters, then ASCII punctuation but the apostrophe, which may begin a token with letters in it.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

# Byte-level tokenizers write bytes that are not printable Latin-1 characters as characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def cut_at_spaces(text: str) -> list[str]:
    """``text`` cut at spaces that no token runs on across; a token may begin with such a space."""
    return _SAFE_CUT.split(text) if _SPACE_IN_RUN.search(text) else text.split(" ")


class TextEncoder:
    """Encodes texts word by word and keeps the ids of words already seen.

    It serves tokenizers that split text into words before they merge, so that
    no token runs on across a single space between two words. The ids of a text
    are then those of its words in a row, each with the space before it.
    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core.
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.stops: dict[str, bytes] = {"": b""}
        # How the tokenizer passes a word of plain letters to its model.
        ((probe, _),) = self._pieces(" Word")
        self.before_word, self.lowers = probe[:-4], probe.endswith("word")

    def _pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _model(self, piece: str) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(piece)])

    def _learn(self, word: str) -> bytes:
        """Returns the ids of ``word`` with a space before it, and keeps them if it is short."""
        plain = _PLAIN_WORD.fullmatch(word)
        if plain:
            letters, stop = plain.groups()
            ids = self.words.get(letters)
            if ids is None:
                data = (letters.lower() if self.lowers else letters).encode().decode("latin-1")
                ids = self._model(self.before_word + data.translate(_BYTE_CHARACTERS))
            end = self.stops.get(stop)
            if end is None:
                end = self._model(stop)
                if len(stop) <= MOST_CHARACTERS:
                    self.stops[stop] = end
            ids += end
        else:
            ids = self._whole(" " + word)
        if len(word) <= MOST_CHARACTERS:
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.stops = {"": b""}
        first, *words = cut_at_spaces(text)
        known = self.words.get
        return b"".join([self._whole(first), *[known(word) or self._learn(word) for word in words]])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file; it lives on from task to task."""
    return TextEncoder(path)
