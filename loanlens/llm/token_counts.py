"""How many tokens a text has, without making the tokens.

A byte-pair tokenizer starts from the bytes of each piece of text and keeps
joining the neighbours whose pair stands first in its list of merges. Every merge
leaves one symbol less, so the number of tokens is the number of bytes minus the
number of merges. The merges of a piece are played out on a linked list of its
symbols, with a heap of the pairs that could be joined next.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from tokenizers import Tokenizer

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.llm.recent import Recent
from loanlens.llm.tokenization import cut_at_spaces

# Pieces of text that byte-level tokenizers merge on their own.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Stands where a merged symbol was, and at the end; it merges with nothing.
_NONE = 0xFFFFFFFF


class Merges:
    """The list of merges; a symbol is a number, and a pair of symbols is one number too."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        """``rules`` has the two symbols that merge and the one they become, in order of rank."""
        self.rules = rules
        self.ranks = {left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)}

    def count(self, symbols: Sequence[int]) -> int:
        """How many merges ``symbols`` go through: lowest rank first, and of equal ones the leftmost."""
        ranks, rules = self.ranks, self.rules
        n = len(symbols)
        symbols = [*symbols, _NONE]
        # Rank and position as one number, which orders them.
        heap = [ranks[pair] << 32 | i for i in range(n) if (pair := symbols[i] << 32 | symbols[i + 1]) in ranks]
        if not heap:
            return 0
        heapify(heap)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        done = 0
        while heap:
            first = heappop(heap)
            i = first & 0xFFFFFFFF
            left, right, joined = rules[first >> 32]
            j = after[i]
            if symbols[i] != left or symbols[j] != right:
                continue  # One of the two has been merged since.
            symbols[i], symbols[j] = joined, _NONE
            after[i] = j = after[j]
            before[j] = i
            done += 1
            if (pair := joined << 32 | symbols[j]) in ranks:
                heappush(heap, ranks[pair] << 32 | i)
            k = before[i]
            if k >= 0 and (pair := symbols[k] << 32 | joined) in ranks:
                heappush(heap, ranks[pair] << 32 | k)
        return done


class TokenCounter:
    """Counts the tokens of texts.

    It serves byte-level tokenizer files without a normalizer. Their special
    tokens count as one where their string stands in a text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model, split, added = rules["model"], rules["pre_tokenizer"] or {}, rules["added_tokens"]
        plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        exact = all(not (token["single_word"] or token["lstrip"] or token["rstrip"]) for token in added)
        if model["type"] != "BPE" or rules["normalizer"] or model.get("ignore_merges") or not (plain and exact):
            raise ValueError(f"{path} is no plain byte-level byte-pair tokenizer")
        ids = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = Merges([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        self.pieces = Recent(self._merged)
        self.words = Recent(lambda word: self._tokens(" " + word))
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        # Such files write each byte as one character; printable Latin-1 characters stand for themselves.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.symbols = [ids[chr(byte if byte in printable else next(others))] for byte in range(256)]
        self.special = re.compile("|".join(re.escape(token["content"]) for token in added) or r"(?!)")
        self.newer = self._newer_characters()

    def _newer_characters(self) -> frozenset[str]:
        """Letters and digits that the tokenizer, which knows an older version of Unicode, takes for neither."""
        found = []
        for kind, like in (("L", "a"), ("N", "1")):
            known = regex.findall(rf"\p{{{kind}}}", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
            # In "a?", the character in the place of ? joins the letter before it or stands alone.
            pieces = self.splitter.pre_tokenize_str("".join(f" {like}{char}" for char in known))
            found += [known[start // 3] for _, (start, end) in pieces if start % 3 == 2 and end == start + 1]
        return frozenset(found)

    def _pieces(self, text: str) -> list[str]:
        if not text.isascii() and not self.newer.isdisjoint(text):
            return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]
        return _PIECES.findall(text)

    def _merged(self, piece: str) -> int:
        data = piece.encode()
        return len(data) - self.merges.count([self.symbols[byte] for byte in data])

    def _tokens(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, self._pieces(text)))

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            first, *words = cut_at_spaces(part)
            total += self._tokens(first) + sum(map(self.words.__getitem__, words))
        return total


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per Python worker and file; it lives on from task to task."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of each whole text by the tokenizer file at ``tokenizer``; 0 for null and empty texts."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        tokens = counter(tokenizer).count
        return pa.array([tokens(text.as_py() or "") for text in texts], pa.int64())

    return count(text)
