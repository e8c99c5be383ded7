"""Quality rules on repetition inside a document, found with a suffix array.

All suffixes of a slice of documents are sorted at once by prefix doubling:
words are ranked by their first word, then by their first 2, 4, 8 ... words,
each round only among suffixes still tied. The ranks of every round also give
the longest common prefix of neighbours in the sorted order. The intervals of
those prefixes are the maximal repeated substrings; at any position, the
longest of them has the length of the longer common prefix with its two
neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.llm.words import covered, slices_by_size, split_words, word_codes

SYMBOLS = "#*$%&|<>"
SEPARATORS = " \t\n\v\f\r"
SLICE_BYTES = 4_000_000

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, covered_words bigint, longest_repeat bigint"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Limits a document must keep.

    ``min_words`` words at least; ``max_window_percent`` of its words in
    three-word windows that occur twice or more. Of repeats of ``min_repeat``
    words or more: ``max_covered_percent`` of its words inside them, and none
    longer than ``max_repeat`` words.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 8
    max_covered_percent: int = 40
    max_repeat: int = 400


def repeat_lengths(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run of words from there that its document repeats.

    ``codes`` are the words of all documents, ``bounds`` where each document
    begins. A run may overlap its other occurrence. Runs do not cross from one
    document into the next.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    document = np.repeat(np.arange(len(bounds)), np.diff(np.append(bounds, n)))
    tied = places = np.arange(n)
    key = document * (int(codes.max()) + 1) + codes
    rank = np.full(n + 1, -1, dtype=np.int32)
    levels = []
    width = 0
    while True:
        # Sorted suffixes fill the places of the ties they come from; equal ones rank as their first.
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        new = np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[tied] = places[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        levels.append(rank)
        still = ~(new & np.append(new[1:], True))
        tied, places = tied[still], places[still]
        if len(tied) == 0:
            break
        width = width * 2 or 1
        beyond = np.minimum(tied + width, n)
        inside = document[np.minimum(beyond, n - 1)] == document[tied]
        key = rank[tied] * np.int64(n + 1) + np.where(inside, rank[beyond], -1) + 1
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank[:n]] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    alike = levels[0][left] == levels[0][right]
    left, right = left[alike], right[alike]
    common = np.zeros(len(left), dtype=np.int64)
    for level in reversed(range(len(levels))):
        same = levels[level][np.minimum(left + common, n)] == levels[level][np.minimum(right + common, n)]
        common += same.astype(np.int64) << level
    longest = np.zeros(n, dtype=np.int64)
    longest[right] = common
    longest[left] = np.maximum(longest[left], common)
    return longest


def _line_repeats(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
    return len(lines) - len(set(lines))


def _measure(texts: pa.Array, min_repeat: int) -> pa.RecordBatch:
    words, bounds = split_words(texts)
    longest = repeat_lengths(word_codes(words), bounds[:-1])
    filled = np.diff(bounds) > 0

    def per_text(values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        # The 0 at the end is where texts without words begin that come after the last word.
        return np.where(filled, combine.reduceat(np.append(values.astype(np.int64), 0), bounds[:-1]), 0)

    strings = ["" if text is None else text for text in texts.to_pylist()]
    columns = {
        "n_words": np.diff(bounds),
        "word_chars": [len(s) - sum(map(s.count, SEPARATORS)) for s in strings],
        "n_symbols": [sum(map(s.count, SYMBOLS)) for s in strings],
        "n_dup_lines": [_line_repeats(s) for s in strings],
        "n_repeat_words": per_text(covered(np.where(longest >= 3, 3, 0)), np.add),
        "covered_words": per_text(covered(np.where(longest >= min_repeat, longest, 0)), np.add),
        "longest_repeat": per_text(longest, np.maximum),
    }
    return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})


def repetition_measures(text: Column, min_repeat: int) -> Column:
    """The :data:`MEASURES` of each whole text, as a struct; null and empty texts measure 0."""

    @F.arrow_udf(f"struct<{MEASURES.replace(' bigint', ':bigint')}>")
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measure(part, min_repeat).to_struct_array() for part in slices_by_size(texts, SLICE_BYTES)]
        return pa.concat_arrays(parts)

    return measure(text)


def base_failed(measures: Column, rules: RepetitionRules) -> Column:
    """Too few words, or too many of them in repeated three-word windows."""
    return (measures["n_words"] < rules.min_words) | (
        100 * measures["n_repeat_words"] > rules.max_window_percent * measures["n_words"]
    )


def passes(measures: Column, rules: RepetitionRules) -> Column:
    """Whether a document keeps every limit of ``rules``."""
    return (
        ~base_failed(measures, rules)
        & (100 * measures["covered_words"] <= rules.max_covered_percent * measures["n_words"])
        & (measures["longest_repeat"] <= rules.max_repeat)
    )
