"""Words of whole columns of text, as numbers that numpy can work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, and where each text's words begin.

    Words are runs of characters other than the space and ``\\x09-\\x0D``. Null
    and empty texts have none. The second array has one entry more than there
    are texts: text ``i`` owns the words from entry ``i`` up to entry ``i + 1``.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.values.slice(bounds[0], bounds[-1] - bounds[0])
    filled = pc.greater(pc.binary_length(flat), 0)
    kept_before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return flat.filter(filled), kept_before[bounds - bounds[0]]


def word_codes(words: pa.Array) -> np.ndarray:
    """A small number for each word, equal for equal words of this array."""
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words everywhere."""
    coded = words.dictionary_encode()
    hashes = [xxhash.xxh3_64_intdigest(word) for word in coded.dictionary.to_pylist()]
    return np.array(hashes, dtype=np.uint64)[coded.indices.to_numpy()]


def slices_by_size(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about ``most_bytes``, of one text at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield texts.slice(start, end - start)
        start = end


def covered(reach: np.ndarray) -> np.ndarray:
    """Which positions lie in a span, where ``reach[i]`` is the length of the span starting at ``i``."""
    position = np.arange(len(reach))
    return np.maximum.accumulate(position + reach) > position
