"""Finding and removing benchmark passages in training text.

The words of all benchmark items go into one suffix automaton. Documents stream
through it word by word; its state is the longest run of words, up to the
current one, that also occurs in an item. Runs of the length limit or more are
contaminated. Runs that cannot reach the limit, because a pair of neighbouring
words occurs in no item, are skipped without entering the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import saved

WINDOW_WORDS = 10
BLOCK_WORDS = 200_000

HITS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>,rest:string>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_HITS_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN)),
        ("rest", pa.string()),
    ]
)

# Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_NORMALISE = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


def normalised_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_NORMALISE).split()


class Automaton:
    """Suffix automaton of the words of several items.

    Words of an item up to ``window`` words long count only as the whole item;
    of longer items, every run of ``window`` words counts.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = [(name, [self.words.setdefault(w, len(self.words)) for w in words]) for name, words in items if words]
        self.shortest = min((min(len(words), window) for _, words in coded), default=0)
        size = len(self.words)
        self.pairs = np.array(sorted({a * size + b for _, words in coded for a, b in zip(words, words[1:])}), dtype=np.int64)
        for _, words in coded:
            self._add(words)
        # Items by the state that stands for one of their windows, and short items by state and length.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, words in coded:
            state, need = 0, min(len(words), window)
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= need:
                    at = self._suffix(state, need)
                    if len(words) < window:
                        self.short.setdefault(at, {}).setdefault(need, set()).add(name)
                    else:
                        self.windows.setdefault(at, set()).add(name)

    def _add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None and self.length[known] == self.length[last] + 1:
                last = known
                continue
            if known is not None:
                last = self._clone(last, word, known)
                continue
            state = self._state({}, self.length[last] + 1)
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = state
                at = self.link[at]
            if at < 0:
                self.link[state] = 0
            else:
                onward = self.next[at][word]
                fits = self.length[onward] == self.length[at] + 1
                self.link[state] = onward if fits else self._clone(at, word, onward)
            last = state

    def _state(self, onward: dict[int, int], length: int) -> int:
        self.next.append(onward)
        self.length.append(length)
        self.link.append(0)
        return len(self.length) - 1

    def _clone(self, at: int, word: int, state: int) -> int:
        """Splits the shorter strings, those reached through ``at``, off ``state``."""
        copy = self._state(dict(self.next[state]), self.length[at] + 1)
        self.link[copy], self.link[state] = self.link[state], copy
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _promising(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of words in which each neighbouring pair occurs in an item, long enough to match."""
        if len(codes) < self.shortest or self.shortest == 0:
            return
        known = codes >= 0
        joined = known[:-1] & known[1:]
        if len(self.pairs):
            where = np.flatnonzero(joined)
            pair = codes[where] * len(self.words) + codes[where + 1]
            found = self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair
            joined[where[~found]] = False
        else:
            joined[:] = False
        breaks = np.flatnonzero(~joined) + 1
        starts, ends = np.append(0, breaks), np.append(breaks, len(codes))
        long = (ends - starts >= self.shortest) & known[starts]
        yield from zip(starts[long].tolist(), ends[long].tolist())

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of ``words`` inside a counted run, joined where they touch, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        codes = np.fromiter((self.words.get(word, -1) for word in words), dtype=np.int64, count=len(words))
        for first, last in self._promising(codes):
            state = matched = 0
            for i, word in enumerate(codes[first:last].tolist(), first + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state].get(word, 0)
                matched = matched + 1 if state else 0
                longest = 0
                if matched >= self.window:
                    longest = matched
                    items |= self.windows.get(self._suffix(state, self.window), set())
                at = state
                while self.short and at > 0:
                    for length, names in self.short.get(at, {}).items():
                        if length <= matched:
                            items |= names
                            longest = max(longest, length)
                    at = self.link[at]
                if longest:
                    start = i - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i))
        return spans, items


def _blocks(items: DataFrame, window: int) -> Iterator[Automaton]:
    """Automata of the ``(item_id, text)`` rows, each of about :data:`BLOCK_WORDS` words."""
    block, size = [], 0
    for name, text in items.toLocalIterator():
        block.append(("" if name is None else name, normalised_words(text)))
        size += len(block[-1][1])
        if size >= BLOCK_WORDS:
            yield Automaton(block, window)
            block, size = [], 0
    yield Automaton(block, window)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and without what stands between the words of a span."""
    data = text.encode()
    plain = data.translate(_NORMALISE)
    edges, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        edges.append((at, at + len(word)))
        at += len(word)
    out, done = [], 0
    for first, last in spans:
        out.append(data[done : edges[first][0]])
        done = edges[last - 1][1]
    return b"".join([*out, data[done:]]).decode()


def _scanned(text: Column, before: Column, shared: Broadcast) -> Column:
    """The hits of earlier blocks of items with those of the automaton ``shared``."""

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array, hits: pa.Array) -> pa.Array:
        found = []
        for value, old in zip(texts, hits):
            content = value.as_py()
            words = normalised_words(content)
            spans, items = shared.value.scan(words)
            if old.is_valid:
                spans = _merged(spans + [(s["start"], s["end"]) for s in old["spans"].as_py()])
                items |= set(old["items"].as_py())
            found.append(
                {
                    "n_words": len(words),
                    "n_hit": sum(end - start for start, end in spans),
                    "items": sorted(items),
                    "spans": [{"start": start, "end": end} for start, end in spans],
                    "rest": _cut(content, spans) if spans else content,
                }
            )
        return pa.array(found, _HITS_ARROW)

    # Else a filter on the hits would scan every text a second time.
    return scan.asNondeterministic()(text, before)


def with_benchmark_hits(
    spark: SparkSession,
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    column: str = "hits",
) -> DataFrame:
    """Adds to each document the word spans it shares with benchmark items.

    ``column`` becomes a struct: the number of words, how many lie in a run of
    ``window`` words of one item (or in a whole item, if that is shorter), the
    ids of those items as sorted strings, the spans in words, end exclusive, and
    the rest of the text with the spans cut out, which is null for a null text.
    Null and empty texts have no words; items without words match nothing, and
    an item without an id counts under the empty string. An existing ``column``
    is replaced.

    Each executor holds one automaton of at most :data:`BLOCK_WORDS` words and
    one item. A larger benchmark takes one pass over the documents for each
    block, saved in between, so neither side has to fit in memory.
    """
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(item_text))
    out = documents.withColumn(column, F.lit(None).cast(HITS))
    for number, automaton in enumerate(_blocks(rows, window)):
        if number:
            out = saved(spark, out, "benchmark-hits")
        shared = spark.sparkContext.broadcast(automaton)
        out = out.withColumn(column, _scanned(F.col(text), F.col(column), shared))
    return out
