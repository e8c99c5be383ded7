"""Packing tokenized documents into sequences with next to no padding.

Documents are cut into pieces of the sequence length and a shorter rest. How
many rests there are of each length is all that the packing depends on, and
there are fewer lengths than tokens in a sequence. Sequences are filled one kind
at a time by minimum bin slack: the longest length left goes in, and a subset-sum
table over the others, held as the bits of one number, tells the largest filling
that still fits and which lengths make it up. A kind is repeated for as long as
all its lengths last. Pieces then find their place by their rank among those of
their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.numbering import numbered
from loanlens.llm.storage import saved
from loanlens.llm.tokenization import encoder

SEQUENCE_TOKENS = 2048
END_ID = 1

_PIECE = "struct<start:bigint,length:bigint,doc_tokens:bigint,ids:binary>"
_PIECE_ARROW = pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
)


def token_pieces(text: Column, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> Column:
    """Each whole text as an array of pieces of at most ``capacity`` tokens, ``end_id`` after the last.

    ``ids`` holds little-endian unsigned 32-bit numbers. A null or empty text is
    one piece with the end id alone.
    """
    end = end_id.to_bytes(4, "little")

    @F.arrow_udf(f"array<{_PIECE}>")
    def cut(texts: pa.Array) -> pa.Array:
        encode = encoder(tokenizer).encode
        out = []
        for value in texts:
            ids = encode(value.as_py() or "") + end
            out.append(
                [
                    {
                        "start": start // 4,
                        "length": len(ids[start : start + 4 * capacity]) // 4,
                        "doc_tokens": len(ids) // 4,
                        "ids": ids[start : start + 4 * capacity],
                    }
                    for start in range(0, len(ids), 4 * capacity)
                ]
            )
        return pa.array(out, pa.list_(_PIECE_ARROW))

    return cut(text)


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length fill one sequence: the longest there is, and the best filling of the room it leaves."""
    longest = max(counts)
    room = capacity - longest
    sums = 1  # Bit s is set if some of the lengths so far add up to s.
    steps = []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        times = 1
        while left > 0 and not sums >> room & 1:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= (sums << times * length) & ((2 << room) - 1)
            left -= times
            times *= 2
        if sums >> room & 1:
            break
    filled = sums.bit_length() - 1
    used = {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> filled & 1:
            used[length] = used.get(length, 0) + times
            filled -= times * length
    return used


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces of each length go, by their rank among those of their length.

    Rows of ``(length, first rank, pieces per sequence, first sequence, offset)``
    in order of length and rank.
    """
    left = {length: count for length, count in counts.items() if count}
    taken = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        used = fill(left, capacity)
        repeats = min(left[length] // times for length, times in used.items())
        offset = 0
        for length, times in used.items():
            plan.append((length, taken[length], times, sequence, offset))
            offset += length * times
            taken[length] += times * repeats
            left[length] -= times * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def pack(spark: SparkSession, pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of ``length`` tokens, from 1 to ``capacity``.

    Offsets in a sequence begin at 0 and leave no gap. ``order`` names columns
    that tell pieces apart. ``pieces`` is saved first, as it is read three
    times. An empty table stays empty.
    """
    pieces = saved(spark, pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        row = plan[np.searchsorted(plan[:, 0] << 44 | plan[:, 1], length << 44 | rank, side="right") - 1]
        repeat, within = np.divmod(rank - row[:, 1], row[:, 2])
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 3] + repeat), pa.array(row[:, 4] + within * length)], ["sequence_id", "offset"]
        )

    ranked = numbered(pieces, "length", order, "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset"
    )
