"""Near-duplicate documents by SimHash.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints
within the allowed distance have a value halfway between them. Every distinct
fingerprint therefore emits all values within half the distance; fingerprints
that meet at a value are close. Rows with equal fingerprints take part once,
however many they are, and at most as many distinct fingerprints can meet at a
value as lie within half the distance of it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.storage import saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
BLOCK_SHINGLES = 1 << 16
# Each fingerprint makes many rows, so a task takes fewer of them than Spark would give it.
FINGERPRINTS_PER_TASK = 20_000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half the shingles' hashes.

    Shingles are runs of ``shingle_words`` words, A-Z in lower case, repeats
    included. A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, BLOCK_SHINGLES):
        some = range(start, min(count, start + BLOCK_SHINGLES))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in some]
        rows = np.array(hashes, dtype=">u8").view(np.uint8).reshape(len(hashes), 8)
        set_bits += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`text_fingerprint` of each whole text, as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64())

    return compute(text)


def _ball(radius: int) -> list[int]:
    """Signed 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    All values that meet at one variant are within ``max_distance`` of each
    other, so each is linked to the smallest of them instead of to all.
    ``max_distance`` must be even, and small: the variants of one fingerprint
    number 65 for 2 and 2,081 for 4.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be 0 or an even number")
    masks = F.array(*[F.lit(mask) for mask in _ball(max_distance // 2)])
    tasks = fingerprints.count() // FINGERPRINTS_PER_TASK + 1
    meeting = (
        fingerprints.repartition(tasks, "fingerprint").select("fingerprint", F.explode(masks).alias("mask"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
        .groupBy("variant")
        .agg(F.array_sort(F.collect_list("fingerprint")).alias("near"))
        .where(F.size("near") > 1)
    )
    return (
        meeting.select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, len(_ball(max_distance // 2)))).alias("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .distinct()
    )


def near_duplicates(
    spark: SparkSession,
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest id among all documents that links of at
    most ``max_distance`` differing bits reach from this one, itself included.
    Null and empty texts share fingerprint 0 and link like any others. Rows
    without an id keep a null id, join a group by their text, and never name it;
    a group without any id has a null ``component_id``.
    """
    marked = saved(
        spark,
        documents.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(spark, fingerprint_links(distinct, max_distance))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
