"""One function per corpus job: ``(spark, location) -> DataFrame``.

Tables lie at ``<location>/<table>.parquet``. Each job runs an operator of this
package over a whole table and adds digests, so that results can be compared
without moving texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (
    alignment,
    decontamination,
    extraction,
    packing,
    pii,
    repetition,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    token_store,
    vector_codes,
    warc,
)
from loanlens.llm.numbering import numbered
from loanlens.llm.storage import saved, small_batches

SHARDS = 40
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Where each document holds personal data; counts and ``base_sha256`` cover undisguised identifiers only."""
    found = table(spark, location, "documents").select("doc_id", pii.find_identifiers(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(_spans(plain), 256).alias("base_sha256"), _spans(F.col("found")).alias("spans"))


def repetition_quality(spark: SparkSession, location: str) -> DataFrame:
    """Repetition measures of each document and whether it passes the quality rules."""
    rules = repetition.RepetitionRules()
    measures = F.col("m")
    return (
        table(spark, location, "documents")
        .select("doc_id", repetition.repetition_measures(F.col("text"), rules.min_repeat).alias("m"))
        .select(
            "doc_id",
            *[f"m.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            repetition.base_failed(measures, rules).alias("base_failed"),
            repetition.passes(measures, rules).alias("kept"),
            "m.covered_words",
            "m.longest_repeat",
        )
    )


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Writes all pages to WARC files and lists the records read back from them."""
    records = warc.read_archives(*warc.write_archives(spark, table(spark, location, "pages")))
    return records.drop("payload", "url")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from how many items."""
    documents = table(spark, location, "documents").select("doc_id", "text")
    hits = decontamination.with_benchmark_hits(spark, documents, table(spark, location, "benchmark"))
    return hits.select("doc_id", "hits").select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def corpus_shards(spark: SparkSession, location: str) -> DataFrame:
    """Deals all documents into shards of near equal bytes, alike in source, length and id."""
    documents = table(spark, location, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = saved(
        spark,
        documents.select(
            "doc_id",
            (size + 16).alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.pmod(F.xxhash64("source"), F.lit(sharding.BINS)).alias("source"),
            F.log2(size + 1).alias("log_size"),
        ),
        "document-metadata",
    )
    placed = sharding.kd_shards(spark, rows, SHARDS, "size", ["source", "log_size", "doc_id"], ["doc_id", "text_crc32"])
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Where the pieces of each document lie in the packed sequences."""
    cut = packing.token_pieces(F.col("text"), tokenizer_path("word_bpe_49k.json"))
    pieces = documents.select("doc_id", F.explode(cut).alias("p")).select(
        "doc_id", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"), "p.doc_tokens"
    )
    return packing.pack(spark, pieces, ["doc_id", "start", "ids_crc32"])


def packed_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Packs all documents into sequences of 2,048 tokens."""
    return packed_pieces(spark, table(spark, location, "documents"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    texts = table(spark, location, "pages").select("page_id", "url", extraction.extracted(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_files(spark: SparkSession, location: str) -> DataFrame:
    """Writes the token ids of all documents to files and lists the documents read back from them."""
    files = token_store.write_token_files(spark, table(spark, location, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return token_store.read_token_files(*files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    kept = substring_dedup.remove_repeats(table(spark, location, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id of its group of near copies."""
    groups = simhash.near_duplicates(spark, table(spark, location, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 1,024 tokens."""
    small_batches(spark)
    text = F.col("text")
    counted = table(spark, location, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(text, tokenizer_path("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def compressed_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The code of each vector, its error, and the errors of all vectors of its label together."""
    coded, books = vector_codes.compress_vectors(spark, table(spark, location, "embeddings"), keep=("label",))
    coded = saved(spark, coded, "vector-codes")
    errors = saved(spark, coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def tokenizer_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two tokenizers belong together in each document."""
    small_batches(spark)
    documents = table(spark, location, "documents")
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    scores, _ = alignment.align_tokenizers(spark, documents, *paths)
    return scores
