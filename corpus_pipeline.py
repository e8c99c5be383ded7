"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, location)`` and works on all documents the
stage before it kept. All but the last return the columns of ``docs``. Columns
``doc_id`` and ``text`` are needed; ``n_chars`` is kept up to date where there is
one; others pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanlens.llm import decontamination, pii, repetition, simhash
from loanlens.llm.jobs import packed_pieces, table
from loanlens.llm.storage import saved, small_batches

# A document of which more than this share comes from benchmarks is dropped, not cut.
MAX_BENCHMARK_SHARE = 0.5


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text and its length."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def quality_rules(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves too much; null and empty texts go too.

    So do clean documents below the rules' least number of words.
    """
    small_batches(spark)
    rules, found = repetition.RepetitionRules(), _free_name(docs, "_measures")
    measures = repetition.repetition_measures(F.col("text"), rules.min_repeat)
    return docs.withColumn(found, measures).where(repetition.passes(F.col(found), rules)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id.

    Rows with the same id but other texts are documents of their own; among
    them a hash of the text decides. Of rows with the same id and text one
    stays. Rows without an id stay only if no row with an id is in their group.
    """
    small_batches(spark)
    number = F.col("doc_id").cast("long")
    key = F.struct(number.isNull().alias("unnamed"), F.coalesce(number, F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"))
    mark, place = _free_name(docs, "_key"), _free_name(docs, "_copy")
    keyed = docs.withColumn(mark, key)
    groups = simhash.near_duplicates(spark, keyed, doc_id=mark)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(mark)).distinct()
    copy = F.row_number().over(W.partitionBy(mark).orderBy(mark))
    return keyed.join(first, mark).withColumn(place, copy).where(F.col(place) == 1).select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cuts passages of benchmark items out of documents and drops documents that are mostly such passages.

    Null and empty texts have no such passages and stay; repeated rows are treated alike.
    """
    small_batches(spark)
    benchmark = table(spark, location, "benchmark")
    hits = _free_name(docs, "_hits")
    found = decontamination.with_benchmark_hits(spark, docs, benchmark, column=hits)
    few = F.col(f"{hits}.n_hit") <= MAX_BENCHMARK_SHARE * F.col(f"{hits}.n_words")
    cleaned = _with_text(found.where(few), F.col(f"{hits}.rest"))
    return cleaned.select(*docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replaces e-mail and network addresses, card and phone numbers by placeholders; null texts stay null."""
    small_batches(spark)
    return _with_text(docs, pii.redacted(F.col("text")))


def sequence_packing(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Tokenizes the documents and says which piece goes where in which training sequence.

    Null and empty texts are a piece with the end id alone; of repeated rows each has its own pieces.
    """
    small_batches(spark)
    return packed_pieces(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Applies all stages to the documents at ``location``; each stage's result is saved for the next."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, location), name.replace(" ", "-"))
    return docs
