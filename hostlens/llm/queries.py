"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, inline_outer, lit, octet_length

from hostlens.llm.decontamination import flag_contamination
from hostlens.llm.jaccard_join import SimilarityConfig, assign_near_duplicate_groups
from hostlens.llm.language_id import fit_language_identifier
from hostlens.llm.licenses import LicenseScanner
from hostlens.llm.mixing import MixConfig, mix_sources
from hostlens.llm.quality import apply_quality_rules
from hostlens.llm.sharding import shuffle_into_shards, write_shards
from hostlens.llm.tables import read_corpus_table
from hostlens.plans.scratch import new_scratch_path

NUM_SHARDS = 24
MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2, shards=NUM_SHARDS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shard files with equal row counts and return the manifest.

    ``size`` is the text length in bytes plus eight for the ID, and ``text_crc32`` is a checksum for readers.
    The balancing strategy (``law``) is ``rows``. Adding a shard reassigns all rows, so ``grown_shard`` is null.
    """
    sharded_docs = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    return write_shards(sharded_docs, new_scratch_path(spark, "shards")).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 8).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and holding out the rest for evaluation."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = fit_language_identifier(documents.filter(~col("held_out"))).identify(
        documents
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, along with its source's target."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG
    ).ledger


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the spans that overlap the benchmark."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(documents, benchmark).select(
        "doc_id", "contaminated", "item_ids", "overlaps"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard similarity >= 0.85 on four-word shingles)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = assign_near_duplicate_groups(
        documents, SimilarityConfig(4, 0.85), count_links=True
    )
    return groups.select(
        "doc_id", "n_shingles", "component_id", "representative_id", "n_links"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match, with its coverage and span. A document with no match gets one row of nulls."""
    scanned_docs = LicenseScanner().scan(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scanned_docs.select("doc_id", inline_outer("licenses"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language profile and filter flags."""
    scored_docs = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_docs.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "reference_lang",
        "char_distance",
        "word_distance"
    )
