"""The operators applied to whole stored tables, each reduced to a small result per document or page."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    decontamination, license_scan, line_dedup, masked_lm, near_duplicates, packing, quality_classifier, quality_rules,
    source_divergence, source_mix, token_files, tokenizer_alignment, url_filter)
from contrail.session import fresh_folder


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out() -> F.Column:
    """True for the fifth of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels outside the held-out fifth."""
    return _read(spark, data_dir, "labels").where(~_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality by a model fitted on labels outside the held-out fifth.

    A missing id counts as held out.
    """
    documents = _read(spark, data_dir, "documents")
    model = quality_classifier.train_quality_model(documents, training_labels(spark, data_dir))
    return quality_classifier.score_quality(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of two-word shingles overlap by 80 percent or more."""
    groups = near_duplicates.near_duplicate_groups(_read(spark, data_dir, "documents"), words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources, at weights 3, 1, 2 in turn, takes of every document."""
    mix = source_mix.mix_sources(_read(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


URL_RULES = (
    url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"), url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark items, in runs of ten words."""
    overlap = decontamination.benchmark_overlap(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines that an earlier one has are dropped."""
    cleaned = line_dedup.drop_repeated_lines(_read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def word_tokenizer() -> str:
    """The tokenizer definition from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each begins and what it holds."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, data_dir, "documents"), word_tokenizer(), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual the words of every document are between their neighbours, by a network fitted on all documents."""
    documents = _read(spark, data_dir, "documents")
    return masked_lm.score_documents(documents, masked_lm.train_masked_model(documents))


LICENCE_PHRASES = (
    license_scan.Template("mit", "under the mit license", exact=True),
    license_scan.Template("apache-2", "apache license version 2", exact=True),
    license_scan.Template("cc-by-nc", "cc by nc", exact=True))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return license_scan.scan_licences(_read(spark, data_dir, "documents"), LICENCE_PHRASES)


def cleaning_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether enough of it is left after line cleaning."""
    return quality_rules.judge_documents(_read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of all documents stand in sequences of 2048 tokens."""
    packed = packing.pack_documents(_read(spark, data_dir, "documents"), word_tokenizer(), capacity=2048, end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_term_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of every language are, and which terms each overuses most."""
    return source_divergence.source_divergence(_read(spark, data_dir, "documents"), min_documents=30, most_terms=50)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return tokenizer_alignment.align_tokenizers(
        _read(spark, data_dir, "documents"), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
        (folder / "piece_bpe_32k.model").read_bytes(), groups=digest).documents.withColumnRenamed("groups", "groups_sha256")
