"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and encode.

``python corpus_pipeline.py DATA_DIR`` runs all stages on ``documents``, ``labels`` and
``benchmark`` in DATA_DIR and prints where the documents stand in the token files.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import decontamination, near_duplicates, quality_classifier, queries, source_mix, token_files
from contrail.llm.scratch import ScratchTables
from contrail.session import build_session, fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones rejects."""
    model = quality_classifier.train_quality_model(docs, queries.training_labels(spark, data_dir))
    return quality_classifier.keep_good_documents(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources have their target shares."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return what they hold of every document."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(docs, queries.word_tokenizer(), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the written result of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = ScratchTables(spark).table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
