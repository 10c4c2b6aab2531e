"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import (
    decontamination, language_model, line_dedup, near_duplicates, packing, quality_classifier, quality_rules, repeated_passages, token_counts,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text measures and its verdict under the thresholds of its language and source."""
    return quality_rules.apply_rules(_table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log-probability under a unigram and a recurrent language model."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.pack(_table(spark, folder, "documents"), file.read())


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontamination.find(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens under a unigram vocabulary."""
    vocabulary = token_counts.ranked_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected grade and whether it is good enough to keep."""
    ratings = quality_classifier.ratings_of(_table(spark, folder, "labels"))
    return quality_classifier.grade(_table(spark, folder, "documents"), ratings)


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's four leading whitened components."""
    return whitening.whitened_components(_table(spark, folder, "embeddings"))
