"""From raw documents to packed training sequences, stage by stage.

Every stage is written as Parquet and read again, so a lost executor or a
stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import decontamination, line_dedup, near_duplicates, packing, quality_classifier
from footfall.llm.jobs import tokenizer_file
from footfall.sources.storage import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic and poor documents, judged by a classifier fitted to the labels."""
    ratings = quality_classifier.ratings_of(spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_classifier.keep_good(docs, ratings)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of repeated line runs; a document made of nothing else goes."""
    return line_dedup.keep_new_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    return decontamination.remove(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.pack(docs, file.read())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed sequences."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
