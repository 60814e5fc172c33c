"""Cleaning and packing a corpus: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispensary.llm.common import new_folder, read_table
from dispensary.llm.contamination import drop_contaminated
from dispensary.llm.language import keep_identified
from dispensary.llm.packing import pack
from dispensary.llm.simhash import drop_near_duplicates


def identify_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in some language; those that do not state theirs get the one their text is in."""
    return keep_identified(docs, docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without any passage of a benchmark text."""
    return drop_contaminated(docs, read_table(spark, location, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Where the tokens of each document lie in the training sequences, and their language."""
    return pack(docs, carry=("lang",))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents at ``location``; each result is stored before the next stage reads it."""
    docs, folder = read_table(spark, location, "documents"), new_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, location).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
