"""Prepares a text corpus for training: filters, deduplicates, cleans and packs the documents.

Every stage takes (spark, docs, folder) and works on all rows that the one before
kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.llm import decontamination, jaccard_join, packing, pseudonyms, toxicity
from ebbflow.session import scratch_dir
from ebbflow.sources.tables import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, lets pass."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_input(spark, folder, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.keep_one(docs, words_each=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_input(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences that hold all documents."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
