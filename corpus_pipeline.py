"""From raw documents to packed training sequences.

Four stages, each written as a table and read again by the next: quality rules, one
document of each group of near duplicates, pseudonyms for personal data, and packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm.packing import pack_documents
from eventflow.llm.pseudonyms import pseudonym_key, replace_personal_data
from eventflow.llm.quality import keep_good, train_classifier
from eventflow.llm.scratch import written
from eventflow.llm.similar import keep_one_of_each
from eventflow.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return keep_good(docs, train_classifier(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 0.8 of its runs of five words."""
    return keep_one_of_each(docs)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with pseudonyms for personal data."""
    return replace_personal_data(docs, pseudonym_key(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("personal_data", private_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
