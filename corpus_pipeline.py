"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is written and
read again as the next stage's documents. All stages but the last return the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexsignal.llm import exact_dedup, mixing, ngram_join, packing
from hexsignal.llm.queries import cycling_weights, quality_labels
from hexsignal.llm.shared import written
from hexsignal.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's labels, does not reject."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    rejected = written(quality_labels(docs, labels).where("predicted = 0").select("doc_id"))
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of exact copies."""
    return exact_dedup.without_duplicates(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, by shingles of five words and a similarity of 0.8."""
    return ngram_join.one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents sampled and repeated so that sources meet their weights."""
    mixed = mixing.mixed_documents(docs, mixing.mixing_plan(docs, cycling_weights))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packing.packed(docs)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", unlike_documents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
