"""The corpus operators over the tables of a folder, with production settings.

Every function takes (spark, folder) and reads ``documents.parquet``, ``labels.parquet``
or ``pages.parquet`` there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexsignal.llm import (exact_dedup, fingerprints, html_text, language_id, license_scan, mixing, ngram_join,
                           packing, quality, secret_scan, substring_dedup)
from hexsignal.llm.shared import fold_remainder
from hexsignal.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices found in each document."""
    return license_scan.license_labels(_read(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays among its exact copies."""
    return exact_dedup.duplicate_groups(_read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that also occur elsewhere."""
    left = substring_dedup.without_repeats(_read(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: A document counts as good from this score on.
GOOD = 0.3


def quality_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of ``docs``; a fifth of the labels is held out from learning, to measure the scores on."""
    held_out = fold_remainder(F.col("doc_id"), 5) == 0
    scores = quality.quality_scores(docs, labels, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return quality_labels(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, with their likeness."""
    return fingerprints.fingerprints(_read(spark, folder, "documents"))


def cycling_weights(sources: list) -> dict:
    """Weights 3, 1, 2, 3, 1, 2, ... for the sources in their order."""
    return {s: (3, 1, 2)[k % 3] for k, s in enumerate(sources)}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    docs = _read(spark, folder, "documents")
    return mixing.words_taken(docs, mixing.mixing_plan(docs, cycling_weights))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of 1024 tokens."""
    return packing.packed(_read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return ngram_join.near_duplicates(_read(spark, folder, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a third of them is held out from learning."""
    docs = _read(spark, folder, "documents")
    held_out = fold_remainder(F.col("doc_id"), 3) == 1
    found = language_id.languages(docs, language_id.language_model(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extracted(_read(spark, folder, "pages"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each form, where those stand, and where all findings stand."""
    found = F.col("findings")
    counts = [secret_scan.count_of(found, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.filter(found, lambda f: f["kind"] != "literal")
    return secret_scan.secrets(_read(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(found).alias("spans"))
