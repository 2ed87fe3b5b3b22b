"""Corpus pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage is a function of (spark, docs, sf_dir), where sf_dir is the data directory. Every stage except the last
preserves its input columns. The cheap filter runs first. Redaction runs after deduplication so that texts differing
only in PII are compared in their original form.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.llm import exact_dedup, jaccard, pii, quality, queries
from tallyfleet.sources.folders import new_shared_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by a classifier trained on the labels in `sf_dir`, or all if there are no labels.

    Texts are scored in full, and those that are null or contain no words are dropped. Duplicate rows are kept or
    dropped together. Empty input returns an empty result.
    """
    return quality.drop_low_quality(docs, queries.fit_quality_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest doc_id. Null and empty texts compare equal.

    Texts are compared in full regardless of length, and duplicate rows collapse to one. Empty input returns an empty
    result.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate cluster. Texts without words never match.

    Texts are compared in full regardless of length, and duplicate rows collapse to one. Empty input returns an empty
    result.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute n_chars where the text changed.

    Null and empty texts are unchanged, long texts are scanned in full, and all rows are kept, including duplicates.
    Empty input returns an empty result.
    """
    return pii.redact(
        docs,
        pii.find_pii(docs),
        {"n_chars": F.length} if "n_chars" in docs.columns else {},
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its sequence and offset.

    A null or empty text yields one chunk containing only the EOS token, a long text yields several chunks, and
    duplicate rows each get their own chunks. Empty input returns an empty result.
    """
    return queries.pack_corpus(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory for the next."""
    docs = queries.read(spark, sf_dir)
    for name, stage in STAGES:
        path = new_shared_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
