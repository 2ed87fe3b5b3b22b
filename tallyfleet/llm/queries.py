"""Corpus jobs. Each applies one operator to a full table in a data directory and reports results for every row.

Large outputs are summarised as checksums and digests so that runs can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.llm import (
    bpe,
    exact_dedup,
    jaccard,
    packing,
    pii,
    quality,
    secret_scan,
    sharding,
    top_k,
    toxicity,
)
from tallyfleet.llm.burst_trie import Trie, build_trie, compute_ending_digests
from tallyfleet.llm.documents import text_or_empty
from tallyfleet.llm.lexical_index import build_index
from tallyfleet.llm.lexical_search import search
from tallyfleet.llm.token_cache import resolve_tokenizer_path
from tallyfleet.llm.toxicity_files import load_model, save_model
from tallyfleet.llm.training_order import write_training_order
from tallyfleet.operators.joins import shuffle_join
from tallyfleet.sources.folders import is_file, new_shared_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_END_ID = 50256
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
PACKED_LENGTH = 4096


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on `docs` using the labels in `data_dir`, excluding the holdout set."""
    return quality.train_quality_model(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 4,096 word-level tokens and return each piece's position."""
    return packing.pack_documents(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        PACKED_LENGTH,
        WORD_END_ID,
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: str = "0",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary shards of token ids, in a random order seeded by `key`, and return the index."""
    out_dir = out_dir or new_shared_path(spark, "training-order")
    ranks_path = resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return write_training_order(
        read(spark, data_dir), out_dir, ranks_path, BYTE_END_ID, key
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the strict formats, and all spans sorted by kind and start."""
    docs = read(spark, data_dir)
    doc_spans = pii.spans_per_document(docs, pii.find_pii(docs))
    kinds = F.lit([*pii.BASE_KINDS, *(f"{kind}_like" for kind in pii.BASE_KINDS)])

    def add_sort_key(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(F.array_position(kinds, span["kind"]).alias("kind_no"), *fields)

    return _build_span_report(
        doc_spans.withColumn("spans", F.sort_array(F.transform("spans", add_sort_key))),
        pii.BASE_KINDS,
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the three base kinds, and all spans sorted by start."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _build_span_report(secret_scan.find_secrets(read(spark, data_dir)), kinds)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return the sequence and offset of every document piece."""
    return pack_corpus(read(spark, data_dir), tokenizer_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read(spark, data_dir)
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int")
    scores = quality.score_documents(docs, fit_quality_model(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top k embeddings by inner product for each embedding whose id is a multiple of `query_every`."""
    vectors = read(spark, data_dir, "embeddings")
    return top_k.top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of its token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return bpe.encode_documents(
        read(spark, data_dir), ranks_path, offsets=False, decode=True
    ).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot using the `rows` balancing rule: shard row counts differ by at most one.

    grown_shard, the shard a document's key alone would map to in a larger hash ring, is null because with bounded
    loads the assignment also depends on the other documents.
    """
    text = text_or_empty()
    size = F.octet_length(text).cast("long") + 1
    doc_metadata = read(spark, data_dir).select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(doc_metadata, sharding.Ring.of(n_shards)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report how many documents have identical text and which one deduplication keeps."""
    return exact_dedup.find_exact_duplicates(read(spark, data_dir)).drop(
        "row_key", "n_chunks"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linked by at least 80% Jaccard similarity on 5-word shingles."""
    return jaccard.find_near_duplicates(read(spark, data_dir)).drop("row_key")


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag.

    If `model_file` is set, the first run saves its model there. Later runs on any dataset load it and need no labels.
    """
    docs = read(spark, data_dir)
    if model_file and is_file(spark, model_file):
        model = load_model(spark, model_file)
    else:
        model = toxicity.train_toxicity_model(
            docs, read(spark, data_dir, "labels").filter(~is_held_out())
        )
        if model_file:
            save_model(spark, model, model_file)
    predicted = (F.col("score") >= toxicity.TOXIC_SCORE).cast("int")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix with its conversation count, branching and prefix-sharing savings."""
    return build_trie_report(build_trie(read(spark, data_dir, "conversations")))


def ranked_documents(
    spark: SparkSession, data_dir: str, k: int = 20, out_dir: str | None = None
) -> DataFrame:
    """Return the top k documents by BM25 for each benchmark item. The corpus index is stored in `out_dir`."""
    return search(
        build_index(read(spark, data_dir), out_dir),
        read(spark, data_dir, "benchmark"),
        k,
    )


def build_trie_report(trie: Trie) -> DataFrame:
    """Return trie nodes keyed by minimum conversation id and depth, with a digest of the conversations ending there."""
    nodes = shuffle_join(
        trie.nodes, compute_ending_digests(trie.endings), ["node_id"], "left"
    )
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    return nodes.withColumn("ends_sha256", digest).drop(
        "node_id", "parent_id", "turn_id"
    )


def _build_span_report(doc_spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Summarise (doc_id, spans) as a count for each of `kinds`, a digest of their spans, and all spans as a string."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    counts = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    )
    digest = F.sha2(format_spans(filter_spans(*kinds)), 256)
    return doc_spans.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
