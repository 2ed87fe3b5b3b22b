"""Exact deduplication that compares chunk recipes instead of full texts.

Each text is split into content-defined chunks, and its recipe is the ordered list of chunk ids. The chunks are
deduplicated by content to verify that no ids collide, so equal recipes guarantee equal texts. Only this collision check
shuffles text: once, in small rows, and after map-side deduplication. Aggregations and joins shuffle only the recipes,
which are about 1% of the size.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.arrays import Ragged
from tallyfleet.llm.chunking import Chunker
from tallyfleet.llm.documents import (
    ROW_KEY_TYPE,
    Columns,
    filter_by_row_keys,
    map_texts,
    row_key,
    text_or_empty,
)
from tallyfleet.llm.totals import with_group_totals
from tallyfleet.sources.folders import materialize

_DIGEST_BYTES = 32


def find_exact_duplicates(
    docs: DataFrame, chunker: Chunker = Chunker(), id_bytes: int = 12
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256, n_chunks and row_key for each input row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per duplicate group is kept: the one
    with the largest doc_id, where null sorts lowest. Identical rows all count toward group_size. Empty input returns
    no rows.
    """
    id_bytes = find_collision_free_id_bytes(docs, chunker, id_bytes)
    recipes = materialize(
        build_chunk_recipes(docs, chunker, id_bytes).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    sort_key = F.struct(F.col("row_key.doc_id").alias("doc_id"), "row_no")
    grouped = with_group_totals(
        recipes,
        ["recipe"],
        "row_no",
        keeper=(F.max, sort_key),
        group_size=(F.sum, F.lit(1)),
    )
    return grouped.select(
        "row_key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("keeper.row_no")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        (F.octet_length("recipe") / id_bytes).cast("long").alias("n_chunks"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Deduplicate documents by text, preserving all columns of each kept row."""
    return filter_by_row_keys(docs, find_exact_duplicates(docs, chunker).filter("kept"))


def distinct_chunks(docs: DataFrame, chunker: Chunker, id_bytes: int) -> DataFrame:
    """Return each distinct chunk as chunk_id and `chunk` bytes. The texts can be rebuilt from these and the recipes."""

    def extract_chunks(_: pa.RecordBatch, texts: Ragged) -> Columns:
        chunks = list(
            dict.fromkeys(
                chunk for text_chunks in chunker.split(texts) for chunk in text_chunks
            )
        )
        return [_chunk_id(chunk, id_bytes) for chunk in chunks], chunks

    return map_texts(
        docs.select(text_or_empty().alias("text")),
        extract_chunks,
        "chunk_id binary, chunk binary",
    ).distinct()


def find_collision_free_id_bytes(
    docs: DataFrame, chunker: Chunker, id_bytes: int
) -> int:
    """Double `id_bytes` until no chunk ids collide, and return it capped at the digest size."""
    while (
        distinct_chunks(docs, chunker, id_bytes)
        .groupBy("chunk_id")
        .count()
        .filter("count > 1")
        .count()
    ):
        if id_bytes >= _DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        id_bytes *= 2
    return min(id_bytes, _DIGEST_BYTES)


def build_chunk_recipes(docs: DataFrame, chunker: Chunker, id_bytes: int) -> DataFrame:
    """Return row_key, `recipe` (the concatenated chunk ids) and the text's sha256 for each input row."""

    def compute_recipes(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        recipes = [
            b"".join(_chunk_id(chunk, id_bytes) for chunk in chunks)
            for chunks in chunker.split(texts)
        ]
        return (
            batch["row_key"],
            recipes,
            [hashlib.sha256(text).digest() for text in texts.rows()],
        )

    keyed_texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    return map_texts(
        keyed_texts,
        compute_recipes,
        f"row_key {ROW_KEY_TYPE}, recipe binary, sha256 binary",
    )


def _chunk_id(chunk: bytes, id_bytes: int) -> bytes:
    return hashlib.sha256(chunk).digest()[:id_bytes]
