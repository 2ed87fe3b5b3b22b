"""Test the corpus jobs on the sample tables against SQL, brute-force references and held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyfleet.cli import main
from tallyfleet.jobs import get_module_jobs
from tallyfleet.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpus import to_multiset
from tests.llm.test_packing import count_valid_sequences
from tests.llm.test_sharding import assert_balanced_and_gapless


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def rows(folder) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]


def sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.ranked_documents, queries_sql.RANKED_DOCUMENTS),
    ],
    ids=["exact_duplicates", "nearest_vectors", "ranked_documents"],
)
def test_job_matches_reference_sql(spark, folder, job, sql):
    conn = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        conn.register(table, pq.read_table(f"{folder}/{table}.parquet"))
    actual_df = job(spark, folder)
    expected = conn.sql(sql)
    assert actual_df.columns == expected.columns and to_multiset(actual_df) == Counter(
        expected.fetchall()
    )


@pytest.mark.parametrize(
    "job, find, kinds",
    [
        (
            queries.personal_data,
            brute_force.personal_spans,
            ("email", "ip", "card", "phone"),
        ),
        (queries.secrets, brute_force.secret_spans, ("assign", "access", "hex")),
    ],
)
def test_span_report_counts_and_digests_match_brute_force(
    spark, folder, rows, job, find, kinds
):
    def build_report(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in kinds),
            sha256(serialized.encode()),
            serialized,
        )

    assert to_multiset(job(spark, folder)) == Counter(
        (doc_id, *build_report(find(text))) for doc_id, text in rows
    )


def test_token_round_trip(spark, folder, rows):
    encoded = (
        (doc_id, text, brute_force.reference_token_ids(text, queries.BYTE_RANKS))
        for doc_id, text in rows
    )
    expected = [
        (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(text.encode()))
        for doc_id, text, ids in encoded
    ]
    assert to_multiset(queries.token_round_trip(spark, folder)) == Counter(expected)


def test_training_shards_contain_all_tokens_and_documents(spark, folder, rows):
    index = queries.training_shards(spark, folder).collect()
    n_tokens = sum(
        len(brute_force.reference_token_ids(text, queries.BYTE_RANKS)) + 1
        for _, text in rows
    )
    assert sum(entry.n_tokens for entry in index) == n_tokens
    assert {doc_id for entry in index for doc_id in entry.doc_ids} == {
        doc_id for doc_id, _ in rows
    }


def test_packed_sequence_count_is_near_optimal(spark, folder, rows):
    chunks = queries.packed_sequences(spark, folder).collect()
    assert (
        count_valid_sequences(chunks, rows, 4096)
        <= sum(chunk.length for chunk in chunks) // 4096 + 2
    )


def test_quality_model_predicts_held_out_labels(spark, folder):
    scored = (
        queries.quality_scores(spark, folder)
        .join(queries.read(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    confusion = Counter((row.quality, row.predicted) for row in scored if row.held_out)
    assert confusion[1, 0] == 0 and confusion[0, 0] >= 9 * confusion[0, 1]


def test_held_out_labels_do_not_leak_into_training(spark, folder, tmp_path):
    labels = queries.read(spark, folder, "labels")
    flipped = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read(spark, folder)
    models = [
        queries.fit_quality_model(docs, labels_dir)
        for labels_dir in (folder, str(tmp_path))
    ]
    assert (models[0].weights == models[1].weights).all()


def test_document_shards(spark, folder, rows):
    assignments = queries.document_shards(spark, folder).collect()
    assert_balanced_and_gapless(assignments, 16)
    expected = {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in rows
    }
    assert {row[:4] for row in assignments} == expected


def test_near_duplicates(spark, folder, rows):
    actual = to_multiset(
        queries.near_duplicates(spark, folder), "doc_id", "n_shingles", "component_id"
    )
    assert actual == Counter(brute_force.near_duplicates(rows))


def test_cli_exposes_all_jobs(spark, folder, tmp_path):
    assert len(get_module_jobs(queries)) == 13
    main(
        ["nearest_vectors", folder, "--k", "1", "--result", f"{tmp_path}/out"],
        get_module_jobs(queries),
    )
    assert set(to_multiset(spark.read.parquet(f"{tmp_path}/out"), "rank")) == {(1,)}
