"""Tests that each pipeline stage is applied to the previous stage's output. All documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyfleet.sources.folders import materialize
from tests.llm.corpus import edge_case_rows, random_text, table
from tests.llm.test_packing import count_valid_sequences
from tests.llm.test_quality import example, make_labels_df


def write_input_dir(spark, input_dir, rows, labels) -> str:
    table(spark, rows).withColumn("n_chars", F.length("text")).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    make_labels_df(spark, labels).write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, tmp_path):
    rows = [(doc_id, example(doc_id)[0]) for doc_id in range(200)]
    injected_rows = [
        (1001, random_text(1, 40)),
        (1002, random_text(2, 40) + " tail"),
        (1003, random_text(1003, 40) + " me@example.com"),
    ]
    input_dir = write_input_dir(
        spark,
        tmp_path,
        rows + injected_rows,
        [(doc_id, example(doc_id)[1]) for doc_id in range(150)],
    )
    expected_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id % 4 and doc_id != 1
    ]
    expected_rows += [injected_rows[0], (1003, random_text(1003, 40) + " <EMAIL>")]
    assert (
        count_valid_sequences(
            corpus_pipeline.run(spark, input_dir).collect(), expected_rows, 4096
        )
        > 1
    )


@pytest.mark.parametrize(
    "rows, counts",
    [(edge_case_rows(), [14, 9, 9, 9]), ([], [0, 0, 0, 0])],
    ids=["odd", "empty"],
)
def test_stages_preserve_input_schema(spark, tmp_path, rows, counts):
    input_dir = write_input_dir(spark, tmp_path, rows, [])
    docs = input_docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    for (_, stage), count in zip(corpus_pipeline.STAGES, counts):
        docs = materialize(stage(spark, docs, input_dir))
        assert (docs.dtypes, docs.count()) == (input_docs.dtypes, count)
    placements = corpus_pipeline.pack_sequences(spark, docs, input_dir).collect()
    count_valid_sequences(placements, docs.select("doc_id", "text").collect(), 4096)
