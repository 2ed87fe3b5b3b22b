"""Test that results and output files are unchanged when the first attempt of every Python task fails."""

import uuid
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from tallyfleet.llm import exact_dedup, jaccard, quality, queries, toxicity
from tallyfleet.llm.burst_trie import build_trie
from tallyfleet.llm.lexical_index import build_index
from tallyfleet.llm.lexical_search import search
from tallyfleet.llm.token_cache import resolve_tokenizer_path
from tallyfleet.llm.training_order import write_training_order
from tallyfleet.session import build_session
from tests.llm.corpus import to_multiset, random_text, table


def outcomes(spark, docs_dir: Path, out_dir: Path) -> dict:
    docs = spark.read.parquet(str(docs_dir))
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    quality_model = quality.train_quality_model(
        docs, labels, training=quality.TrainingConfig(epochs=1)
    )
    ranks_path = resolve_tokenizer_path(queries.BYTE_RANKS)
    index = write_training_order(
        docs,
        str(out_dir),
        ranks_path,
        queries.BYTE_END_ID,
        "a",
        64,
        sequences_per_shard=150,
    )
    toxicity_model = toxicity.train_toxicity_model(
        docs, labels.withColumnRenamed("quality", "toxic")
    )
    turns = docs.selectExpr(
        "doc_id div 3 AS conv_id", "doc_id AS turn", "'user' AS role", "text"
    )
    return {
        "index": to_multiset(index.drop("doc_ids")),
        "shards": [path.read_bytes() for path in sorted(out_dir.glob("*.bin"))],
        "scores": to_multiset(quality.score_documents(docs, quality_model)),
        "copies": to_multiset(exact_dedup.find_exact_duplicates(docs)),
        "near copies": to_multiset(jaccard.find_near_duplicates(docs)),
        "packing": to_multiset(queries.pack_corpus(docs)),
        "toxicity": to_multiset(
            toxicity.score_toxicity(docs, toxicity_model).selectExpr(
                "doc_id", "round(score, 3) AS score"
            )
        ),
        "trie": to_multiset(queries.build_trie_report(build_trie(turns, capacity=2))),
        "ranks": to_multiset(
            search(
                build_index(docs, shard_bytes=9000),
                docs.selectExpr("doc_id AS item_id", "text"),
                3,
            )
        ),
    }


def outcomes_despite_failures(docs_dir: Path, out_dir: Path, failures: Path) -> dict:
    """Run `outcomes` with injected task failures.

    Requires a separate process, since task retries for a local session can only be enabled at startup.
    """
    original_map_in_arrow = DataFrame.mapInArrow

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (failures / uuid.uuid4().hex).touch()
            raise OSError("a failure made up for the test")

    def flaky_map_in_arrow(df, func, schema):
        def run(batches):
            # Even partitions fail mid-task; odd partitions fail after all side effects have completed.
            if TaskContext.get().partitionId() % 2 == 0:
                return func(fail_first_attempt(batches))
            return fail_first_attempt(func(batches))

        return original_map_in_arrow(df, run, schema)

    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{out_dir}-shared",
    }
    with build_session("local[4,2]", conf) as spark, patch.object(
        DataFrame, "mapInArrow", flaky_map_in_arrow
    ):
        spark.sparkContext.setLogLevel("OFF")
        return outcomes(spark, docs_dir, out_dir)


def test_task_retries_are_idempotent(spark, tmp_path):
    rows = [
        (doc_id, random_text(doc_id % 30, 100) + " and more" * (doc_id >= 40))
        for doc_id in range(50)
    ]
    docs_dir = tmp_path / "documents"
    failures = tmp_path / "failures"
    table(spark, rows, partitions=2).write.parquet(str(docs_dir))
    failures.mkdir()
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retried_run = pool.submit(
            outcomes_despite_failures, docs_dir, tmp_path / "disturbed", failures
        )
        assert (
            outcomes(spark, docs_dir, tmp_path / "undisturbed") == retried_run.result()
        )
    assert len(list(failures.iterdir())) > 15
    assert list((tmp_path / "disturbed").glob(".unfinished-*"))
