"""Tests that losing shuffle output during every job leaves results and output files unchanged."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from tallyfleet.llm import queries, toxicity
from tallyfleet.llm.burst_trie import build_trie
from tallyfleet.llm.lexical_index import build_index
from tallyfleet.llm.lexical_search import search
from tallyfleet.llm.token_cache import resolve_tokenizer_path
from tallyfleet.llm.training_order import write_training_order
from tests.cluster import losing_shuffles, with_retries
from tests.llm.corpus import to_multiset, random_text, table


def outcomes(spark, docs_dir: Path, out_dir: Path) -> dict:
    docs = spark.read.parquet(str(docs_dir))
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_RANKS)
    index = write_training_order(
        docs,
        str(out_dir),
        tokenizer_path,
        queries.BYTE_END_ID,
        "a",
        64,
        sequences_per_shard=150,
    )
    model = toxicity.train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id >= 40) AS toxic")
    )
    turns = docs.selectExpr(
        "doc_id div 3 AS conv_id", "doc_id AS turn", "'user' AS role", "text"
    )
    return {
        "index": to_multiset(index.drop("doc_ids")),
        "shards": [path.read_bytes() for path in sorted(out_dir.glob("*.bin"))],
        "toxicity": to_multiset(
            toxicity.score_toxicity(docs, model).selectExpr(
                "doc_id", "round(score, 2) AS score"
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


def outcomes_despite_losses(
    spark, docs_dir: Path, out_dir: Path
) -> tuple[dict, list[int]]:
    with losing_shuffles(spark) as retried_stages:
        return outcomes(spark, docs_dir, out_dir), retried_stages


def test_stage_retries_do_not_change_results(spark, tmp_path):
    # The texts, including the insult, are synthetic test data. They are also used as chat turns.
    rows = [
        (doc_id, random_text(doc_id % 30, 100) + " you idiot" * (doc_id >= 40))
        for doc_id in range(50)
    ]
    docs_dir = tmp_path / "documents"
    table(spark, rows, partitions=2).write.parquet(str(docs_dir))
    with ThreadPoolExecutor(1) as pool:
        args = (
            outcomes_despite_losses,
            tmp_path / "shared",
            docs_dir,
            tmp_path / "disturbed",
        )
        future = pool.submit(with_retries, *args)
        expected = outcomes(spark, docs_dir, tmp_path / "undisturbed")
    actual, retried_stages = future.result()
    assert actual == expected and len(retried_stages) >= 3
