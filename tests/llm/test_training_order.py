"""Test that shards contain every token exactly once, in the order set by the key, regardless of input partitioning."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfleet.llm.feistel import FeistelPermutation
from tallyfleet.llm.token_cache import resolve_tokenizer_path
from tallyfleet.llm.training_order import (
    read_layout,
    read_sequences,
    write_training_order,
)
from tallyfleet.session import setting
from tallyfleet.sources.folders import glob_names, get_shared_dir
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpus import edge_case_rows, random_text, table

RANKS, END = "byte_bpe_50k.tiktoken", 50256


def write(docs, out_dir, key="a", end_id=END, waves=2):
    return write_training_order(
        docs, str(out_dir), resolve_tokenizer_path(RANKS), end_id, key, 64, 300, waves
    )


def read_token_stream(out_dir) -> list[int]:
    """Read the tokens from the shards and restore document order."""
    layout = read_layout(str(out_dir))
    sequences = np.stack(list(read_sequences(str(out_dir))))
    return (
        sequences[layout.permutation().forward(np.arange(layout.n_sequences))]
        .ravel()[: layout.n_tokens]
        .tolist()
    )


def shard_bytes(out_dir) -> list[bytes]:
    return [path.read_bytes() for path in sorted(out_dir.glob("*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    permuted = permutation.forward(np.arange(size))
    assert sorted(permuted) == list(range(size))
    assert permutation.inverse(permuted).tolist() == list(range(size))


def test_permutations_are_uncorrelated_across_keys_and_support_large_domains():
    indices = np.arange(5000)
    orders = [
        indices,
        *(FeistelPermutation(5000, key).forward(indices) for key in "ab"),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.05
    large_permutation = FeistelPermutation(10**15, "a")
    assert (
        large_permutation.inverse(large_permutation.forward(indices)) == indices
    ).all()
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([-1]))


def test_shards_round_trip_in_doc_id_order_and_reads_can_resume(spark, tmp_path):
    rows = [(doc_id, random_text(doc_id, doc_id * 7 % 300)) for doc_id in range(90)]
    index = write(table(spark, rows[::-1]), tmp_path).orderBy("slot").collect()
    token_doc_ids = [
        doc_id
        for doc_id, text in rows
        for _ in range(len(reference_token_ids(text, RANKS)) + 1)
    ]
    assert read_token_stream(tmp_path) == [
        token for _, text in rows for token in (*reference_token_ids(text, RANKS), END)
    ]

    shards = shard_bytes(tmp_path)
    sequences = [sequence.tobytes() for sequence in read_sequences(str(tmp_path))]
    assert len(shards) > 1 and {len(shard) for shard in shards[:-1]} == {300 * 64 * 2}
    assert [entry.slot for entry in index] == list(range(len(sequences)))
    for entry, sequence in zip(index, sequences):
        assert (
            shards[entry.shard][entry.byte_offset :][:128] == sequence
            and zlib.crc32(sequence) == entry.crc32
        )
        assert entry.doc_ids == list(
            dict.fromkeys(token_doc_ids[entry.sequence_no * 64 :][:64])
        )
    assert [
        sequence.tobytes() for sequence in read_sequences(str(tmp_path), 299)
    ] == sequences[299:]
    assert spark.read.parquet(f"{tmp_path}/index").count() == len(index)


def test_writes_all_edge_case_rows_deterministically_per_key(spark, tmp_path):
    write(table(spark, edge_case_rows()), tmp_path / "one")
    write(table(spark, edge_case_rows()[::-1], partitions=1), tmp_path / "same")
    write(table(spark, edge_case_rows()), tmp_path / "other", key="b")
    assert (
        shard_bytes(tmp_path / "one")
        == shard_bytes(tmp_path / "same")
        != shard_bytes(tmp_path / "other")
    )
    stream = np.array(read_token_stream(tmp_path / "one"))
    documents = [
        ids[:-1].tolist()
        for ids in np.split(stream, np.flatnonzero(stream == END)[:-1] + 1)
    ]
    assert sorted(documents) == sorted(
        reference_token_ids(text or "", RANKS) for _, text in edge_case_rows()
    )


def test_output_is_independent_of_waves_and_partitions_and_temp_tables_are_removed(
    spark, tmp_path
):
    docs = table(spark, [(doc_id, random_text(doc_id, 900)) for doc_id in range(70)])
    temp_glob = f"{get_shared_dir(spark)}/*/*"
    before = set(glob_names(spark, temp_glob))
    three_wave_index = write(docs, tmp_path / "3", waves=3).orderBy("slot").collect()
    with setting(spark, "spark.sql.shuffle.partitions", 2):
        one_wave_index = write(docs, tmp_path / "1", waves=1).orderBy("slot").collect()
    assert one_wave_index == three_wave_index and one_wave_index[-1].shard >= 3
    assert shard_bytes(tmp_path / "1") == shard_bytes(tmp_path / "3")
    assert set(glob_names(spark, temp_glob)) == before


def test_documents_are_read_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    write(
        table(spark, [(doc_id, "a text") for doc_id in range(9)]).withColumn(
            "text", counting_udf("text")
        ),
        tmp_path,
    )
    assert read_count.value == 9


def test_large_token_ids_use_four_bytes_and_completed_output_is_not_overwritten(
    spark, tmp_path
):
    write(table(spark, [(1, None)]), tmp_path, end_id=70_000)
    assert read_token_stream(tmp_path) == [70_000]
    with pytest.raises(ValueError, match="already"):
        write(table(spark, [(1, None)]), tmp_path)


def test_interrupted_run_can_be_retried_only_with_same_inputs(spark, tmp_path):
    docs = table(spark, [(doc_id, random_text(doc_id, 50)) for doc_id in range(9)])
    n_sequences = write(docs, tmp_path).count()
    shards = shard_bytes(tmp_path)
    (tmp_path / "layout.json").unlink()
    with pytest.raises(ValueError, match="begun with other"):
        write(docs, tmp_path, key="b")
    with pytest.raises(ValueError, match="begun with other"):
        write(docs.withColumn("doc_id", 8 - F.col("doc_id")), tmp_path)
    write(docs, tmp_path)
    assert shard_bytes(tmp_path) == shards
    assert (
        spark.read.parquet(f"{tmp_path}/index").count()
        == read_layout(str(tmp_path)).n_sequences
        == n_sequences
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write(table(spark, []), tmp_path).count() == 0
    assert list(read_sequences(str(tmp_path))) == []
