"""Tests that a stateful stream's driver load scales with data volume, not with file or state partition counts."""

from tallyfleet.agent.connectors import SourceReader
from tallyfleet.agent.extras import ParquetQueueSource
from tallyfleet.sources.inputs import read_stream
from tallyfleet.streaming.stateful import StatefulJob
from tests.made_up import add_file, at, messages
from tests.scans import new_session_with_conf


def test_small_files_are_batched_up_to_byte_limit(spark, tmp_path):
    for second in range(5):
        add_file(tmp_path, "envelopes", [(second, 1, at(second), "{}")])
    source = ParquetQueueSource(f"{tmp_path}/envelopes.parquet")
    byte_limit = 3 * max(part.n_bytes for part in source.parts()) + 1
    reader = SourceReader(
        source, f"{tmp_path}/journal", max_parts=1, fill_bytes=byte_limit
    )
    offsets = [reader.initialOffset(), reader.latestOffset(), reader.latestOffset()]
    pending_timestamps = [
        [part.value[1] for part in reader.partitions(*offset_range)]
        for offset_range in zip(offsets, offsets[1:])
    ]
    assert pending_timestamps == [[at(3).timestamp() * 1e6] * 3, [None] * 2]


def test_batch_is_written_with_at_most_one_task_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    batch_stats = []

    class DeduplicationJob(StatefulJob):
        def flows(self, stream):
            return {"unique": stream.dropDuplicates()}

        def store(self, batch_id, unique):
            batch_stats.append((unique.rdd.getNumPartitions(), unique.count()))

        def result(self):
            return batch_stats

    add_file(tmp_path, "envelopes", messages(*"abc") * 2)
    session = new_session_with_conf(spark, shuffle_partitions=num_cores + 3)
    assert DeduplicationJob(session, f"{tmp_path}/out").run(
        read_stream(session, str(tmp_path), "envelopes")
    ) == [(num_cores, 3)]
