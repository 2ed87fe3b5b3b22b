"""Custom source and sink interfaces for the streaming agent, and the Spark data source that runs them.

A plugin only defines what to read or how to write. This module handles the offsets, replays, commits and aborts needed
for exactly-once processing. Plugins are shipped to Python processes on the driver and executors, so they must be
picklable. The job directory must be accessible to PyArrow, on a file system with atomic directory renames.
"""

import base64
import json
import pickle
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, count, takewhile
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamArrowWriter,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.session import active, add_package_to_worker_path
from tallyfleet.sources.inputs import Intake
from tallyfleet.sources.schemas import TABLE_SCHEMAS

MESSAGE_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "agent_id": pa.int64(),
        "published_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
    }
)

DELIVERY_SCHEMA = """
    agent_id BIGINT, measurement STRING, collected_at TIMESTAMP, output_name STRING, message_ids ARRAY<BIGINT>,
    record_count BIGINT, node_name STRING, node_ip STRING, settings MAP<STRING, STRING>, body STRING
"""


class SourcePartition(NamedTuple):
    """An immutable set of messages read by a single task.

    When known, `earliest_us` is the minimum published_at and `n_bytes` is the uncompressed size.
    """

    name: str
    earliest_us: int | None = None
    n_bytes: int | None = None


class StreamSource(ABC):
    """Base class for plugins that supply an input's messages."""

    @abstractmethod
    def parts(self) -> Iterable[SourcePartition]:
        """List the available partitions, oldest first. Partitions that were already read may be omitted."""

    @abstractmethod
    def read(self, name: str) -> Iterable[pa.RecordBatch]:
        """Read one partition as `MESSAGE_SCHEMA` batches. Runs on an executor, and reruns on micro-batch replay."""

    def collect(self, message: Column) -> Column:
        """Return the body to send, or null to skip. `message` also has node_name, node_ip and its input's settings."""
        return message["body"]


class StreamSink(ABC):
    """Base class for plugins that store `DELIVERY_SCHEMA` rows, which include agent identity and output settings."""

    @abstractmethod
    def write(self, deliveries: Iterator[pa.RecordBatch], file: pa.NativeFile) -> None:
        """Write a task's deliveries to an open file. `deliveries` is never empty."""

    @abstractmethod
    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the deliveries from all files under `path`, recursively."""


def read_source(
    spark: SparkSession,
    source: StreamSource,
    journal_dir: str,
    max_parts: int,
    fill_bytes: int = 0,
) -> DataFrame:
    """Stream a source at `max_parts` partitions per micro-batch, or more if their total size is below `fill_bytes`.

    The journal in `journal_dir` maps each offset to its partitions. While there is a backlog, `waiting_from_us` is the
    earliest timestamp in the pending partitions; event time must not advance past it.
    """
    with _plugin_options(spark, source) as options:
        return spark.readStream.load(
            journal_dir, **options, max_parts=max_parts, fill_bytes=fill_bytes
        )


def write_sink(
    deliveries: DataFrame, sink: StreamSink, path: str, checkpoint: str, intake: Intake
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch to its own subdirectory, atomically and exactly once."""
    with _plugin_options(deliveries.sparkSession, sink) as options:
        writer = deliveries.writeStream.trigger(**intake.trigger())
        return writer.start(path, checkpointLocation=checkpoint, **options)


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a URI or local path to a PyArrow file system and the path within it."""
    return FileSystem.from_uri(path if ":/" in path else Path(path).absolute())


@contextmanager
def _plugin_options(
    spark: SparkSession, plugin: StreamSource | StreamSink
) -> Iterator[dict[str, str]]:
    """Yield a plugin's data source options. Spark resolves formats in the thread's active session, not the stream's."""
    add_package_to_worker_path(spark)
    with active(spark):
        spark.dataSource.register(PluginDataSource)
        yield {
            "format": PluginDataSource.name(),
            "plugin": base64.b64encode(cloudpickle.dumps(plugin)).decode(),
        }


class PluginDataSource(DataSource):
    """Spark data source that runs the plugin serialized in its options."""

    @classmethod
    def name(cls) -> str:
        return "tallyfleet_plugin"

    def schema(self) -> str:
        return f"{TABLE_SCHEMAS['envelopes']}, waiting_from_us BIGINT"

    def streamReader(self, schema) -> "SourceReader":
        limits = [int(self.options[name]) for name in ("max_parts", "fill_bytes")]
        return SourceReader(self._plugin(), self.options["path"], *limits)

    def streamWriter(self, schema, overwrite: bool) -> "SinkWriter":
        return SinkWriter(self._plugin(), self.options["path"])

    def _plugin(self):
        return pickle.loads(base64.b64decode(self.options["plugin"]))


class SourceReader(DataSourceStreamReader):
    """Stream reader backed by a write-ahead journal.

    An offset is a count of journal entries. Each entry lists partitions and is written before its offset is reported.
    """

    def __init__(
        self,
        source: StreamSource,
        journal_dir: str,
        max_parts: int,
        fill_bytes: int = 0,
    ):
        self.source = source
        self.max_parts = max_parts
        self.fill_bytes = fill_bytes
        self.files, self.journal = locate(journal_dir)

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        new_parts = [
            part for part in self.source.parts() if part.name not in self._entry_of_part
        ]
        new_parts.sort(
            key=lambda part: (part.earliest_us is not None, part.earliest_us or 0)
        )
        n_entries = next(reversed(self._entry_of_part.values()), -1) + 1
        if not new_parts:
            return {"entries": n_entries}
        cumulative_sizes = accumulate(
            self.fill_bytes if part.n_bytes is None else part.n_bytes
            for part in new_parts
        )
        n_parts = max(
            self.max_parts, sum(size < self.fill_bytes for size in cumulative_sizes)
        )
        names = list(dict.fromkeys(part.name for part in new_parts[:n_parts]))
        backlog_times = (
            part.earliest_us
            for part in new_parts[n_parts:]
            if part.earliest_us is not None
        )
        temp_path = f"{self.journal}/_{uuid.uuid4().hex}"
        self.files.create_dir(self.journal)
        with self.files.open_output_stream(temp_path) as entry_file:
            entry_file.write(
                json.dumps(
                    {"parts": names, "waiting_from_us": next(backlog_times, None)}
                ).encode()
            )
        self.files.move(temp_path, f"{self.journal}/{n_entries}")
        self._entry_of_part.update(dict.fromkeys(names, n_entries))
        return {"entries": n_entries + 1}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        entries = map(self._entry, range(start["entries"], end["entries"]))
        return [
            InputPartition((name, entry["waiting_from_us"]))
            for entry in entries
            for name in entry["parts"]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        name, waiting_from_us = partition.value
        for batch in self.source.read(name):
            backlog_col = pa.repeat(pa.scalar(waiting_from_us, pa.int64()), len(batch))
            yield batch.select(MESSAGE_SCHEMA.names).cast(MESSAGE_SCHEMA).append_column(
                "waiting_from_us", backlog_col
            )

    @cached_property
    def _entry_of_part(self) -> dict[str, int]:
        entry_ids = takewhile(
            lambda entry_id: _exists(self.files, f"{self.journal}/{entry_id}"), count()
        )
        return {
            name: entry_id
            for entry_id in entry_ids
            for name in self._entry(entry_id)["parts"]
        }

    def _entry(self, entry_id: int) -> dict:
        with self.files.open_input_stream(f"{self.journal}/{entry_id}") as entry_file:
            return json.loads(entry_file.read())


@dataclass
class FileCommitMessage(WriterCommitMessage):
    """Commit message holding the name of a task's file, or None if the task had no deliveries."""

    name: str | None


class SinkWriter(DataSourceStreamArrowWriter):
    """Stream writer that stages task output in a hidden directory.

    A commit publishes the files of successful task attempts, unless the batch is already committed.
    """

    def __init__(self, sink: StreamSink, path: str):
        self.sink = sink
        self.files, self.folder = locate(path)
        self.hidden = f"{self.folder}/_unfinished"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileCommitMessage:
        batches = (batch for batch in iterator if len(batch))
        if (first_batch := next(batches, None)) is None:
            return FileCommitMessage(None)
        name = f"part-{uuid.uuid4().hex}"
        self.files.create_dir(self.hidden)
        file = self.files.open_output_stream(f"{self.hidden}/{name}", buffer_size=2**20)
        try:
            with file:
                self.sink.write(chain([first_batch], batches), file)
        except BaseException:
            self.files.delete_file(f"{self.hidden}/{name}")
            raise
        return FileCommitMessage(name)

    def commit(self, messages: list[FileCommitMessage], batchId: int) -> None:
        batch_dir = f"{self.folder}/batch-{batchId:010}"
        staging_dir = f"{self.hidden}/{uuid.uuid4().hex}"
        if _exists(self.files, batch_dir):
            self.abort(messages, batchId)
        elif names := _file_names(messages):
            self.files.create_dir(staging_dir)
            for name in names:
                self.files.move(f"{self.hidden}/{name}", f"{staging_dir}/{name}")
            self.files.move(staging_dir, batch_dir)

    def abort(self, messages: list[FileCommitMessage | None], batchId: int) -> None:
        for name in _file_names(messages):
            self.files.delete_file(f"{self.hidden}/{name}")


def _file_names(messages: list[FileCommitMessage | None]) -> list[str]:
    return [message.name for message in messages if message and message.name]


def _exists(fs: FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != FileType.NotFound
