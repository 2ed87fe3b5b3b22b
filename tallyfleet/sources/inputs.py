"""Batch and streaming readers for the tables in a data directory.

A table is a file or directory named NAME.parquet. A job's `out_dir` also works as a data directory for its outputs.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfleet.operators.tree import PATH_COLUMNS
from tallyfleet.sources import stores
from tallyfleet.sources.folders import is_file, make_dirs, glob_names
from tallyfleet.sources.schemas import TABLE_SCHEMAS
from tallyfleet.sources.stores import MessageStore
from tallyfleet.sources.tables import COMPACTION_FAN_IN, AppendTable, SnapshotTable

# Measured as compressed file size.
_BYTES_PER_CORE = 128 * 2**20

# Table name -> (subdirectory, table factory) for tables that jobs write in batches.
_MANAGED_TABLES = {
    "points": ("points", stores.point_store),
    "envelopes": (
        "queue",
        partial(stores.envelope_queue, further_columns="replaces BIGINT"),
    ),
    "node_catalog": ("node_catalog", stores.synced_nodes),
    "instance_catalog": ("instance_catalog", stores.synced_instances),
    "instance_mapping": ("instance_mapping", stores.synced_mapping),
    "view_entries": ("view_entries", stores.synced_tree),
}


@dataclass(frozen=True)
class Intake:
    """Rate limit and trigger settings for a file stream.

    A micro-batch reads at most `max_files` files or, if unset, about one input split per core.
    With an `interval` such as "10 seconds", the stream runs indefinitely. Otherwise it stops after
    processing all available data, and the next run resumes from there.
    """

    max_files: int | None = None
    interval: str | None = None

    def limit(self, spark: SparkSession) -> dict[str, int]:
        """Return the reader option that limits the micro-batch size."""
        if self.max_files:
            return {"maxFilesPerTrigger": self.max_files}
        return {
            "maxBytesPerTrigger": _BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }

    def whole_backlog(self) -> "Intake":
        """Return a copy without the default size limit, so the order of pending files does not matter."""
        return Intake(self.max_files or 2**31 - 1, self.interval)

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


DEFAULT_INTAKE = Intake()


@dataclass(frozen=True)
class TableStream:
    """A stream of an append table's commit markers (`tickets`). Streaming its files would include failed writes."""

    table: AppendTable
    tickets: DataFrame

    def rows_of(
        self, commit_markers: DataFrame, allow_corrections: bool = False
    ) -> DataFrame:
        """Read the batches that the markers reference. Raise if any replaces earlier rows, unless `allow_corrections`."""
        batch_ids = [int(marker.value) for marker in commit_markers.collect()]
        if not all(map(self.table.holds, batch_ids)):
            raise FileNotFoundError(
                f"folders of {self.table.path} were removed before this stream had read them"
            )
        if (
            not allow_corrections
            and isinstance(self.table, MessageStore)
            and any(map(self.table.corrects, batch_ids))
        ):
            raise ValueError(
                f"{self.table.path} replaces rows that this stream cannot take back; use a batch job"
            )
        return self.table.read_batches(batch_ids)


def stream_table(table: AppendTable, intake: Intake = DEFAULT_INTAKE) -> TableStream:
    """Stream a table's committed batches, up to `max_files` per trigger. The table may still be empty.

    The default is one batch per trigger, or several with an interval so the stream can catch up with the writer.
    """
    make_dirs(table.spark, table.tickets)
    reader = table.spark.readStream.option(
        "maxFilesPerTrigger",
        intake.max_files or (COMPACTION_FAN_IN if intake.interval else 1),
    )
    return TableStream(table, reader.text(table.tickets))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Points written by a job also have the ingest_date partition column."""
    is_partitioned = name == "points"
    schema = StructType.fromDDL(
        TABLE_SCHEMAS[name] + ", ingest_date DATE" * is_partitioned
    )
    snapshot = SnapshotTable(
        spark,
        f"{data_dir}/{name}",
        schema,
        stores.POINT_PARTITION_COLUMNS if is_partitioned else (),
    )
    if snapshot.commits():
        return snapshot.read()
    if managed_table := _find_managed_table(spark, data_dir, name):
        return managed_table.read().select(schema.names)
    level_tables = [
        SnapshotTable(spark, f"{data_dir}/{entity}s", schema) for entity in PATH_COLUMNS
    ]
    if name == "view_entries" and all(table.commits() for table in level_tables):
        return reduce(DataFrame.union, [table.read() for table in level_tables])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, intake: Intake = DEFAULT_INTAKE
) -> DataFrame | TableStream:
    """Read a table as a file stream or, for an append table, as a stream of committed batches."""
    if isinstance(
        managed_table := _find_managed_table(spark, data_dir, name), AppendTable
    ):
        return stream_table(managed_table, intake)
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**intake.limit(spark))
        .parquet(path)
    )


def _find_managed_table(spark: SparkSession, data_dir: str, name: str):
    """Return the named table if a job has written batches to it under `data_dir`, otherwise None."""
    subdir, table_factory = _MANAGED_TABLES.get(name, (None, None))
    if subdir and glob_names(spark, f"{data_dir}/{subdir}/batch_ids=*"):
        return table_factory(spark, f"{data_dir}/{subdir}")
    return None
