"""Ready-made plugins that also serve as reference implementations."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.agent.connectors import (
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    SourcePartition,
    StreamSink,
    StreamSource,
    locate,
)
from tallyfleet.agent.plugins import Output, Source
from tallyfleet.functions.clock import (
    HOUR,
    bucket_start,
    epoch_micros,
    parse_record_time,
)
from tallyfleet.operators.envelopes import (
    numeric_fields,
    parse_envelopes,
    explode_records,
    deduplicate_messages,
)
from tallyfleet.operators.points import merged_totals, point_totals
from tallyfleet.sources.tables import KeyedTable

_DIGEST_KEY = ("measurement", "instance", "period_seconds", "period_start")


def relay_source(name: str, messages: DataFrame, interval_seconds: int = 60) -> Source:
    """Build a source that relays records queued by other programs under the custom measurement `name`."""

    def collect(agents: DataFrame) -> DataFrame:
        parsed = parse_envelopes(
            deduplicate_messages(messages.join(agents, "agent_id", "left_semi"))
        )
        return explode_records(parsed.filter(F.col("measurement") == name)).select(
            "agent_id",
            F.coalesce(parse_record_time(F.col("record.time")), "published_at").alias(
                "collected_at"
            ),
            F.col("record.tag").alias("tags"),
            numeric_fields(F.col("record.field")).alias("fields"),
        )

    return Source(name, collect, interval_seconds)


def digest_output(name: str, inputs: Sequence[str]) -> Output:
    """Build an output that stores only each field's count, sum and maximum per period; see `digest_table`.

    The period_seconds setting controls the period length and defaults to one hour.
    """

    def send(deliveries: DataFrame, path: str, batch_id: int) -> None:
        configured_period = F.col("settings")["period_seconds"].try_cast("int")
        totals = (
            explode_records(parse_envelopes(deliveries))
            .select(
                "*",
                F.explode(numeric_fields(F.col("record.field"))).alias(
                    "instance", "point_value"
                ),
            )
            .withColumn(
                "period_seconds",
                F.when(configured_period > 0, configured_period).otherwise(HOUR),
            )
            .withColumn(
                "period_start", bucket_start("published_at", F.col("period_seconds"))
            )
            .groupBy(*_DIGEST_KEY)
            .agg(*point_totals())
        )
        digest_table(deliveries.sparkSession, path).upsert(totals, batch_id)

    return Output(name, send, inputs, {"period_seconds": str(HOUR)})


def digest_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the aggregate table that a `digest_output` maintains at `path`."""
    schema = """
        measurement STRING, instance STRING, period_seconds INT, period_start TIMESTAMP,
        point_count BIGINT, sum_value DOUBLE, max_value DOUBLE
    """
    return KeyedTable(
        spark,
        path,
        schema,
        merge=lambda df: df.groupBy(*_DIGEST_KEY).agg(*merged_totals()),
    )


class ParquetQueueSource(StreamSource):
    """Reads messages from a Parquet file or an append-only directory of complete files, one partition per row group."""

    def __init__(self, path: str):
        self.files, self.path = locate(path)
        self._parts_of_file: dict[str, list[SourcePartition]] = {}

    def parts(self) -> Iterator[SourcePartition]:
        root_info = self.files.get_file_info(self.path)
        infos = (
            [root_info]
            if root_info.is_file
            else self.files.get_file_info(FileSelector(self.path, recursive=True))
        )
        for info in sorted(infos, key=lambda info: (info.mtime_ns, info.path)):
            relative_path = info.path.removeprefix(self.path)
            if info.is_file and "/_" not in relative_path and "/." not in relative_path:
                if relative_path not in self._parts_of_file:
                    self._parts_of_file[relative_path] = list(
                        self._row_groups(relative_path)
                    )
                yield from self._parts_of_file[relative_path]

    def read(self, name: str) -> Iterator[pa.RecordBatch]:
        file_name, _, row_group = name.rpartition("#")
        with pq.ParquetFile(
            self.path + file_name,
            filesystem=self.files,
            coerce_int96_timestamp_unit="us",
        ) as file:
            yield from file.iter_batches(4096, [int(row_group)], MESSAGE_SCHEMA.names)

    def _row_groups(self, relative_path: str) -> Iterator[SourcePartition]:
        footer = pq.read_metadata(self.path + relative_path, filesystem=self.files)
        for index in range(footer.num_row_groups):
            row_group = footer.row_group(index)
            stats = row_group.column(
                footer.schema.names.index("published_at")
            ).statistics
            # A row group without statistics may contain any timestamp, so sort it first and hold back event time
            # until it has been read.
            earliest_us = epoch_micros(stats.min) if stats and stats.has_min_max else 0
            yield SourcePartition(
                f"{relative_path}#{index}", earliest_us, row_group.total_byte_size
            )


class ParquetSink(StreamSink):
    """Writes deliveries to Parquet unchanged."""

    def write(self, deliveries: Iterator[pa.RecordBatch], file: pa.NativeFile) -> None:
        first_batch = next(deliveries)
        with pq.ParquetWriter(file, first_batch.schema) as writer:
            writer.write_batch(first_batch)
            for batch in deliveries:
                writer.write_batch(batch)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(DELIVERY_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )
