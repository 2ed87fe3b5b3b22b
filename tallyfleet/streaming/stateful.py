"""Base class and helpers for streaming jobs that keep state in Spark's state store and evict it by watermark.

Unlike the jobs in `streaming.job`, they emit each result once and never update it, and their state stays bounded
however long they run. State is held in RocksDB on the executors' disks; each batch checkpoints its changelog.
"""

import json
from abc import ABC, abstractmethod
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.functions.clock import MINUTE, add_seconds
from tallyfleet.session import cached, add_package_to_worker_path, setting
from tallyfleet.sources.folders import (
    read_text,
    make_dirs,
    write_parquet_if_absent,
    scratch_scope,
)
from tallyfleet.sources.inputs import DEFAULT_INTAKE, TableStream, Intake
from tallyfleet.streaming.job import StreamJob

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Use the same watermark for dropping late rows and evicting state, instead of dropping by the previous batch's.
    # Lateness then does not depend on whether a no-data batch or a restart came in between.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
_start_lock = Lock()

_MAX_CLOCK_MICROS = 9 * 10**15

# Clock skew tolerance: how far a sender's clock may be ahead of the cluster's and still be trusted.
_CLOCK_DRIFT_SECONDS = MINUTE


class StatefulJob(ABC):
    """A streaming job with one stateful operator, whose checkpoint and tables share an output directory."""

    # Whether the job stays correct when an upstream table replaces rows that were already processed.
    takes_corrections = False

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.checkpoint = f"{out_dir}/checkpoint"
        add_package_to_worker_path(spark)

    @abstractmethod
    def flows(self, stream: DataFrame) -> dict[str, DataFrame]:
        """Return the streams to write, by name: the operator's output and any side outputs that bypass it."""

    @abstractmethod
    def store(self, batch_id: int, **flows: DataFrame) -> None:
        """Write one micro-batch of each flow. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def needed(self, df: DataFrame) -> DataFrame:
        """Filter the input to the rows this job needs."""
        return df

    def start(
        self, stream: DataFrame, intake: Intake = DEFAULT_INTAKE
    ) -> StreamingQuery:
        """Start the query in the background. The stream may come from any replayable source."""
        flows = self.flows(stream)
        merged, *other_flows = (
            flow_df.select(F.struct("*").alias(name)) for name, flow_df in flows.items()
        )
        for flow_df in other_flows:
            merged = merged.unionByName(flow_df, allowMissingColumns=True)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark), cached(batch):
                # State is committed only once its partition is fully consumed, which a skipped write would not do.
                batch.count()
                # Limit the task count: a job rereads its batch, and each task sends the whole plan's metrics to the driver.
                df = batch.coalesce(self.spark.sparkContext.defaultParallelism)
                self.store(
                    batch_id,
                    **{
                        name: df.filter(F.isnotnull(name)).select(f"{name}.*")
                        for name in flows
                    },
                )

        writer = (
            merged.writeStream.outputMode("append")
            .foreachBatch(write_batch)
            .trigger(**intake.trigger())
        )
        # A query copies the session config at startup, so the overrides can be temporary.
        with _start_lock, ExitStack() as conf_overrides:
            for name, value in _STATE_STORE_CONF.items():
                conf_overrides.enter_context(setting(stream.sparkSession, name, value))
            return writer.option("checkpointLocation", self.checkpoint).start()

    def run(
        self, stream: DataFrame | TableStream, intake: Intake = DEFAULT_INTAKE
    ) -> DataFrame:
        """Run until the stream ends and return the result."""
        queries = []
        try:
            if isinstance(stream, TableStream):
                stager = _FileStager(self, stream)
                if intake.interval:
                    queries.append(stager.start(stream, intake))
                else:
                    stager.run(stream, intake)
                stream = stager.result()
            queries.append(self.start(stream, intake))
            while not any(query.awaitTermination(1) for query in queries):
                pass
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def watermark(self, batch_id: int) -> Column:
        """Read a batch's watermark from the offset log. The operator drops rows at or before it.

        Spark's dropped-row metric is counted after partial aggregation and is lost on restart. This lets a job
        select the exact dropped rows from a flow that bypasses the operator.
        """
        offset_metadata = json.loads(
            read_text(self.spark, f"{self.checkpoint}/offsets/{batch_id}").splitlines()[
                1
            ]
        )
        return F.timestamp_millis(F.lit(offset_metadata["batchWatermarkMs"]))

    def remembered(self) -> DataFrame:
        """Return the rows in the state store after the last batch."""
        return self.spark.read.format("statestore").load(self.checkpoint)


class _FileStager(StreamJob):
    """Stage the upstream rows a job needs as Parquet files, since a stateful plan cannot read a `TableStream` directly."""

    def __init__(self, job: StatefulJob, followed: TableStream):
        super().__init__(job.spark, f"{job.out_dir}/relay")
        self.needed = job.needed
        self.takes_corrections = job.takes_corrections
        self.schema, self.folder = (
            followed.table.read_batches([]).schema,
            f"{self.out_dir}/rows",
        )
        make_dirs(self.spark, self.folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_parquet_if_absent(
            self.needed(batch), f"{self.folder}/batch-{batch_id:010}"
        )

    def result(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )


def is_in_future(time_col: str, seconds: int) -> Column:
    """Check whether `time_col` is more than `seconds` after the batch timestamp, which is unchanged on replay."""
    return F.col(time_col) > add_seconds(F.current_timestamp(), seconds)


def with_guarded_watermark(
    df: DataFrame, time_col: str, delay_seconds: int
) -> DataFrame:
    """Apply `withWatermark` to a non-null event-time column, keeping the watermark behind processing time.

    A watermark never moves back, so one row dated next year would otherwise make every row late until then. Here such
    a row reaches the operator with its original event time but does not advance the watermark.
    """
    epoch_if_future = F.when(
        is_in_future(time_col, _CLOCK_DRIFT_SECONDS), F.timestamp_seconds(F.lit(0))
    )
    clamped = df.withColumn(
        "believed_time",
        epoch_if_future.otherwise(F.least(time_col, F.current_timestamp())),
    )
    watermarked = clamped.withWatermark("believed_time", f"{delay_seconds} seconds")
    return watermarked.withMetadata(
        time_col, watermarked.schema["believed_time"].metadata
    ).drop("believed_time")


def microsecond_clock(micros: Column) -> Column:
    """Return an event time scaled by 1000, so that Spark's millisecond watermark keeps microsecond precision.

    The input is clamped between 1970, where Spark's watermarks start, and 2255, beyond which it would overflow.
    """
    return F.timestamp_millis(
        F.when(micros < 0, 0)
        .when(micros > _MAX_CLOCK_MICROS, _MAX_CLOCK_MICROS)
        .otherwise(micros)
    )
