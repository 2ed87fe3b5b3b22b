"""Streaming agent built on registered source and sink plugins."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.agent.connectors import (
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    StreamSink,
    StreamSource,
    read_source,
    write_sink,
)
from tallyfleet.agent.fleet import load_started_agents
from tallyfleet.agent.outputs import RETRY_SECONDS, DeliveryError, Send
from tallyfleet.agent.plugins import validate_plugin_name
from tallyfleet.functions.clock import (
    DatetimeLike,
    epoch_micros,
    timestamp_literal,
    interval_end,
)
from tallyfleet.functions.maps import drop_null_values
from tallyfleet.functions.text import present
from tallyfleet.measurements import HOST_KEY
from tallyfleet.operators import envelopes
from tallyfleet.operators.joins import broadcast_if_small, salted_join
from tallyfleet.operators.routing import route
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import (
    make_dirs,
    materialize,
    write_parquet_if_absent,
    write_text_if_absent,
)
from tallyfleet.sources.inputs import DEFAULT_INTAKE, Intake
from tallyfleet.sources.stores import envelope_queue
from tallyfleet.sources.tables import COMPACTION_FAN_IN, AppendTable
from tallyfleet.streaming.job import (
    TIME_INDEX_COLUMNS,
    StreamJob,
    with_time_index,
    time_indexed_table,
    build_matching_keys_filter,
)
from tallyfleet.streaming.stateful import StatefulJob, microsecond_clock

# A plugin registered under this name handles every input, or every output, that has no dedicated plugin.
FALLBACK_PLUGIN = "@others"

_INTERVAL_KEYS = ("agent_id", "measurement", "collected_at")

# Spark cannot bound a Python source to the data available at query start, so catch-up runs poll instead.
_POLLING_INTAKE = Intake(interval="100 milliseconds")

# Every batch scans all state and all of the fleet's inputs, so small source parts are batched together up to this size.
_BATCH_BYTES_PER_CORE = 64 * 2**20


@dataclass(frozen=True)
class StreamPlugins:
    """Registry of sources keyed by input name and sinks keyed by output name. Either may use `FALLBACK_PLUGIN` as a key.

    A sink is a `StreamSink` or an output function as in `agent.outputs`, so the built-in outputs can be used as sinks.
    """

    sources: Mapping[str, StreamSource]
    sinks: Mapping[str, StreamSink | Send]

    def __post_init__(self):
        if not self.sources or not self.sinks:
            raise ValueError("an agent needs a source and a sink")
        for name in {*self.sources, *self.sinks} - {FALLBACK_PLUGIN}:
            validate_plugin_name(name)


class _FunctionSink(StreamJob):
    """Passes each outbox batch to an output function and stores a receipt for every completed delivery.

    An envelope is identified by its first message ID and its interval end. If outputs forward envelopes to a job that
    deduplicates redeliveries, message IDs must therefore be unique across sources.
    """

    def __init__(self, spark: SparkSession, state_dir: str, send: Send, sink_dir: str):
        super().__init__(spark, state_dir)
        self.send, self.folder = send, sink_dir
        self.receipts = AppendTable(
            spark, f"{state_dir}/receipts", DELIVERY_SCHEMA, fan_in=COMPACTION_FAN_IN
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = batch_df.selectExpr(
            "*", "message_ids[0] AS message_id", "collected_at AS published_at"
        )
        self.send(deliveries_df, self.folder, batch_id)
        self.receipts.append(batch_df.drop("body"), batch_id)

    def result(self) -> DataFrame:
        return self.receipts.read()


class PluginAgent(StatefulJob):
    """Buffers each input's messages in the state store and emits them as one envelope when their interval ends.

    The watermark is the minimum of the sources' latest event times, or a later time passed to `tick`. It never advances
    past a part that a source reports as pending. Deliveries go to an outbox, which each sink reads in its own query.

    Envelopes are immutable. A message that arrives after its interval has ended is sent immediately if nothing was sent
    for that interval, ignored if it is a redelivery, and otherwise quarantined in `late`.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        configs_df: DataFrame,
        plugins: StreamPlugins,
    ):
        super().__init__(spark, out_dir)
        self.running = load_started_agents(configs_df, out_dir)
        self.plugins = plugins
        self.quarantine = envelope_queue(
            spark, f"{out_dir}/quarantine/unreadable", fan_in=COMPACTION_FAN_IN
        )
        self.late = envelope_queue(
            spark, f"{out_dir}/quarantine/late", fan_in=COMPACTION_FAN_IN
        )
        sent_schema = "agent_id BIGINT, measurement STRING, collected_at TIMESTAMP, message_ids ARRAY<BIGINT>"
        self.sent = time_indexed_table(spark, f"{out_dir}/sent", sent_schema)
        self.outbox = f"{out_dir}/outbox"
        self._ticks = f"{out_dir}/ticks"
        for directory in (
            self.outbox,
            self._ticks,
            *map(self.folder_of, plugins.sinks),
        ):
            make_dirs(spark, directory)

    def folder_of(self, sink_name: str) -> str:
        """Return a sink's output directory."""
        return f"{self.out_dir}/outputs/{sink_name}"

    def inputs(
        self, intake: Intake = DEFAULT_INTAKE, until: DatetimeLike | None = None
    ) -> DataFrame:
        """Union all sources into this job's input stream.

        Their messages advance the watermark, capped at `until` or, by default, at the cluster's current time.
        """
        cores = self.spark.sparkContext.defaultParallelism
        max_parts, target_bytes = (
            (intake.max_files, 0)
            if intake.max_files
            else (cores, cores * _BATCH_BYTES_PER_CORE)
        )
        cutoff_us = F.unix_micros(
            timestamp_literal(until) if until else F.current_timestamp()
        )
        event_time = microsecond_clock(
            F.least(F.unix_micros("published_at"), "waiting_from_us", cutoff_us)
        )
        ticks_df = self.spark.readStream.text(self._ticks).select(
            microsecond_clock(F.col("value").cast("bigint"))
        )

        def build_source_stream(name: str, source: StreamSource) -> DataFrame:
            messages = read_source(
                self.spark,
                source,
                f"{self.out_dir}/sources/{name}",
                max_parts,
                target_bytes,
            )
            parsed_df = envelopes.parse_envelopes(
                messages.filter(F.isnotnull("published_at"))
            ).withColumn("clock", event_time)
            projected_df = parsed_df.select(
                "message_id", "agent_id", "published_at", "body", "measurement", "clock"
            )
            joined_df = salted_join(
                projected_df,
                self._served_by(name),
                ["agent_id", "measurement"],
                ["message_id"],
                "left",
            )
            body = F.when(F.isnull("settings"), F.col("body")).otherwise(
                source.collect(F.struct(*joined_df.columns))
            )
            with_ticks_df = joined_df.withColumn("body", body).unionByName(
                ticks_df.toDF("clock"), allowMissingColumns=True
            )
            return with_ticks_df.withWatermark("clock", "0 seconds")

        return reduce(
            DataFrame.unionByName,
            [build_source_stream(*item) for item in self.plugins.sources.items()],
        )

    def flows(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        end_time = F.when(
            present("settings", "body"), interval_end("published_at", F.col("duration"))
        )
        # A zero-length interval closes only once the watermark has passed it.
        end_us = F.unix_micros("collected_at") + (
            F.col("collected_at") == F.col("published_at")
        ).cast("bigint")
        with_interval_df = stream_df.withColumn("collected_at", end_time).withColumn(
            "ends", microsecond_clock(end_us)
        )
        # Tumbling windows use one duration for all keys. A session window whose gap extends to the interval end allows
        # one per input. Rows with no matching input get a zero gap, so they advance the watermark and are then dropped.
        gap_duration = F.concat(
            F.zeroifnull(F.unix_millis("ends") - F.unix_millis("clock")),
            F.lit(" milliseconds"),
        )
        return {
            "ended": _build_envelopes(
                with_interval_df, F.session_window("clock", gap_duration)
            ),
            "messages": with_interval_df.drop("clock"),
        }

    def store(self, batch_id: int, ended: DataFrame, messages: DataFrame) -> None:
        late_df = messages.filter(F.col("ends") <= self.watermark(batch_id))
        if not late_df.isEmpty():
            sent_df = self.sent.read(
                batch_id,
                only=build_matching_keys_filter(
                    with_time_index(late_df, "collected_at"), _INTERVAL_KEYS
                ),
            ).drop(*TIME_INDEX_COLUMNS)
            late_df = materialize(
                salted_join(late_df, sent_df, _INTERVAL_KEYS, ["message_id"], "left")
            )
            self.late.append(
                late_df.filter("NOT array_contains(message_ids, message_id)"), batch_id
            )
            ended = ended.unionByName(
                _build_envelopes(late_df.filter(F.isnull("message_ids")))
            )
        malformed_df = messages.filter(
            "measurement IS NULL AND published_at IS NOT NULL"
        )
        run_concurrently(
            self.spark,
            lambda: self._post(ended, batch_id),
            lambda: self.sent.upsert(with_time_index(ended, "collected_at"), batch_id),
            lambda: self.quarantine.append(
                malformed_df.select(MESSAGE_SCHEMA.names).distinct(), batch_id
            ),
        )

    def tick(self, now: DatetimeLike) -> None:
        """Advance the watermark to close all intervals that end at or before `now`."""
        write_text_if_absent(
            self.spark, f"{self._ticks}/{epoch_micros(now)}", str(epoch_micros(now) + 1)
        )

    def start_sink(self, name: str, intake: Intake = DEFAULT_INTAKE) -> StreamingQuery:
        """Start a sink in the background, reading the outbox from the sink's own checkpoint."""
        reader = self.spark.readStream.schema(DELIVERY_SCHEMA).options(
            **DEFAULT_INTAKE.limit(self.spark)
        )
        outbox_df = reader.parquet(self.outbox, recursiveFileLookup=True)
        deliveries_df = outbox_df.filter(
            _is_handled_by(name, self.plugins.sinks, F.col("output_name"))
        )
        if isinstance(sink := self.plugins.sinks[name], StreamSink):
            return write_sink(
                deliveries_df,
                sink,
                self.folder_of(name),
                self._position_of(name),
                intake,
            )
        return self._function_sink(name).start(deliveries_df, intake)

    def catch_up(self, now: DatetimeLike, intake: Intake = DEFAULT_INTAKE) -> DataFrame:
        """Process all available source data, deliver the intervals that have ended by `now`, and keep the rest in state.

        If a sink fails, the others finish before the error is raised.
        """
        ingest_query = self.start(self.inputs(intake, now), _POLLING_INTAKE)
        try:
            ingest_query.processAllAvailable()
            self.tick(now)
            ingest_query.processAllAvailable()
        finally:
            ingest_query.stop()
        try:
            run_concurrently(
                self.spark,
                *[
                    self.start_sink(name).awaitTermination
                    for name in self.plugins.sinks
                ],
            )
        except StreamingQueryException as error:
            raise DeliveryError(
                f"a sink failed; its deliveries wait in {self.outbox}"
            ) from error
        return self.result()

    def keep_running(self, intake: Intake) -> DataFrame:
        """Ingest and deliver at the trigger interval until the query is stopped. Failed sinks are restarted."""
        ingest_query, sink_queries = self.start(self.inputs(intake), intake), {}
        try:
            while ingest_query.isActive:
                inactive_sinks = [
                    name
                    for name in self.plugins.sinks
                    if name not in sink_queries or not sink_queries[name].isActive
                ]
                sink_queries |= {
                    name: self.start_sink(name, intake) for name in inactive_sinks
                }
                ingest_query.awaitTermination(RETRY_SECONDS)
            ingest_query.awaitTermination()
        finally:
            for query in (ingest_query, *sink_queries.values()):
                query.stop()
        return self.result()

    def result(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName, map(self._delivered_to, self.plugins.sinks)
        ).drop("body")

    def _delivered_to(self, name: str) -> DataFrame:
        if isinstance(sink := self.plugins.sinks[name], StreamSink):
            return sink.read(self.spark, self.folder_of(name))
        return self._function_sink(name).result()

    def _function_sink(self, name: str) -> _FunctionSink:
        return _FunctionSink(
            self.spark,
            self._position_of(name),
            self.plugins.sinks[name],
            self.folder_of(name),
        )

    def _position_of(self, sink_name: str) -> str:
        return f"{self.out_dir}/positions/{sink_name}"

    def _post(self, ended: DataFrame, batch_id: int) -> None:
        if not ended.isEmpty():
            routed_df = route(
                ended.withColumn("message_id", F.col("message_ids")[0]),
                self.running.near(ended),
            )
            deliveries_df = routed_df.drop("message_id").withColumn(
                "settings", drop_null_values(F.col("settings"))
            )
            write_parquet_if_absent(
                deliveries_df, f"{self.outbox}/batch-{batch_id:010}"
            )

    def _served_by(self, source_name: str) -> DataFrame:
        """Return the active inputs handled by a source, with their agent identity, duration and settings.

        The result is materialized once so batches do not explode the inputs again. If it is small enough to broadcast,
        message bodies are not shuffled.
        """
        plugins = self.running.rows.select(
            "agent_id", *HOST_KEY, F.inline("active_inputs")
        )
        matched_df = plugins.filter(
            _is_handled_by(source_name, self.plugins.sources, F.col("name"))
        )
        inputs_df = matched_df.select(
            "agent_id",
            F.col("name").alias("measurement"),
            *HOST_KEY,
            "duration",
            "settings",
        )
        return broadcast_if_small(materialize(inputs_df))


def _is_handled_by(
    plugin_name: str, registered_names: Collection[str], name_col: Column
) -> Column:
    return (
        F.when(name_col.isin(*registered_names), name_col).otherwise(FALLBACK_PLUGIN)
        == plugin_name
    )


def _build_envelopes(messages: DataFrame, *window_cols: Column) -> DataFrame:
    """Build one envelope per interval from the records of its deduplicated messages, ordered by message ID."""
    message_struct = F.struct(
        "message_id", F.get_json_object("body", "$.data").alias("data")
    )
    grouped_df = messages.groupBy(*_INTERVAL_KEYS, *HOST_KEY, *window_cols).agg(
        F.sort_array(F.collect_set(message_struct)).alias("messages")
    )
    record_counts = F.transform("messages.data", lambda data: F.json_array_length(data))
    return grouped_df.select(
        *_INTERVAL_KEYS,
        *HOST_KEY,
        F.col("messages.message_id").alias("message_ids"),
        F.aggregate(
            record_counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count
        ).alias("record_count"),
        envelopes.build_merged_body(F.col("measurement"), F.col("messages.data")).alias(
            "body"
        ),
    )
