"""Run all agents in the fleet as a single long-running streaming job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.agent.fleet import (
    INTERVAL_KEY,
    QUEUED_COLUMNS_SCHEMA,
    CorrectionTracker,
    enqueue,
    load_started_agents,
)
from tallyfleet.agent.outputs import Dispatcher
from tallyfleet.agent.plugins import Registry, require_outputs_only
from tallyfleet.functions.clock import interval_end
from tallyfleet.functions.text import null_to_empty
from tallyfleet.measurements import APPLICATION, HOST_KEY
from tallyfleet.operators import counters
from tallyfleet.operators.configs import find_plugin_by_name
from tallyfleet.operators.joins import salted_join, shuffle_join
from tallyfleet.operators.keyed import latest
from tallyfleet.operators.routing import route
from tallyfleet.operators.sampling import host_envelopes
from tallyfleet.session import run_concurrently
from tallyfleet.sources.inputs import DEFAULT_INTAKE, Intake
from tallyfleet.sources.stores import datagram_quarantine, envelope_queue
from tallyfleet.sources.tables import COMPACTION_FAN_IN, AppendTable, KeyedTable
from tallyfleet.streaming.job import (
    TIME_INDEX_COLUMNS,
    StreamJob,
    with_time_index,
    time_indexed_table,
    build_matching_keys_filter,
)

_INTERVAL_SCHEMA = (
    "agent_id BIGINT, measurement STRING, published_at TIMESTAMP, batch_id BIGINT"
)


class AgentRun(StreamJob):
    """Collects each started agent's inputs at the end of every collection interval and delivers the envelopes.

    Host inputs use the interval's latest sample, and the application input sums its counters. An envelope is emitted
    once the fleet-wide maximum event time reaches the end of the interval, or when a catch-up run finishes. Its JSON
    field "id" holds the message_id. If late data changes the interval, a new envelope references the previous one in
    its "replaces" field and supersedes it in the time-series and document stores.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        configs: DataFrame,
        registry: Registry | None = None,
    ):
        super().__init__(spark, out_dir)
        registry = require_outputs_only(registry)
        self.running = load_started_agents(configs, out_dir, registry)
        self.quarantine = datagram_quarantine(spark, f"{out_dir}/quarantine/datagrams")
        self.readings = time_indexed_table(
            spark,
            f"{out_dir}/readings",
            f"{_INTERVAL_SCHEMA}, sampled_at TIMESTAMP, sample_id BIGINT, record_count INT, body STRING",
            merge=self._latest_readings,
        )
        self.sums = time_indexed_table(
            spark,
            f"{out_dir}/sums",
            f"{_INTERVAL_SCHEMA}, counter_key STRING, total DECIMAL(38, 0)",
            merge=self._added,
        )
        self.queue = envelope_queue(
            spark,
            f"{out_dir}/collected",
            f"{QUEUED_COLUMNS_SCHEMA}, sample_id BIGINT, counter_total DECIMAL(38, 0)",
        )
        self.clock = AppendTable(
            spark, f"{out_dir}/clock", "latest_us BIGINT", fan_in=COMPACTION_FAN_IN
        )
        self.corrections = CorrectionTracker(spark, out_dir)
        self.dispatcher = Dispatcher(spark, out_dir, registry.senders())

    @staticmethod
    def inputs(samples: DataFrame, datagrams: DataFrame) -> DataFrame:
        """Union samples and datagrams into the single input stream this job expects."""
        datagram_structs = datagrams.select(F.struct("*").alias("datagram"))
        return samples.select(F.struct("*").alias("sample")).unionByName(
            datagram_structs, allowMissingColumns=True
        )

    def start(
        self, stream: DataFrame, intake: Intake = DEFAULT_INTAKE
    ) -> StreamingQuery:
        if (last_queue_batch_id := self.queue.last_batch()) >= 0:
            self._dispatch(last_queue_batch_id)
        return super().start(stream, intake)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        samples, datagrams = (
            batch.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in ("sample", "datagram")
        )
        parsed = counters.parse_datagrams(datagrams)
        increments = counters.filter_accepted(parsed).selectExpr(
            "agent_id", "received_at", "counter_key", "amount AS total"
        )
        agents = self.running.near(
            batch.select(
                F.coalesce("sample.agent_id", "datagram.agent_id").alias("agent_id")
            )
        )
        agent_increments = salted_join(
            increments, _select_counter_agents(agents), ["agent_id"], by=["received_at"]
        )

        def assign_interval(rows: DataFrame, time_column: str) -> DataFrame:
            interval_columns = {
                "published_at": interval_end(time_column, F.col("duration")),
                "batch_id": F.lit(batch_id),
            }
            return with_time_index(rows.withColumns(interval_columns), "published_at")

        readings = assign_interval(
            host_envelopes(samples, agents, "sampled_at", "sample_id", "duration"),
            "sampled_at",
        )
        agent_increments = assign_interval(
            agent_increments.withColumn("measurement", F.lit(APPLICATION.name)),
            "received_at",
        )
        latest_us = F.unix_micros(
            F.max(F.coalesce("sample.sampled_at", "datagram.received_at"))
        ).alias("latest_us")
        run_concurrently(
            self.spark,
            lambda: self.clock.append(batch.agg(latest_us), batch_id),
            lambda: self.readings.upsert(self._latest_readings(readings), batch_id),
            lambda: self.sums.upsert(self._added(agent_increments), batch_id),
            lambda: self.quarantine.append(counters.rejected(parsed), batch_id),
        )

    def settle(self, caught_up: bool) -> None:
        """Enqueue and deliver an envelope for every interval that is due and has changed since it was last sent.

        Each input batch maps to two queue batch IDs: an even one for ended intervals and an odd one to flush the rest.
        """
        committed_batch_id = min(
            table.last_batch() for table in (self.readings, self.sums, self.clock)
        )
        last_queue_batch_id = self.queue.last_batch()
        queue_batch_id = 2 * committed_batch_id + caught_up
        if queue_batch_id <= last_queue_batch_id:
            return
        should_emit = F.col("batch_id") > last_queue_batch_id // 2
        if last_queue_batch_id % 2 == 0:
            last_drained_batch_id = (
                self.queue.last_batch(among=lambda batch_id: batch_id % 2 == 1) // 2
            )
            should_emit |= (
                F.col("batch_id") > last_drained_batch_id
            ) & ~self._has_ended(last_queue_batch_id // 2)
        if not caught_up:
            should_emit &= self._has_ended(committed_batch_id)

        def read_changed_intervals(table: KeyedTable) -> DataFrame:
            return table.read(
                committed_batch_id + 1,
                only=build_matching_keys_filter(
                    table.unmerged(committed_batch_id + 1).filter(should_emit),
                    INTERVAL_KEY,
                ),
            )

        sums = read_changed_intervals(self.sums).withColumnRenamed(
            "published_at", "flush_time"
        )
        agents = self.running.near(
            self.sums.unmerged(committed_batch_id + 1).filter(should_emit)
        )
        sums = salted_join(
            sums, _select_counter_agents(agents), ["agent_id"], by=["flush_time"]
        )
        counter_envelopes = counters.build_application_envelopes(
            sums, ["agent_id"], counter_total=F.sum("total")
        )
        envelopes = (
            read_changed_intervals(self.readings)
            .filter(should_emit)
            .unionByName(counter_envelopes, allowMissingColumns=True)
        )
        enqueue(
            self.queue,
            self.corrections.marked(envelopes, queue_batch_id),
            queue_batch_id,
        )
        self._dispatch(queue_batch_id)

    def result(self) -> DataFrame:
        output_names = F.sort_array(F.collect_set("output_name")).alias("outputs")
        receipts = self.dispatcher.delivered().groupBy("message_id").agg(output_names)
        return shuffle_join(
            self._current(), receipts, ["message_id"], "left"
        ).selectExpr(
            "agent_id",
            "measurement",
            "published_at AS collected_at",
            "sample_id",
            "bigint(record_count) AS record_count",
            "counter_total",
            "coalesce(outputs, array()) AS outputs",
        )

    def _has_ended(self, batch_id: int) -> Column:
        """Return a predicate for rows whose interval ended by the maximum event time as of `batch_id`."""
        (latest_us,) = self.clock.read(batch_id + 1).agg(F.max("latest_us")).first()
        return F.lit(False) if latest_us is None else F.col("at_us") <= latest_us

    def _current(self) -> DataFrame:
        return latest(self.queue.read().drop("body"), INTERVAL_KEY, ["message_id"])

    def _dispatch(self, batch_id: int) -> None:
        queued = self.queue.read_batches([batch_id])
        body_parts_sql = """'{"id":', message_id, coalesce(',"replaces":' || replaces, ''), ',', substr(body, 2)"""
        deliveries = route(
            queued.withColumn("body", F.expr(f"concat({body_parts_sql})")),
            self.running.near(queued),
        )
        self.dispatcher.resend()
        run_concurrently(
            self.spark,
            lambda: self.dispatcher.dispatch(deliveries, batch_id),
            lambda: self.corrections.note(queued, batch_id),
        )

    @staticmethod
    def _latest_readings(rows: DataFrame) -> DataFrame:
        return latest(rows, INTERVAL_KEY, ["sampled_at", "sample_id"])

    @staticmethod
    def _added(rows: DataFrame) -> DataFrame:
        total = F.sum(F.col("total").cast("decimal(38, 0)")).alias("total")
        return rows.groupBy(*INTERVAL_KEY, "counter_key", *TIME_INDEX_COLUMNS).agg(
            total, F.max("batch_id").alias("batch_id")
        )


def _select_counter_agents(agents: DataFrame) -> DataFrame:
    plugin = find_plugin_by_name("active_inputs", APPLICATION.name)
    host_columns = [null_to_empty(name).alias(name) for name in HOST_KEY]
    duration = plugin["duration"].alias("duration")
    return agents.filter(plugin.isNotNull()).select("agent_id", *host_columns, duration)
