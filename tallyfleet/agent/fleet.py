"""Batch run of all agents: validate configurations, collect from every input and route envelopes to outputs."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.agent.outputs import Dispatcher
from tallyfleet.agent.plugins import Registry
from tallyfleet.functions.text import null_to_empty
from tallyfleet.measurements import APPLICATION, HOST_KEY
from tallyfleet.operators.configs import IDLE_FAULTS, parse_configs, with_faults
from tallyfleet.operators.counters import (
    build_application_envelopes,
    aggregate_flush_windows,
)
from tallyfleet.operators.joins import broadcast_if_small, salted_join, shuffle_join
from tallyfleet.operators.keyed import latest, summed
from tallyfleet.operators.routing import route
from tallyfleet.operators.sampling import CONFIG_COLUMNS, host_envelopes
from tallyfleet.session import run_concurrently, get_shuffle_partitions
from tallyfleet.sources.folders import materialize
from tallyfleet.sources.lookups import LookupTable
from tallyfleet.sources.stores import MessageStore, envelope_queue
from tallyfleet.sources.tables import AppendTable, save
from tallyfleet.streaming.job import (
    TIME_INDEX_COLUMNS,
    with_time_index,
    time_indexed_table,
    build_matching_keys_filter,
)

# An input maps the configurations of the running agents to their envelopes.
Input = Callable[[DataFrame], DataFrame]

# Columns of a queued envelope in addition to the base message schema.
QUEUED_COLUMNS_SCHEMA = "measurement STRING, record_count INT, replaces BIGINT"

# Logical key of an envelope. The latest envelope for a key is meant to supersede earlier ones.
INTERVAL_KEY = ("agent_id", "measurement", "published_at")


class CorrectionTracker:
    """Tracks the last envelope sent for each interval so that a correction can reference it in `replaces`."""

    def __init__(self, spark: SparkSession, out_dir: str):
        schema = "agent_id BIGINT, measurement STRING, published_at TIMESTAMP, replaces BIGINT"
        merge = partial(latest, keys=INTERVAL_KEY, order=["replaces"])
        self.sent = time_indexed_table(spark, f"{out_dir}/sent", schema, merge=merge)

    def marked(self, envelopes: DataFrame, run_no: int) -> DataFrame:
        """Set `replaces` on envelopes whose interval was recorded by an earlier run."""
        if not self.sent.commits(run_no):
            return envelopes
        current = materialize(envelopes)
        previous = self.sent.read(
            run_no,
            only=build_matching_keys_filter(
                with_time_index(current, "published_at"), INTERVAL_KEY
            ),
        )
        return shuffle_join(
            current, previous.drop(*TIME_INDEX_COLUMNS), INTERVAL_KEY, "left"
        )

    def note(self, queued: DataFrame, run_no: int) -> None:
        """Record the queued envelopes that a later run may replace."""
        self.sent.upsert(
            with_time_index(
                queued.withColumn("replaces", F.col("message_id")), "published_at"
            ),
            run_no,
        )


def sample_envelopes(samples: DataFrame, running: DataFrame) -> DataFrame:
    """Build host envelopes for the running agents. Samples are shuffled only if the fleet is too large to broadcast."""
    return host_envelopes(samples, broadcast_if_small(running.select(*CONFIG_COLUMNS)))


def counter_envelopes(
    parsed_datagrams: DataFrame, out_dir: str, run_no: int, configs: DataFrame
) -> DataFrame:
    """Build application envelopes from each agent's ten-second sums, tagged with its configured identity.

    Sums are persisted across runs. A window that receives late datagrams is re-emitted in full.
    """
    window_key = ["agent_id", "flush_time"]
    schema = "agent_id BIGINT, flush_time TIMESTAMP, counter_key STRING"
    merge = partial(summed, keys=[*window_key, "counter_key", *TIME_INDEX_COLUMNS])
    state = time_indexed_table(
        configs.sparkSession,
        f"{out_dir}/sums",
        f"{schema}, total DECIMAL(38, 0)",
        merge=merge,
    )
    sums = state.upsert(
        with_time_index(
            aggregate_flush_windows(parsed_datagrams, ["agent_id"]), "flush_time"
        ),
        run_no,
    )
    if state.commits(run_no):
        sums = state.read(run_no + 1, only=build_matching_keys_filter(sums, window_key))
    app_configs = configs.filter(
        F.array_contains("active_inputs.name", APPLICATION.name)
    )
    identities = app_configs.select(
        "agent_id", *[null_to_empty(name).alias(name) for name in HOST_KEY]
    )
    return build_application_envelopes(
        salted_join(sums, identities, ["agent_id"], by=["flush_time"]), ["agent_id"]
    )


def load_started_agents(
    configs: DataFrame, out_dir: str, registry: Registry | None = None
) -> LookupTable:
    """Return a lookup of the valid parsed configurations. Write invalid agents and their faults to stopped_agents."""
    validated = materialize(with_faults(configs))
    save(
        validated.filter("size(faults) > 0").select("agent_id", "faults"),
        f"{out_dir}/stopped_agents",
    )
    return LookupTable(
        (registry or Registry()).wired_into(validated.filter("size(faults) = 0")),
        "agent_id",
    )


def open_agent_queue(spark: SparkSession, out_dir: str) -> MessageStore:
    """Open the envelope queue shared by all runs in `out_dir`, which downstream jobs use as their data directory."""
    return envelope_queue(
        spark, f"{out_dir}/queue", QUEUED_COLUMNS_SCHEMA, followed=True
    )


def enqueue(queue: MessageStore, envelopes: DataFrame, run_no: int) -> DataFrame:
    """Idempotently append a run's envelopes to the queue and return the stored rows.

    Each gets a message_id greater than those of earlier runs. IDs are interleaved across partitions to avoid a sort.
    """
    queue.replace_messages(envelopes, run_no)
    num_partitions = get_shuffle_partitions(envelopes)
    balanced = envelopes.hint("rebalance", "agent_id", "published_at").coalesce(
        num_partitions
    )
    id_offset = (
        F.monotonically_increasing_id() % 2**33 * num_partitions
        + F.spark_partition_id()
    )
    return queue.append(
        balanced.withColumn("message_id", queue.next_id("message_id") + id_offset),
        run_no,
    )


def run_fleet(
    agent_configs: DataFrame,
    inputs: Sequence[Input],
    out_dir: str,
    registry: Registry | None = None,
    resume: int | None = None,
) -> DataFrame:
    """Run all agents once and return cumulative delivered record counts per agent, output and measurement.

    Agents with invalid configurations are skipped and listed in stopped_agents. Runs are numbered from 0. Envelopes
    are persisted to the queue before any is sent, so an interrupted run can be completed without duplicate deliveries
    by passing its number as `resume`. If an output fails, the other outputs finish before the run raises.
    An application envelope replaces the one that an earlier run sent for the same window.
    """
    spark, registry = agent_configs.sparkSession, registry or Registry()
    queue = open_agent_queue(spark, out_dir)
    run_no = queue.last_batch() + 1 if resume is None else resume
    if run_no < queue.last_batch():
        raise ValueError(
            f"only the last run can be resumed, and run {run_no} is not the last"
        )
    reasons = F.array_except("faults", F.lit(list(IDLE_FAULTS)))
    validated = materialize(
        with_faults(parse_configs(agent_configs)).withColumn("reasons", reasons)
    )
    running = validated.filter("size(reasons) = 0")
    input_dfs = [
        collect(running)
        for collect in (
            *inputs,
            *[source.envelopes for source in registry.sources.values()],
        )
    ]
    if not input_dfs:
        raise ValueError("there is no input to run")
    stopped_agents = AppendTable(
        spark, f"{out_dir}/stopped_agents", "agent_id BIGINT, reasons ARRAY<STRING>"
    )
    corrections = CorrectionTracker(spark, out_dir)
    queued, _ = run_concurrently(
        spark,
        lambda: enqueue(
            queue,
            corrections.marked(reduce(DataFrame.unionByName, input_dfs), run_no),
            run_no,
        ),
        lambda: stopped_agents.append(validated.filter("size(reasons) > 0"), run_no),
    )

    running = registry.wired_into(running)
    dispatcher = Dispatcher(spark, out_dir, registry.senders())
    dispatcher.resend()
    run_concurrently(
        spark,
        partial(
            dispatcher.dispatch,
            route(
                queued, broadcast_if_small(running.select("agent_id", "active_outputs"))
            ),
            run_no,
        ),
        partial(
            corrections.note,
            queued.filter(F.col("measurement") == APPLICATION.name),
            run_no,
        ),
    )
    dispatcher.require_delivered()
    return delivered_records(spark, out_dir, registry)


def delivered_records(
    spark: SparkSession, out_dir: str, registry: Registry | None = None
) -> DataFrame:
    """Count records delivered by all runs in `out_dir` per agent, output and measurement, excluding replaced ones."""
    receipts = Dispatcher(
        spark, out_dir, (registry or Registry()).senders()
    ).delivered()
    replaced = receipts.selectExpr("replaces AS message_id", "output_name").dropna()
    return (
        receipts.join(replaced, ["message_id", "output_name"], "left_anti")
        .filter("record_count > 0")
        .groupBy("agent_id", "output_name", "measurement")
        .agg(F.sum("record_count").alias("record_count"))
    )
