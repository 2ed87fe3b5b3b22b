"""Agent jobs: configuration, sampling, counters, routing and publishing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.agent.extras import (
    ParquetSink,
    ParquetQueueSource,
    digest_output,
    relay_source,
)
from tallyfleet.agent.fleet import (
    open_agent_queue,
    counter_envelopes,
    delivered_records,
    enqueue,
    run_fleet,
    sample_envelopes,
)
from tallyfleet.agent.plugins import Registry, require_outputs_only
from tallyfleet.agent.publisher import publish
from tallyfleet.agent.runs import pending_runs
from tallyfleet.functions.clock import MINUTE, DatetimeLike
from tallyfleet.operators import configs, counters, sampling
from tallyfleet.operators.joins import broadcast_if_small
from tallyfleet.plans import AS_OF
from tallyfleet.session import cached, run_concurrently
from tallyfleet.sources import feeds
from tallyfleet.sources.folders import materialize, new_shared_path
from tallyfleet.sources.inputs import DEFAULT_INTAKE, Intake, read_stream, read_table
from tallyfleet.sources.stores import datagram_quarantine
from tallyfleet.sources.tables import save
from tallyfleet.streaming.agent import AgentRun
from tallyfleet.streaming.closing import FinalizedFlushes
from tallyfleet.streaming.counters import CounterChart, CounterFlush
from tallyfleet.streaming.envelopes import Router
from tallyfleet.streaming.outputs import IndependentOutputs
from tallyfleet.streaming.plugins import FALLBACK_PLUGIN, PluginAgent, StreamPlugins
from tallyfleet.streaming.windows import MAX_AHEAD_SECONDS, WindowedFlushes


def agent_startup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's resolved identity and any configuration errors that would prevent startup."""
    return configs.check_agent_startup(_load_configs(spark, data_dir))


def config_input_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every configured input in the fleet with its interval, enabled flag and settings."""
    return configs.build_input_registry(_load_configs(spark, data_dir))


def config_route_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every configured input-to-output route and whether it can deliver records."""
    return configs.build_route_table(_load_configs(spark, data_dir))


def device_include_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which disks and interfaces match each agent's include lists and which are unmonitored."""
    return sampling.device_report(
        read_table(spark, data_dir, "host_samples"), _load_configs(spark, data_dir)
    )


def agent_collect_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert raw host samples to records tagged with agent identity; enqueue those from new files as JSON envelopes."""
    out_dir = out_dir or new_shared_path(spark, "collect")
    parsed_configs = broadcast_if_small(
        materialize(_load_configs(spark, data_dir).select(*sampling.CONFIG_COLUMNS))
    )
    for run_no, (samples,) in pending_runs(spark, data_dir, out_dir, "host_samples"):
        enqueue(
            open_agent_queue(spark, out_dir),
            sampling.host_envelopes(samples, parsed_configs),
            run_no,
        )
    return sampling.collect_records(
        read_table(spark, data_dir, "host_samples"), parsed_configs
    )


def parse_counter_datagrams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each datagram into a key and amount or a rejection reason, and save the accepted and rejected rows."""
    out_dir = out_dir or new_shared_path(spark, "datagrams")
    parsed_datagrams = counters.parse_datagrams(
        read_table(spark, data_dir, "datagrams")
    )
    accepted, rejected = run_concurrently(
        spark,
        partial(
            save, counters.filter_accepted(parsed_datagrams), f"{out_dir}/accepted"
        ),
        partial(save, counters.rejected(parsed_datagrams), f"{out_dir}/rejected"),
    )
    stored = accepted.unionByName(rejected, allowMissingColumns=True)
    return stored.select(
        "agent_id", "received_at", "payload", "status", "counter_key", "amount"
    )


def agent_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_dir: str | None = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Run the fleet's agent pipeline from configurations and raw input to every routed output; return record counts.

    With an existing `out_dir`, resume any interrupted run and then process only new input files. If they add to a
    window from an earlier run, its new sums replace the old ones in the stores. A very large backlog of files is split
    across several runs, each of which also collects from the registry's sources.
    """
    out_dir = out_dir or new_shared_path(spark, "agents")
    agent_configs = read_table(spark, config_dir or data_dir, "agent_configs")
    quarantine = datagram_quarantine(spark, f"{out_dir}/quarantine/datagrams")
    for run_no, (samples, datagrams) in pending_runs(
        spark, data_dir, out_dir, "host_samples", "datagrams"
    ):
        parsed_datagrams = counters.parse_datagrams(datagrams)
        inputs = [
            partial(sample_envelopes, samples),
            partial(counter_envelopes, parsed_datagrams, out_dir, run_no),
        ]
        run_concurrently(
            spark,
            partial(run_fleet, agent_configs, inputs, out_dir, registry, run_no),
            partial(quarantine.append, counters.rejected(parsed_datagrams), run_no),
        )
    return delivered_records(spark, out_dir, registry)


def custom_plugin_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry: Registry | None = None,
) -> DataFrame:
    """Run registered sources and outputs through the agents' routing and return delivered record counts.

    Every call collects from the registry's sources again. Without a registry, the custom measurement spool is relayed
    from the queue's new files to the outputs that the agents configure for it and to an hourly digest.
    """
    out_dir = out_dir or new_shared_path(spark, "plugins")
    agent_configs = read_table(spark, data_dir, "agent_configs")
    for run_no, queued in pending_runs(
        spark, data_dir, out_dir, *([] if registry else ["envelopes"])
    ):
        plugins = registry or Registry(
            relay_source("spool", *queued), digest_output("digest", inputs=["spool"])
        )
        run_fleet(agent_configs, [], out_dir, plugins, run_no)
    return delivered_records(spark, out_dir, registry)


def publish_json_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each envelope routed to a topic or console once, as indented JSON in its destination directory."""
    messages = read_table(spark, data_dir, "envelopes")
    return publish(
        messages,
        _load_configs(spark, data_dir),
        out_dir or new_shared_path(spark, "messages"),
    )


def stream_counter_flush(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Compute each node's ten-second counter sums from the datagram stream and also store them as application envelopes."""
    job = CounterFlush(spark, out_dir or new_shared_path(spark, "counter-flush"))
    return job.run(read_stream(spark, data_dir, "datagrams", intake), intake)


def stream_counters_to_chart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Maintain fleet-wide per-minute counter totals from the datagram stream via stored points."""
    job = CounterChart(spark, out_dir or new_shared_path(spark, "counter-chart"))
    return job.run(read_stream(spark, data_dir, "datagrams", intake), intake)


def stream_route_envelopes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Deliver each streamed envelope to the directory of every output its sender routes to, and return the deliveries.

    If an output fails, the others continue, its deliveries are saved for retry on the next run, and the job fails at the end.
    """
    job = Router(
        spark,
        out_dir or new_shared_path(spark, "router"),
        _load_configs(spark, data_dir),
    )
    delivered = job.run(read_stream(spark, data_dir, "envelopes", intake), intake)
    job.dispatcher.require_delivered()
    return delivered


def stream_agent_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
    registry: Registry | None = None,
) -> DataFrame:
    """Run the streaming agents, collecting each input at its own interval, and report each envelope's outputs.

    Outputs in `registry` receive deliveries in addition to the built-in ones.
    """
    job = AgentRun(
        spark,
        out_dir or new_shared_path(spark, "agent-stream"),
        _load_configs(spark, data_dir),
        registry,
    )
    streams = [
        read_stream(spark, data_dir, name, intake)
        for name in ("host_samples", "datagrams")
    ]
    collected = job.run(job.inputs(*streams), intake)
    job.dispatcher.require_delivered()
    return collected


def stream_closed_counter_flushes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
    lateness_seconds: int = MINUTE,
) -> DataFrame:
    """Emit each ten-second counter sum once, when the watermark closes its window, and report late rows."""
    job = FinalizedFlushes(
        spark, out_dir or new_shared_path(spark, "closed-flushes"), lateness_seconds
    )
    return job.run(read_stream(spark, data_dir, "datagram_arrivals", intake), intake)


def flush_counter_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
    lateness_seconds: int = MINUTE,
    max_ahead_seconds: int = MAX_AHEAD_SECONDS,
) -> DataFrame:
    """Enqueue each agent's ten-second counter sums from the state store once as envelopes, and report late rows.

    The watermark advances after each batch. Without `max_files`, all pending files form one batch.
    Future-dated datagrams do not advance the watermark, and those more than `max_ahead_seconds` ahead are quarantined.
    """
    out_dir = out_dir or new_shared_path(spark, "counter-windows")
    job = WindowedFlushes(
        spark, out_dir, lateness_seconds, max_ahead_seconds=max_ahead_seconds
    )
    return job.run(
        read_stream(spark, data_dir, "datagrams", intake.whole_backlog()), intake
    )


def stream_plugin_agent_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
    now: DatetimeLike = AS_OF,
    plugins: StreamPlugins | None = None,
) -> DataFrame:
    """Run streaming agents on registered sources and sinks, sending each interval's records once to every routed output.

    A catch-up run sends the intervals that have ended by `now`; a continuous run uses its messages' event times.
    Without `plugins`, every input reads the envelopes in `data_dir`, and every output is written as Parquet.
    """
    plugins = plugins or StreamPlugins(
        {FALLBACK_PLUGIN: ParquetQueueSource(f"{data_dir}/envelopes.parquet")},
        {FALLBACK_PLUGIN: ParquetSink()},
    )
    job = PluginAgent(
        spark,
        out_dir or new_shared_path(spark, "plugin-agents"),
        _load_configs(spark, data_dir),
        plugins,
    )
    return job.keep_running(intake) if intake.interval else job.catch_up(now, intake)


def run_outputs_independently(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
    paused: str = "",
    registry: Registry | None = None,
) -> DataFrame:
    """Run each output as an independent consumer of the shared queue, and report its backlog per load.

    Each run on a directory is one load. `paused` is a comma-separated list of outputs that consume nothing in this run.
    Each output in `registry` also has its own offset, which starts at the beginning of the queue.
    """
    out_dir = out_dir or new_shared_path(spark, "outputs")
    registry = require_outputs_only(registry)
    job = IndependentOutputs(
        spark,
        out_dir,
        registry.wired_into(_load_configs(spark, data_dir)),
        registry.senders(),
    )
    stream = read_stream(spark, data_dir, "envelopes", intake)
    return job.run(stream, intake, paused.split(",") if paused else ())


def account_agent_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize what each agent receives, drops and sums, from raw files in configs/ and payloads/ under `data_dir`."""
    out_dir = out_dir or new_shared_path(spark, "agent-files")
    parsed_configs = materialize(
        configs.parse_configs(feeds.read_config_files(spark, f"{data_dir}/configs"))
    )
    with cached(
        counters.parse_payload_lines(
            feeds.read_payload_lines(spark, f"{data_dir}/payloads"), parsed_configs
        )
    ) as parsed_lines:
        summary, *_ = run_concurrently(
            spark,
            partial(
                save,
                counters.summarize_payload_lines(parsed_lines),
                f"{out_dir}/account",
            ),
            partial(
                save, counters.rejected(parsed_lines), f"{out_dir}/quarantine/lines"
            ),
            partial(
                save,
                parsed_configs.filter("NOT readable").select("agent_id"),
                f"{out_dir}/unreadable_configs",
            ),
        )
    return summary


def _load_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return configs.parse_configs(read_table(spark, data_dir, "agent_configs"))
