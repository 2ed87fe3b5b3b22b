"""Custom source and output plugins, registered by name and routed like the built-in ones."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.agent.outputs import BUILT_IN_OUTPUTS, UNREGISTERED, Send
from tallyfleet.functions.clock import bucket_start, format_record_time, add_seconds
from tallyfleet.functions.maps import (
    nested_literal,
    literal_map,
    merge_maps,
    drop_null_values,
)
from tallyfleet.functions.text import null_to_empty
from tallyfleet.measurements import HOST_KEY, MEASUREMENTS
from tallyfleet.operators.configs import find_plugin_by_name
from tallyfleet.operators.envelopes import build_envelope_body
from tallyfleet.operators.joins import salted_join, spread_join
from tallyfleet.sources.folders import materialize


@dataclass(frozen=True)
class Source:
    """An input plugin that runs on every agent configured with an active input called `name`.

    `collect` takes those agents (agent_id, node_name, node_ip, interval_seconds, settings) and returns their
    records (agent_id, collected_at, tags, fields). Per-agent duration and settings override the defaults here.
    """

    name: str
    collect: Callable[[DataFrame], DataFrame]
    interval_seconds: int = 10
    settings: Mapping[str, str] = field(default_factory=dict)
    records_per_envelope: int = 1000

    def agents(self, configs: DataFrame) -> DataFrame:
        """Return the agents that run this source, with their effective interval and settings."""
        plugin = F.col("plugin")
        interval = F.when(plugin["duration"] > 0, plugin["duration"]).otherwise(
            self.interval_seconds
        )
        return (
            configs.withColumn(
                "plugin", find_plugin_by_name("active_inputs", self.name)
            )
            .filter(plugin.isNotNull())
            .select(
                "agent_id",
                *[null_to_empty(name).alias(name) for name in HOST_KEY],
                interval.alias("interval_seconds"),
                merge_maps(_settings_literal(self.settings), plugin["settings"]).alias(
                    "settings"
                ),
            )
        )

    def envelopes(self, configs: DataFrame) -> DataFrame:
        """Collect records, tag them with their agent's identity and group them into envelopes per agent and interval.

        Each interval is split into enough envelopes to keep their record counts near or below `records_per_envelope`.
        """
        agents = self.agents(configs)
        interval = F.col("interval_seconds")
        identity_tags = literal_map({name: F.col(name) for name in HOST_KEY})
        collected = self.collect(agents).select(
            "agent_id", "collected_at", "tags", "fields"
        )
        records = salted_join(
            collected, agents, ["agent_id"], by=["collected_at"]
        ).select(
            "agent_id",
            add_seconds(bucket_start("collected_at", interval), interval).alias(
                "published_at"
            ),
            format_record_time("collected_at").alias("time"),
            merge_maps(drop_null_values(F.col("tags")), identity_tags).alias("tag"),
            drop_null_values(F.col("fields")).alias("field"),
        )
        return _bundle_into_envelopes(records, self.name, self.records_per_envelope)


@dataclass(frozen=True)
class Output:
    """An output plugin that receives the deliveries routed to `name`; see `agent.outputs` for the `send` contract.

    Agents that do not configure this output route `inputs` to it by default. Per-agent settings override
    the defaults here.
    """

    name: str
    send: Send
    inputs: Sequence[str] = ()
    settings: Mapping[str, str] = field(default_factory=dict)

    def wired_into(self, configs: DataFrame) -> DataFrame:
        """Apply this output's default settings and routes to the configurations."""
        defaults = _settings_literal(self.settings)

        def with_defaults(output: Column) -> Column:
            merged = output.withField(
                "settings", merge_maps(defaults, output["settings"])
            )
            return F.when(output["name"] == self.name, merged).otherwise(output)

        default_output = F.struct(
            F.lit(self.name).alias("name"),
            F.lit(True).alias("active"),
            defaults.alias("settings"),
            nested_literal(
                dict.fromkeys(self.inputs, True), "MAP<STRING, BOOLEAN>"
            ).alias("inputs"),
            nested_literal(list(self.inputs), "ARRAY<STRING>").alias("routed"),
        )
        is_unconfigured = find_plugin_by_name("outputs", self.name).isNull()
        outputs = F.when(
            is_unconfigured, F.concat("active_outputs", F.array(default_output))
        )
        return configs.withColumn(
            "active_outputs",
            outputs.otherwise(F.transform("active_outputs", with_defaults)),
        )


class Registry:
    """Registry of the custom sources and outputs that a fleet runs in addition to the built-in ones."""

    def __init__(self, *plugins: Source | Output):
        self.sources: dict[str, Source] = {}
        self.outputs: dict[str, Output] = {}
        for plugin in plugins:
            self.register(plugin)

    def register(self, plugin: Source | Output) -> None:
        """Register a plugin. Its name must be unused and valid as a directory name."""
        is_source = isinstance(plugin, Source)
        registered, reserved = (
            (self.sources, MEASUREMENTS)
            if is_source
            else (self.outputs, [*BUILT_IN_OUTPUTS, UNREGISTERED])
        )
        validate_plugin_name(plugin.name)
        if plugin.name in registered or plugin.name in reserved:
            raise ValueError(f"the name {plugin.name!r} is taken")
        if is_source and min(plugin.interval_seconds, plugin.records_per_envelope) < 1:
            raise ValueError(
                "a source needs an interval of at least one second, and room for a record per envelope"
            )
        registered[plugin.name] = plugin

    def senders(self) -> dict[str, Send]:
        """Return the send functions of all built-in and registered outputs, keyed by name."""
        return {
            **BUILT_IN_OUTPUTS,
            **{name: output.send for name, output in self.outputs.items()},
        }

    def wired_into(self, configs: DataFrame) -> DataFrame:
        """Apply the default settings and routes of all registered outputs to the configurations."""
        for output in self.outputs.values():
            configs = output.wired_into(configs)
        return configs


def require_outputs_only(registry: Registry | None) -> Registry:
    """Return a registry for streaming. A `Source` is not replayable, so raise rather than silently ignore it."""
    if registry and registry.sources:
        raise ValueError(
            "a stream takes only outputs from a registry; write a source for it as a StreamSource"
        )
    return registry or Registry()


def validate_plugin_name(name: str) -> None:
    """Raise ValueError if the plugin name is not safe to use as a directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} is not a valid plugin name")


def _bundle_into_envelopes(
    records: DataFrame, measurement: str, records_per_envelope: int
) -> DataFrame:
    """Hash-partition each interval's records into envelopes, materializing them first to keep their IDs stable."""
    interval_key = ["agent_id", "published_at"]
    records_with_ids = materialize(
        records.withColumn("record_id", F.monotonically_increasing_id())
    )
    counts = records_with_ids.groupBy(*interval_key).agg(
        F.ceil(F.count("*") / records_per_envelope).alias("parts")
    )
    return (
        spread_join(records_with_ids, counts, interval_key, by=["record_id"])
        .groupBy(*interval_key, F.pmod(F.xxhash64("record_id"), "parts"))
        .agg(F.collect_list(F.struct("time", "tag", "field")).alias("records"))
        .select(
            *interval_key,
            F.lit(measurement).alias("measurement"),
            F.size("records").alias("record_count"),
            build_envelope_body(F.lit(measurement), F.col("records")).alias("body"),
        )
    )


def _settings_literal(settings: Mapping[str, str]) -> Column:
    return nested_literal(dict(settings), "MAP<STRING, STRING>")
