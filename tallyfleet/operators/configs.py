"""Parse agent configs into node identity, inputs and routes, and detect faults that prevent startup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.json_text import is_json_true, with_json_object
from tallyfleet.functions.text import include_entries
from tallyfleet.sources.schemas import CONFIG_JSON_SCHEMA

# Defaults for settings missing from an agent's config file.
DEFAULT_NODE_NAME = "unknown"
DEFAULT_BUFFER_SIZE = 1000

CONSOLE_TYPES = ("stdout", "stderr")

# Faults that only leave an agent idle, unless a registered plugin supplies the missing input or output.
IDLE_FAULTS = ("no_input", "no_output")

_FAULT_CONDITIONS = {
    "no_input": "size(active_inputs) = 0",
    "no_output": "size(active_outputs) = 0",
    "duplicate_input": "size(array_distinct(input_names)) < size(input_names)",
    "duplicate_output": "size(array_distinct(output_names)) < size(output_names)",
    "dangling_route": "size(array_except(flatten(active_outputs.routed), input_names)) > 0",
    "dead_output": """
        exists(active_outputs, plugin -> size(plugin.routed) = 0 AND array_contains(map_values(plugin.inputs), false))
    """,
    "bad_setting": f"""
        exists(active_inputs, plugin -> plugin.name = 'application'
            AND plugin.settings.udp_address IS NULL AND plugin.settings.unix_address IS NULL)
        OR exists(active_outputs, plugin -> CASE
            WHEN plugin.name = 'console' THEN coalesce(plugin.settings.type, '') NOT IN {CONSOLE_TYPES}
            WHEN plugin.name = 'topic' THEN plugin.settings.address IS NULL OR plugin.settings.topic IS NULL
            WHEN plugin.name IN ('docstore', 'tsdb')
                THEN plugin.settings.address IS NULL OR plugin.settings.db_name IS NULL
            ELSE false END)
    """,
}


def parse_configs(agent_configs: DataFrame) -> DataFrame:
    """Return one row per agent with its resolved node identity and plugin arrays, without a shuffle.

    `inputs` and `outputs` hold all plugins in file order; `active_inputs` and `active_outputs` hold the enabled ones.
    An output's `routed` lists the inputs it sets to true. An agent that is not `readable` has no plugins.
    """

    def parse_plugin(raw: Column, **extra_fields: Column) -> Column:
        return F.struct(
            raw["plugin_name"].alias("name"),
            is_json_true(raw["active"]).eqNullSafe(True).alias("active"),
            F.coalesce(raw["config"], F.create_map()).alias("settings"),
            *[field.alias(name) for name, field in extra_fields.items()],
        )

    def parse_output(raw: Column) -> Column:
        flags = F.coalesce(
            F.transform_values(raw["inputs"], lambda _, flag: is_json_true(flag)),
            F.create_map(),
        )
        return parse_plugin(
            raw,
            inputs=flags,
            routed=F.map_keys(F.map_filter(flags, lambda _, flag: flag)),
        )

    is_readable = F.isnotnull("config")
    node = F.col("config.node")
    name = F.when(node["name"] == "", F.col("host_name")).otherwise(
        F.coalesce(node["name"], F.lit(DEFAULT_NODE_NAME))
    )
    node_ip = F.coalesce(F.nullif(node["ip"], F.lit("")), "local_ip")
    buffer_size = F.coalesce(
        node["transfer_queue"]["buffer_size"], F.lit(DEFAULT_BUFFER_SIZE)
    )
    inputs = F.transform(
        "config.input_plugin", lambda raw: parse_plugin(raw, duration=raw["duration"])
    )
    return (
        with_json_object(agent_configs, "config", "config_json", CONFIG_JSON_SCHEMA)
        .select(
            "agent_id",
            is_readable.alias("readable"),
            F.when(is_readable, name).alias("node_name"),
            F.when(is_readable, node_ip).alias("node_ip"),
            F.when(is_readable, buffer_size).alias("buffer_size"),
            F.coalesce(inputs, F.array()).alias("inputs"),
            F.coalesce(
                F.transform("config.output_plugin", parse_output), F.array()
            ).alias("outputs"),
        )
        .selectExpr(
            "*",
            "filter(inputs, plugin -> plugin.active) AS active_inputs",
            "filter(outputs, plugin -> plugin.active) AS active_outputs",
        )
    )


def find_plugin_by_name(plugins: Column | str, name: Column | str) -> Column:
    """Return the first plugin in the array with the given name, or null if there is none."""
    return F.get(F.filter(plugins, lambda plugin: plugin["name"] == name), 0)


def with_faults(configs: DataFrame) -> DataFrame:
    """Add `faults`, the sorted names of the validation checks that each parsed config fails."""
    faults = F.array_compact(
        F.array(
            *[
                F.when(F.expr(_FAULT_CONDITIONS[fault]), fault)
                for fault in sorted(_FAULT_CONDITIONS)
            ]
        )
    )
    with_plugin_names = configs.selectExpr(
        "*",
        "array_compact(active_inputs.name) AS input_names",
        "array_compact(active_outputs.name) AS output_names",
    )
    return with_plugin_names.select(
        *configs.columns,
        F.when(F.col("readable"), faults)
        .otherwise(F.lit(["unreadable"]))
        .alias("faults"),
    )


def check_agent_startup(configs: DataFrame) -> DataFrame:
    """Return each agent's identity, its faults and whether it can start."""
    return with_faults(configs).selectExpr(
        "agent_id",
        "node_name",
        "node_ip",
        "buffer_size",
        "faults",
        "size(faults) = 0 AS starts",
    )


def build_input_registry(configs: DataFrame) -> DataFrame:
    """Return one row per configured input, including inactive ones."""
    return configs.select(
        "agent_id", F.posexplode("inputs").alias("input_no", "plugin")
    ).select(
        "agent_id",
        "input_no",
        F.col("plugin.name").alias("plugin_name"),
        F.col("plugin.duration").alias("duration_seconds"),
        "plugin.active",
        "plugin.settings",
        include_entries(F.col("plugin.settings.include")).alias("include_entries"),
    )


def build_route_table(configs: DataFrame) -> DataFrame:
    """Return one row per configured input-to-output route; `route_state` is live or the reason it is inactive."""
    route_state = """
        CASE WHEN NOT plugin.active THEN 'output_off'
             WHEN marked IS NOT TRUE THEN 'route_off'
             WHEN array_contains(inputs.name, input_name) IS NOT TRUE THEN 'input_missing'
             WHEN array_contains(active_inputs.name, input_name) IS NOT TRUE THEN 'input_off'
             ELSE 'live' END
    """
    return (
        configs.select(
            "agent_id",
            "inputs",
            "active_inputs",
            F.posexplode("outputs").alias("output_no", "plugin"),
        )
        .select("*", F.explode("plugin.inputs").alias("input_name", "marked"))
        .selectExpr(
            "agent_id",
            "output_no",
            "input_name",
            "plugin.name AS output_name",
            f"{route_state} AS route_state",
        )
    )
