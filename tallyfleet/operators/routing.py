"""Route envelopes to outputs based on the sending agent's configuration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.operators.configs import CONSOLE_TYPES, find_plugin_by_name
from tallyfleet.operators.joins import salted_join

# The outputs that publish envelopes as JSON messages.
MESSAGE_OUTPUTS = ("console", "topic")


def route(messages: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one delivery per message and distinct active output name that has the message's `measurement` enabled.

    Adds `output_name` and that output's `settings`. An output with no enabled measurements receives no messages.
    """
    return with_routes(messages, configs).select(*messages.columns, F.inline("routes"))


def with_routes(messages: DataFrame, configs: DataFrame) -> DataFrame:
    """Add `routes`, an array of (output_name, settings) structs. Messages from unknown agents are dropped."""

    def build_route(name: Column) -> Column:
        return F.struct(
            name.alias("output_name"),
            find_plugin_by_name("wanting", name)["settings"].alias("settings"),
        )

    matching_outputs = F.filter(
        "active_outputs",
        lambda output: output["name"].isNotNull()
        & F.array_contains(output["routed"], F.col("measurement")),
    )
    pruned_outputs = F.transform(
        "active_outputs", lambda output: output.dropFields("active", "inputs")
    )
    return (
        salted_join(
            messages,
            configs.select("agent_id", pruned_outputs.alias("active_outputs")),
            ["agent_id"],
            by=["message_id"],
        )
        .withColumn("wanting", matching_outputs)
        .select(
            *messages.columns,
            F.transform(F.array_distinct("wanting.name"), build_route).alias("routes")
        )
    )


def select_publisher_outputs(configs: DataFrame) -> DataFrame:
    """Keep only the first active console output and the first active topic output in each configuration."""
    first_outputs = F.array(
        *[find_plugin_by_name("active_outputs", name) for name in MESSAGE_OUTPUTS]
    )
    return configs.withColumn("active_outputs", F.array_compact(first_outputs))


def destination() -> Column:
    """Return a delivery's destination (a topic name, stdout or stderr), or null if no valid one is configured."""
    name = F.col("output_name")
    settings = F.col("settings")
    console_stream = F.when(settings["type"].isin(*CONSOLE_TYPES), settings["type"])
    return (
        F.when(name == "topic", settings["topic"])
        .when(name == "console", console_stream)
        .alias("destination")
    )


def unaddressed_outputs(configs: DataFrame) -> DataFrame:
    """Return the publisher outputs that have no valid destination, with their settings."""
    outputs = select_publisher_outputs(configs).select(
        "agent_id", F.inline("active_outputs")
    )
    return outputs.selectExpr("agent_id", "name AS output_name", "settings").filter(
        destination().isNull()
    )
