"""Publishes queued envelopes to topic and console outputs, without duplicates across runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.text import present
from tallyfleet.operators.envelopes import (
    pretty_print_body,
    parse_envelopes,
    readable,
    deduplicate_messages,
)
from tallyfleet.operators.joins import broadcast_if_small
from tallyfleet.operators.routing import (
    MESSAGE_OUTPUTS,
    destination,
    select_publisher_outputs,
    route,
    unaddressed_outputs,
)
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import materialize
from tallyfleet.sources.stores import message_log
from tallyfleet.sources.tables import AppendTable, save

_OUTBOX_SCHEMA = """
    message_id BIGINT, output_name STRING, destination STRING, measurement STRING, record_count INT, message STRING
"""


def publish(messages: DataFrame, configs: DataFrame, out_dir: str) -> DataFrame:
    """Publish new messages and return all messages published so far.

    New messages are first committed to an outbox, and each outbox batch is then copied to the destinations.
    If the job fails between these steps, the next run completes the copy.
    """
    spark = messages.sparkSession
    outbox = AppendTable(spark, f"{out_dir}/outbox", _OUTBOX_SCHEMA)
    routes = broadcast_if_small(
        materialize(
            select_publisher_outputs(configs).select("agent_id", "active_outputs")
        )
    )
    unpublished = (
        route(readable(parse_envelopes(deduplicate_messages(messages))), routes)
        .select("*", destination())
        .filter(present("destination"))
        .join(outbox.read(), ["message_id", "output_name"], "left_anti")
        .withColumn("message", pretty_print_body(F.col("body")))
    )
    outbox.append(unpublished, batch_id=max(outbox.batch_ids(), default=-1) + 1)

    def copy_pending_batches(output_name: str) -> None:
        output_log = message_log(spark, f"{out_dir}/outputs/{output_name}")
        for batch_id in sorted(set(outbox.batch_ids()) - set(output_log.batch_ids())):
            output_df = outbox.read_batches([batch_id]).filter(
                F.col("output_name") == output_name
            )
            output_log.append(output_df.withColumnRenamed("message", "body"), batch_id)

    save_unaddressed = partial(
        save, unaddressed_outputs(configs), f"{out_dir}/unaddressed_outputs"
    )
    run_concurrently(
        spark,
        save_unaddressed,
        *[partial(copy_pending_batches, name) for name in MESSAGE_OUTPUTS],
    )
    return outbox.read()
