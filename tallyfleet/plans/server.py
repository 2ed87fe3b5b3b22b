"""End-to-end batch job covering the full server workflow."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.operators import history, requests
from tallyfleet.operators.history import CatalogHistory
from tallyfleet.operators.replay import replay_commands
from tallyfleet.plans.tree import save_tree
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import new_shared_path
from tallyfleet.sources.inputs import read_table, read_tables
from tallyfleet.sources.tables import save


def server_run_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run both syncs, apply admin commands and answer API requests; return the response row count per request.

    Responses are point-in-time: a request sees only the points ingested and commands in effect at request time.
    The final catalogs and tree are written to `out_dir`, with one table per response type under replies. Chart
    responses include every bucket of each series, even empty ones. Invalid search patterns go to invalid_searches.
    """
    out_dir = out_dir or new_shared_path(spark, "server")
    points, commands, api_requests = read_tables(
        spark, data_dir, "points", "admin_commands", "api_requests"
    )
    timed_commands = history.with_effective_times(commands)

    def process_nodes() -> DataFrame:
        catalog = CatalogHistory.of_nodes(
            read_table(spark, data_dir, "node_catalog"), points, timed_commands
        )
        save(catalog.final(), f"{out_dir}/node_catalog")
        return catalog.at_request_time(
            requests.answer_node_lists(api_requests, catalog.names()), api_requests
        )

    def process_instances() -> DataFrame:
        catalog = CatalogHistory.of_instances(
            read_table(spark, data_dir, "instance_catalog"), points, timed_commands
        )
        save(catalog.final(), f"{out_dir}/instance_catalog")
        save(requests.invalid_searches(api_requests), f"{out_dir}/invalid_searches")
        return catalog.at_request_time(
            requests.answer_instance_lookups(api_requests, catalog.names()),
            api_requests,
        )

    def process_mappings() -> DataFrame:
        mapping_history = history.build_mapping_history(
            read_table(spark, data_dir, "instance_mapping"), points
        )
        return history.answer_mappings_as_of(
            api_requests, save(mapping_history, f"{out_dir}/instance_mapping")
        )

    def process_entries() -> DataFrame:
        replay_result = replay_commands(
            read_table(spark, data_dir, "view_entries"), commands
        )
        save_tree(replay_result, out_dir)
        return history.answer_tree_lookups_as_of(
            api_requests, replay_result, timed_commands
        )

    handlers = {
        "charts": partial(requests.packed_chart_answers, api_requests, points),
        "nodes": process_nodes,
        "instances": process_instances,
        "mappings": process_mappings,
        "entries": process_entries,
    }

    def save_responses(kind: str) -> DataFrame:
        return save(handlers[kind](), f"{out_dir}/replies/{kind}").select("request_id")

    responses = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *[partial(save_responses, kind) for kind in handlers]),
    )
    return (
        requests.validate_requests(api_requests)
        .join(responses.groupBy("request_id").count(), "request_id", "left")
        .select(
            "request_id",
            "requested_at",
            "route",
            "status",
            F.zeroifnull("count").alias("reply_rows"),
        )
    )
