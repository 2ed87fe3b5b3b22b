"""Batch jobs that validate and answer the server's API read requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.operators import requests
from tallyfleet.operators.trigrams import TrigramIndex
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import new_shared_path
from tallyfleet.sources.inputs import read_table, read_tables
from tallyfleet.sources.tables import save


def validate_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status, plus the time range, bucket width and aggregation for chart requests."""
    validated = requests.validate_requests(read_table(spark, data_dir, "api_requests"))
    return validated.select(
        "request_id", "status", "range_seconds", "bucket_seconds", "method"
    )


def answer_node_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time buckets for each host chart request, using its node, measurement, time range and request time."""
    return requests.answer_host_charts(
        *read_tables(spark, data_dir, "api_requests", "points")
    )


def answer_application_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time buckets for each counter chart request, covering one or all nodes and one or all instances."""
    return requests.answer_counter_charts(
        *read_tables(spark, data_dir, "api_requests", "points")
    )


def packed_chart_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full chart responses, splitting each series into numbered chunks and filling missing buckets with null."""
    return requests.packed_chart_answers(
        *read_tables(spark, data_dir, "api_requests", "points")
    )


def answer_node_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue rows for each node list request, along with the server timestamp."""
    return requests.answer_node_lists(
        *read_tables(spark, data_dir, "api_requests", "node_catalog")
    )


def answer_mapping_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping rows for each request for a node's instances or an instance's nodes."""
    return requests.answer_mappings(
        *read_tables(spark, data_dir, "api_requests", "instance_mapping")
    )


def answer_view_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view entries matching each project, service or module lookup, supporting wildcards at any level."""
    return requests.answer_tree_lookups(
        *read_tables(spark, data_dir, "api_requests", "view_entries")
    )


def answer_instance_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the instance names matching each lookup or pattern search, and write invalid patterns to a table.

    If `index_dir` is set, searches use the latest index written there by `build_search_index`.
    """
    api_requests, instances = read_tables(
        spark, data_dir, "api_requests", "instance_catalog"
    )
    index = TrigramIndex.open(spark, f"{index_dir}/search_index") if index_dir else None
    responses, _ = run_concurrently(
        spark,
        partial(requests.answer_instance_lookups, api_requests, instances, index),
        partial(
            save,
            requests.invalid_searches(api_requests),
            f"{out_dir or new_shared_path(spark, 'searches')}/invalid_searches",
        ),
    )
    return responses


def build_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the trigram index for the instance catalogue and return the number of names containing each trigram."""
    index = TrigramIndex.of(read_table(spark, data_dir, "instance_catalog"))
    return index.save(
        f"{out_dir or new_shared_path(spark, 'search-index')}/search_index"
    ).frequencies
