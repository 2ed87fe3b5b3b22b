"""Validate and answer a table of read requests in a single batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    MICROS_PER_SECOND,
    bucket_start,
    format_iso_timestamp,
    add_seconds,
)
from tallyfleet.functions.maps import literal_map
from tallyfleet.functions.ranges import bucket_seconds, range_seconds
from tallyfleet.functions.text import (
    all_non_empty,
    null_to_empty,
    present,
    valid_regex_or_null,
)
from tallyfleet.measurements import (
    APPLICATION,
    CHARTS,
    DEVICE_TAGS,
    HOST_CHARTS,
    MEASUREMENTS,
)
from tallyfleet.operators.charts import pack_series
from tallyfleet.operators.joins import salted_join, shuffle_join, spread_join
from tallyfleet.operators.points import (
    chart_tags,
    chart_value,
    filter_chartable,
    filter_by_measurement,
)
from tallyfleet.operators.spans import aggregate_spans
from tallyfleet.operators.tree import PATH_COLUMNS, entity_path_columns
from tallyfleet.operators.trigrams import TrigramIndex, with_required_trigrams
from tallyfleet.operators.wildcards import alias_as_scopes, wildcard_join
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import materialize

# Parameters that must be non-empty for each supported route.
REQUIRED_PARAMETERS = {
    **{route: ("ip", "time_range") for route in HOST_CHARTS},
    "application": ("ip", "time_range", "instance"),
    "nodes": ("ip",),
    "node_instances": ("ip",),
    "instance_nodes": ("instance",),
    "projects": PATH_COLUMNS[:1],
    "services": PATH_COLUMNS[:2],
    "modules": PATH_COLUMNS,
    "instances": (),
    "search": (),
}
TREE_ROUTES = {"projects": "project", "services": "service", "modules": "module"}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's `status` and, for valid chart requests, `range_seconds`, `bucket_seconds` and `method`."""
    route = F.col("route")
    time_range = F.col("time_range")
    has_required_params = F.coalesce(
        *[
            F.when(
                route.isin(
                    [
                        name
                        for name, params in REQUIRED_PARAMETERS.items()
                        if params == required
                    ]
                ),
                all_non_empty(*required),
            )
            for required in dict.fromkeys(REQUIRED_PARAMETERS.values())
        ]
    )
    status = (
        F.when(has_required_params.isNull(), "unknown_route")
        .when(~has_required_params, "missing_parameter")
        .when(route.isin(*CHARTS) & range_seconds(time_range).isNull(), "bad_range")
        .otherwise("ok")
    )
    method_by_route = literal_map({name: MEASUREMENTS[name].method for name in CHARTS})
    is_valid_chart = (F.col("status") == "ok") & route.isin(*CHARTS)
    return requests.withColumn("status", status).withColumns(
        {
            "range_seconds": F.when(is_valid_chart, range_seconds(time_range)),
            "bucket_seconds": F.when(is_valid_chart, bucket_seconds(time_range)),
            "method": F.when(is_valid_chart, method_by_route[route]),
        }
    )


def answer_host_charts(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return the non-empty buckets for each host chart request, using its node, time range and request time."""
    spans = _build_chart_spans(
        _filter_by_route(requests, *HOST_CHARTS), measurement="route", node_ip="ip"
    )
    chart_points = filter_chartable(filter_by_measurement(points, *HOST_CHARTS)).select(
        "*", *chart_tags()
    )
    series_keys = ["instance", *DEVICE_TAGS]
    totals = aggregate_spans(
        chart_points,
        spans,
        ["measurement", "node_ip"],
        series_keys,
        prune_by=["measurement"],
    )
    return totals.select("request_id", *series_keys, "bucket_start", chart_value())


def answer_counter_charts(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return the non-empty buckets for each counter chart request. Node and instance accept the "all" wildcard."""
    spans = _build_chart_spans(
        _filter_by_route(requests, APPLICATION.name),
        node_ip_scope="ip",
        instance_scope="instance",
    )
    counters = filter_by_measurement(points, APPLICATION.name).filter(
        present("instance", "point_value")
    )
    totals = aggregate_spans(
        counters, spans, [], ["instance"], wild=["node_ip", "instance"]
    )
    return totals.select("request_id", "instance", "bucket_start", "sum_value")


def packed_chart_answers(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return the full response to each chart request: all buckets in range per series, newest first, null for gaps.

    A range with more buckets than any standard chart is split into multiple rows, numbered by `chunk_no`.
    """
    host_buckets, counter_buckets = run_concurrently(
        requests.sparkSession,
        lambda: answer_host_charts(requests, points),
        lambda: answer_counter_charts(requests, points).withColumnRenamed(
            "sum_value", "bucket_value"
        ),
    )
    buckets = host_buckets.unionByName(counter_buckets, allowMissingColumns=True)
    bucket_width = F.col("bucket_seconds")
    bucket_ranges = validate_requests(requests).select(
        "request_id",
        "method",
        bucket_width,
        bucket_start("requested_at", bucket_width).alias("newest_bucket"),
        bucket_start(
            add_seconds("requested_at", -F.col("range_seconds")), bucket_width
        ).alias("oldest_bucket"),
    )
    series_keys = ["request_id", "method", "instance", *DEVICE_TAGS]
    return pack_series(
        salted_join(
            buckets.fillna("", DEVICE_TAGS),
            bucket_ranges,
            ["request_id"],
            by=["instance"],
        ),
        series_keys,
    )


def answer_node_lists(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the catalogue rows for each node list request, with the server time so callers can detect stale rows."""
    node_requests = (
        _filter_by_route(requests, "nodes")
        .filter(all_non_empty("ip"))
        .select(
            "request_id",
            F.col("ip").alias("node_ip_scope"),
            format_iso_timestamp("requested_at", 9).alias("server_time"),
        )
    )
    return wildcard_join(node_requests, nodes, ["node_ip"]).select(
        "request_id", *nodes.columns, "server_time"
    )


def answer_mappings(
    requests: DataFrame, mapping: DataFrame, kept: Sequence[str] = ()
) -> DataFrame:
    """Return the mapping rows for each node_instances or instance_nodes request, passing through `kept` columns."""

    def answer_route(route: str, parameter: str, join_key: str) -> DataFrame:
        route_requests = _filter_by_route(requests, route).select(
            "request_id", F.col(parameter).alias(join_key), *kept
        )
        joined = spread_join(
            mapping,
            route_requests.filter(all_non_empty(join_key)),
            [join_key],
            by=["mapping_key"],
        )
        return joined.select("request_id", *mapping.columns, *kept)

    return answer_route("node_instances", "ip", "node_ip").unionByName(
        answer_route("instance_nodes", "instance", "instance")
    )


def answer_tree_lookups(
    requests: DataFrame, entries: DataFrame, kept: Sequence[str] = ()
) -> DataFrame:
    """Return the entries for each tree lookup, passing through `kept` columns. Any path component may be "all"."""
    tree_requests = (
        validate_requests(_filter_by_route(requests, *TREE_ROUTES))
        .filter(F.col("status") == "ok")
        .withColumn("entity", literal_map(TREE_ROUTES)[F.col("route")])
        .withColumns(entity_path_columns())
        .select("request_id", "entity", *alias_as_scopes(PATH_COLUMNS), *kept)
    )
    return wildcard_join(tree_requests, entries, PATH_COLUMNS, on=["entity"]).select(
        "request_id", *entries.columns, *kept
    )


def answer_instance_lookups(
    requests: DataFrame, instances: DataFrame, index: TrigramIndex | None = None
) -> DataFrame:
    """Return the instance names for each lookup and search. `literal_match` flags hits that also match as plain text.

    If no stored trigram `index` is provided, only the part needed by these searches is built.
    """
    lookup_requests = _filter_by_route(requests, "instances").select(
        "request_id", *alias_as_scopes(["instance"])
    )
    lookup_results = wildcard_join(lookup_requests, instances, ["instance"]).select(
        "request_id", "instance"
    )
    search_requests = _select_search_requests(requests)
    patterns = materialize(with_required_trigrams(search_requests))
    matches = (index or TrigramIndex.of(instances, patterns)).matches(patterns)
    search_results = shuffle_join(search_requests, matches, ["search_text"]).select(
        "request_id",
        "instance",
        F.contains("instance", "search_text").alias("literal_match"),
    )
    return lookup_results.unionByName(search_results, allowMissingColumns=True)


def invalid_searches(requests: DataFrame) -> DataFrame:
    """Return the search requests whose text is not a valid regular expression."""
    return _select_search_requests(requests).filter(
        valid_regex_or_null(F.col("search_text")).isNull()
    )


def _filter_by_route(requests: DataFrame, *routes: str) -> DataFrame:
    return requests.filter(F.col("route").isin(*routes))


def _build_chart_spans(requests: DataFrame, **scope_params: str) -> DataFrame:
    """Build each valid chart request's time span, from range start (exclusive) to request time (inclusive)."""
    end_us = F.unix_micros("requested_at") + 1
    return (
        validate_requests(requests)
        .filter(F.col("status") == "ok")
        .select(
            "request_id",
            *[F.col(parameter).alias(name) for name, parameter in scope_params.items()],
            (end_us - F.col("range_seconds") * MICROS_PER_SECOND).alias("first_us"),
            end_us.alias("end_us"),
            "bucket_seconds",
        )
    )


def _select_search_requests(requests: DataFrame) -> DataFrame:
    return _filter_by_route(requests, "search").select(
        "request_id", null_to_empty("search_text").alias("search_text")
    )
