"""Tests for individual chart queries and lookups, as an application would call them."""

import json

import pytest

from tallyfleet.functions.ranges import TimeRange
from tallyfleet.operators import catalog, charts, requests, tree
from tallyfleet.plans import AS_OF
from tallyfleet.plans.charts import long_range_charts_from_tiers, packed_chart_series
from tallyfleet.plans.requests import answer_instance_requests
from tallyfleet.sources.tables import load
from tests.compare import assert_rows, records
from tests.made_up import add_file, at, make_df, points


@pytest.mark.parametrize(
    ("text", "width", "count"),
    [
        ("1h", 60, 61),
        ("1d", 60, 1441),
        ("24h", 300, 289),
        ("7d", 300, 2017),
        ("30d", 600, 4321),
        ("90d", 1800, 4321),
    ],
)
def test_range_string_determines_bucket_width_and_count(text, width, count):
    time_range = TimeRange.parse(text)
    assert (time_range.bucket_seconds, len(time_range.bucket_starts(AS_OF))) == (
        width,
        count,
    )


@pytest.mark.parametrize(
    "text",
    ["", None, "60", "1H", "1h ", "1h\n", "-1h", "1.5h", "12345s", "٣h", "1h OR 1=1"],
)
def test_malformed_range_raises(spark, text):
    with pytest.raises(ValueError, match="range"):
        charts.build_host_chart(make_df(spark, "points", []), "cpu", text, AS_OF)


def test_unknown_charts_and_invalid_arguments_raise(spark):
    empty_df = make_df(spark, "points", [])
    for invalid_call in (
        lambda: charts.build_host_chart(empty_df, "node", "1h", AS_OF),
        lambda: charts.build_host_chart(empty_df, "cpu", "1h", AS_OF, node=""),
        lambda: charts.counter_chart(empty_df, "1h", AS_OF, instance=""),
        lambda: catalog.instances_on_node(empty_df, ""),
        lambda: catalog.page(empty_df, begin=-1),
        lambda: tree.find_entries(empty_df, "node"),
    ):
        with pytest.raises(ValueError):
            invalid_call()


@pytest.mark.parametrize(
    ("fill", "values"),
    [
        ("null", [4.0, None, 2.0, None]),
        ("zero", [4.0, 0.0, 2.0, 0.0]),
        ("previous", [4.0, 2.0, 2.0, None]),
        ("omit", [4.0, 2.0]),
    ],
)
def test_single_node_chart_applies_fill_strategy(spark, fill, values):
    samples = [(-900, 99.0), (-500, 1.0), (-500, 3.0), (0, 4.0), (1e-6, 99.0)]
    rows = points(
        *[
            {"ingest_time": at(second), "point_value": value}
            for second, value in samples
        ],
        {"node_ip": "b"},
    )
    chart_df = charts.build_host_chart(
        make_df(spark, "points", rows),
        "cpu",
        "15m",
        "2025-06-30 12:07:30",
        node="a",
        fill=fill,
    )
    assert [
        row["mean_value"] for row in records(charts.sort_newest_first(chart_df))
    ] == values


def test_counter_chart_supports_wildcards_and_either_time_column(spark):
    late_point = {
        "instance": "x",
        "node_ip": None,
        "sample_time": at(-7200),
        "ingest_time": at(0),
    }
    rows = points({"instance": "x"}, {"instance": "y"}, late_point)
    counters_df = make_df(
        spark, "points", [{**row, "measurement": "application"} for row in rows]
    )

    def get_totals(**options):
        return charts.counter_chart(
            counters_df, "1h", AS_OF, fill=charts.FillStrategy.OMIT, **options
        ).drop("bucket_start")

    assert_rows(get_totals(), [("x", 2.0), ("y", 1.0)])
    assert_rows(get_totals(node="a"), [("x", 1.0), ("y", 1.0)])
    assert_rows(get_totals(instance="x"), [("x", 2.0)])
    assert_rows(get_totals(node="a", instance="y"), [("y", 1.0)])
    assert_rows(get_totals(instance="x", clock="sample_time"), [("x", 1.0)])


def test_longest_range_is_fully_returned_in_bounded_chunks(spark):
    requests_df = make_df(spark, "api_requests", [(1, at(0), "cpu", "a", "9999w")])
    points_df = make_df(
        spark, "points", points({"ingest_time": at(-300 * 10_001), "point_value": 7.0})
    )
    responses_df = requests.packed_chart_answers(requests_df, points_df)
    chunk_sizes_df = responses_df.selectExpr(
        "chunk_no", "size(bucket_values)", "array_position(bucket_values, 7D)"
    )
    assert_rows(
        chunk_sizes_df,
        [
            (chunk_no, 5000 if chunk_no < 4031 else 2985, 2 * (chunk_no == 2))
            for chunk_no in range(4032)
        ],
    )
    assert_rows(
        responses_df.filter("chunk_no = 2").select("newest_bucket"),
        [(at(-150 - 300 * 10_000),)],
    )


def test_dashboard_response_orders_series_values_newest_first(spark, tmp_path):
    add_file(
        tmp_path,
        "points",
        points(
            {
                "measurement": "interfaces",
                "instance": "speed",
                "tags": {"interface": "lo"},
            }
        ),
    )
    packed_chart_series(spark, str(tmp_path), f"{tmp_path}/out", time_range="5m")
    (line,) = [
        line
        for path in tmp_path.glob("out/replies/*/*.json")
        for line in path.read_text().splitlines()
    ]
    times = ["2025-06-30T12:05:00Z", "2025-06-30T12:00:00Z"]
    series = {
        "tags": {"instance": "speed", "interface": "lo"},
        "times": times,
        "values": [1.0, None],
    }
    assert json.loads(line) == {
        "node_ip": "a",
        "measurement": "interfaces",
        "series": [series],
    }


def test_catalog_lookups(spark):
    nodes_df = make_df(
        spark,
        "node_catalog",
        [{"node_ip": address} for address in ("10.1.0.2", "10.1.0.10", "10.1.0.3")],
    )
    instances_df = make_df(spark, "instance_catalog", [("a.b",), ("axb",), ("A.b",)])
    mapping_df = catalog.to_mapping_rows(
        make_df(
            spark,
            "instance STRING, node_ip STRING",
            [("x", "a"), ("y", "a"), ("x", "all")],
        )
    )
    assert (
        catalog.find_nodes(nodes_df).count(),
        catalog.find_nodes(nodes_df, "10.1.0.2").count(),
    ) == (3, 1)
    assert (
        catalog.find_instances(instances_df).count(),
        catalog.find_instances(instances_df, "a.b").count(),
    ) == (3, 1)
    assert [
        row.node_ip for row in catalog.page(nodes_df, begin=1, number=5).collect()
    ] == ["10.1.0.2", "10.1.0.3"]
    assert_rows(catalog.search_instances(instances_df, "a.b"), [("a.b",), ("axb",)])
    assert_rows(catalog.search_instances(instances_df, "a.b", literal=True), [("a.b",)])
    assert_rows(catalog.search_instances(instances_df, "a("), [])
    assert_rows(catalog.instances_on_node(mapping_df, "all"), [("x@all", "x", "all")])
    assert_rows(catalog.nodes_of_instance(mapping_df, "y"), [("y@a", "y", "a")])


def test_finds_module_by_name_with_service_wildcard(spark):
    entries = [
        ("module", "p", "s", "m", None),
        ("module", "p", "t", "m", None),
        ("module", "q", "s", "m", None),
    ]
    assert_rows(
        tree.find_entries(
            make_df(spark, "view_entries", entries), "module", "p", "all", "m"
        ),
        entries[:2],
    )


def test_handles_hundreds_of_distinct_search_patterns(spark):
    search_requests = [
        {"request_id": i, "route": "search", "search_text": f"^n{i}$"}
        for i in range(400)
    ]
    instances_df = make_df(
        spark, "instance_catalog", [(f"n{i}",) for i in range(0, 400, 2)]
    )
    matches_df = requests.answer_instance_lookups(
        make_df(spark, "api_requests", search_requests), instances_df
    )
    assert_rows(matches_df, [(i, f"n{i}", False) for i in range(0, 400, 2)])


def test_invalid_searches_are_reported(spark, awkward, tmp_path):
    answer_instance_requests(spark, str(awkward), str(tmp_path))
    assert_rows(
        load(spark, f"{tmp_path}/invalid_searches").select("search_text").distinct(),
        [("a(",), ("[a-",)],
    )
