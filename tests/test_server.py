"""Point-in-time correctness of API responses and counter totals."""

import pytest

from tallyfleet.plans.ownership import counters_by_historic_owner
from tallyfleet.plans.server import server_run_end_to_end
from tallyfleet.sources.tables import load
from tests.compare import assert_rows
from tests.made_up import add_file, at, points


@pytest.fixture
def story(tmp_path):
    """Write inputs where a counter moves from module m to n, then it and a node are deleted and re-registered."""
    heartbeats = [
        {"measurement": "node", "ingest_time": at(second), "tags": {"os": os}}
        for second, os in [(10, "v2"), (30, "v3")]
    ]
    counter_points = [
        {
            "measurement": "application",
            "instance": "x",
            "ingest_time": at(second),
            "point_value": float(second),
        }
        for second in (9, 10, 30)
    ]
    commands = [
        (10, "upsert", "module", "p", "s", "n", ["x"], None),
        (20, "delete", "module", "all", "all", "m", None, None),
        (20, "delete", "node", None, None, None, None, "a"),
        (20, "delete", "instance", None, None, None, None, "all"),
    ]
    routes = ["nodes", "instances", "node_instances", "modules"]
    requests = [
        (
            100 * route_index + second,
            at(second),
            route,
            "a",
            None,
            "all",
            "p",
            "all",
            "all",
            None,
        )
        for route_index, route in enumerate(routes)
        for second in (0, 10, 20, 30)
    ]
    requests.append((900, at(10), "application", "all", "5m", "x"))
    requests.append(
        {
            "request_id": 901,
            "requested_at": at(0),
            "route": "search",
            "search_text": "(",
        }
    )
    tables = {
        "points": points(*heartbeats, *counter_points),
        "node_catalog": [{"node_ip": "a", "os": "v1"}],
        "instance_catalog": [("old",)],
        "instance_mapping": [],
        "view_entries": [
            ("service", "p", "s", "", None),
            ("module", "p", "s", "m", ["y", "x", "y"]),
        ],
        "admin_commands": [
            (seq, at(second), *command)
            for seq, (second, *command) in enumerate(commands)
        ],
        "api_requests": requests,
    }
    for name, rows in tables.items():
        add_file(tmp_path, name, rows)
    return tmp_path


def test_responses_reflect_state_as_of_request_time(spark, story):
    server_run_end_to_end(spark, str(story), f"{story}/out")

    def load_replies(kind, *columns):
        return load(spark, f"{story}/out/replies/{kind}").selectExpr(
            "request_id % 100", *columns
        )

    assert_rows(load_replies("nodes", "os"), [(0, "v1"), (10, "v2"), (30, "v3")])
    assert_rows(
        load_replies("instances", "instance"),
        [(0, "old"), (10, "old"), (10, "x"), (30, "x")],
    )
    assert_rows(
        load_replies("mappings", "mapping_key"), [(10, "x@a"), (20, "x@a"), (30, "x@a")]
    )
    assert_rows(load_replies("charts", "bucket_values"), [(0, [19.0, None])])
    assert_rows(load(spark, f"{story}/out/invalid_searches"), [(901, "(")])
    entry_m = ("m", ["y", "x", "y"])
    entry_n = ("n", ["x"])
    assert_rows(
        load_replies("entries", "module", "instances"),
        [(0, *entry_m), (10, *entry_m), (10, *entry_n), (20, *entry_n), (30, *entry_n)],
    )
    assert_rows(load(spark, f"{story}/out/node_catalog").select("os"), [("v3",)])
    assert_rows(load(spark, f"{story}/out/instance_catalog"), [("x",)])


def test_point_is_attributed_once_to_each_historical_owner(spark, story):
    totals = counters_by_historic_owner(spark, str(story)).select(
        "entity", "module", "sum_value"
    )
    assert_rows(
        totals,
        [
            ("module", "m", 19.0),
            ("module", "n", 40.0),
            ("service", "", 49.0),
            ("project", "", 49.0),
        ],
    )
