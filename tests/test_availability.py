"""Tests for availability and missing samples, checked against hand-computed results."""

from tallyfleet.functions.clock import DAY, MICROS_PER_SECOND
from tallyfleet.operators import availability
from tallyfleet.operators.availability import count_missing_samples, module_availability
from tallyfleet.operators.configs import parse_configs
from tallyfleet.sources.folders import materialize
from tests.compare import assert_rows
from tests.made_up import at, make_df, points
from tests.scans import new_session_with_conf, get_shuffle_metric
from tests.test_agent import config, plugin

SECONDS_SINCE_MIDNIGHT = 12 * 3600 + 7 * 60 + 30


def test_availability_handles_overlaps_splits_at_midnight_and_clips_to_period(spark):
    offsets_by_ip = {
        "a": [-DAY - 20, -SECONDS_SINCE_MIDNIGHT - 10, -300, -240, 0],
        "b": [-270, -270, -1],
        "unmapped": [-1000],
    }
    heartbeats = [
        {"measurement": "node", "node_ip": ip, "ingest_time": at(s)}
        for ip, offsets in offsets_by_ip.items()
        for s in offsets
    ]
    instances_by_module = {
        "both": ["x", "y", "y", "nowhere"],
        "dark": ["z"],
        "hostless": ["nowhere"],
        "empty": None,
    }
    entries = make_df(
        spark,
        "view_entries",
        [("module", "p", "s", *module) for module in instances_by_module.items()],
    )
    mapping = make_df(
        spark, "instance_mapping", [(pair, *pair) for pair in ("xa", "ya", "yb", "zc")]
    )
    report = module_availability(
        entries, mapping, make_df(spark, "points", points(*heartbeats)), at(0), days=1
    )

    def make_expected_row(
        module, day, period_seconds, up_seconds, degraded_seconds, outage_count
    ):
        durations_us = [
            MICROS_PER_SECOND * seconds
            for seconds in (
                up_seconds,
                degraded_seconds,
                period_seconds - up_seconds - degraded_seconds,
            )
        ]
        return (
            module,
            day.date(),
            *durations_us,
            (up_seconds + degraded_seconds) / period_seconds,
            outage_count,
        )

    assert_rows(
        report.drop("project", "service"),
        [
            make_expected_row(
                "both", at(-DAY), DAY - SECONDS_SINCE_MIDNIGHT, 0, 40 + 10, 1
            ),
            make_expected_row(
                "both", at(0), SECONDS_SINCE_MIDNIGHT, 60, 50 + 60 + 1, 2
            ),
            make_expected_row("dark", at(-DAY), DAY - SECONDS_SINCE_MIDNIGHT, 0, 0, 1),
            make_expected_row("dark", at(0), SECONDS_SINCE_MIDNIGHT, 0, 0, 1),
        ],
    )


def get_today_report(spark, offsets_by_ip, instance_ip_pairs, instances_by_module):
    heartbeats = [
        {"measurement": "node", "node_ip": ip, "ingest_time": at(s)}
        for ip, offsets in offsets_by_ip.items()
        for s in offsets
    ]
    entries = make_df(
        spark,
        "view_entries",
        [("module", "p", "s", *module) for module in instances_by_module.items()],
    )
    mapping = make_df(
        spark,
        "instance_mapping",
        [("@".join(pair), *pair) for pair in instance_ip_pairs],
    )
    report = module_availability(
        entries, mapping, make_df(spark, "points", points(*heartbeats)), at(0), days=1
    )
    return report.filter(report["day"] == at(0).date()).select(
        "module", "up_micros", "degraded_micros", "outage_count"
    )


def test_shared_ip_state_changes_are_not_duplicated_per_module(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        availability,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    module_names = [f"m{i}" for i in range(300)]
    heartbeat_offsets = range(-100 * 200, 0, 100)
    report_args = (
        {"shared": heartbeat_offsets},
        [(name, "shared") for name in module_names],
        {name: [name] for name in module_names},
    )
    report = get_today_report(
        new_session_with_conf(spark, adaptive_enabled=False), *report_args
    )
    assert (
        get_shuffle_metric(report) + sum(df.count() for df in materialized_dfs)
        < len(module_names) * len(heartbeat_offsets) / 4
    )
    assert_rows(
        report, [(name, 200 * 60 * MICROS_PER_SECOND, 0, 201) for name in module_names]
    )


def test_availability_of_high_fanout_instances_and_modules(spark):
    nodes = [f"n{i}" for i in range(100)]
    offsets_by_ip = {node: [-200 + i % 10] for i, node in enumerate(nodes)} | {
        "late": [-150, -30]
    }
    instance_ip_pairs = [
        *[("fleet", node) for node in nodes],
        *[(node, node) for node in offsets_by_ip],
    ]
    instances_by_module = {
        "one": ["fleet"],
        "each": nodes,
        "mixed": ["fleet", "late"],
        "all": ["fleet", *offsets_by_ip],
    }
    assert_rows(
        get_today_report(spark, offsets_by_ip, instance_ip_pairs, instances_by_module),
        [
            *[
                (module, 51 * MICROS_PER_SECOND, 18 * MICROS_PER_SECOND, 2)
                for module in ("one", "each")
            ],
            *[
                (module, 10 * MICROS_PER_SECOND, 130 * MICROS_PER_SECOND, 2)
                for module in ("mixed", "all")
            ],
        ],
    )


def test_gaps_count_as_missing_samples_only_up_to_ten_intervals(spark):
    def make_agent_row(agent_id, duration):
        inputs = [
            plugin(name, duration=duration, udp_address="u")
            for name in ("cpu", "page", "net", "application")
        ]
        tsdb = plugin("tsdb", "cpu", "page", "application", address="a", db_name="d")
        return agent_id, "h", "a", config(inputs, [tsdb])

    agents = parse_configs(
        make_df(
            spark,
            "agent_configs",
            [make_agent_row(1, 10), make_agent_row(2, 30), make_agent_row(3, 0)],
        )
    )
    host = agents.select("node_ip", "node_name").first().asDict()
    samples = [
        {**host, "sample_time": at(second)} for second in (0, 0, 4, 18, 33, 133, 234)
    ]
    points_df = make_df(
        spark,
        "points",
        points(*samples, {**host, "sample_time": None}, {"node_name": "another"}),
    )
    empty_stats = (0, 0, 0, None, None)
    assert_rows(
        count_missing_samples(agents, points_df),
        [
            (1, "cpu", 10, 6, 1, 1 + 9, 10 / 16, at(234)),
            (2, "cpu", 30, 6, 0, 2 + 2, 4 / 10, at(234)),
            (1, "page", 10, *empty_stats),
            (2, "page", 30, *empty_stats),
        ],
    )
