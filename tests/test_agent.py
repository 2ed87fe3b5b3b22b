"""Configurations, sampling, delivery and plugins. All configurations are made up for the test."""

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyfleet.agent.extras import digest_table
from tallyfleet.agent.fleet import run_fleet
from tallyfleet.agent.outputs import DeliveryError, forward, output_queue_table
from tallyfleet.agent.plugins import Output, Registry, Source
from tallyfleet.operators import configs, envelopes, routing, sampling
from tallyfleet.plans import agent
from tallyfleet.plans.agent_sql import AGENT_RUN_END_TO_END
from tallyfleet.sources.stores import (
    document_store,
    envelope_queue,
    message_log,
    point_store,
)
from tests.compare import assert_rows, assert_tables_equal, records, run_sql
from tests.made_up import add_file, at, make_df, messages
from tests.stops import run_with_injected_failures


def plugin(name, *routed, active=True, duration=None, **settings):
    input_flags = dict.fromkeys(routed, True)
    return {
        "plugin_name": name,
        "active": active,
        "duration": duration,
        "inputs": input_flags,
        "config": settings,
    }


def config(inputs, outputs, **node):
    return json.dumps(
        {"node": node, "input_plugin": inputs, "output_plugin": outputs}, indent=1
    )


def agent_rows(*config_texts):
    return [
        (agent_id, "host", "local", text)
        for agent_id, text in enumerate(config_texts, start=1)
    ]


def parse_config_files(spark, *config_texts):
    return configs.parse_configs(
        make_df(spark, "agent_configs", agent_rows(*config_texts))
    )


def test_startup_check_resolves_identity_and_reports_config_errors(spark):
    cpu = plugin("cpu")
    console = plugin("console", "cpu", type="stdout")
    config_texts = [
        config([cpu], [console], name="n", ip="i", transfer_queue={"buffer_size": 5}),
        config([cpu, cpu, plugin("application")], [console, console], name="", ip=""),
        config(
            [{**cpu, "active": "true"}],
            [console, {**plugin("own"), "inputs": {"cpu": False}}],
        ),
        "{}",
        config([cpu], [console])[:-1],
        '{"node":{"name":"n"}},"input_plugin":[]',
    ]
    assert_rows(
        configs.check_agent_startup(parse_config_files(spark, *config_texts)),
        [
            (1, "n", "i", 5, [], True),
            (
                2,
                "host",
                "local",
                1000,
                ["bad_setting", "duplicate_input", "duplicate_output"],
                False,
            ),
            (
                3,
                "unknown",
                "local",
                1000,
                ["dangling_route", "dead_output", "no_input"],
                False,
            ),
            (4, "unknown", "local", 1000, ["no_input", "no_output"], False),
            (5, None, None, None, ["unreadable"], False),
            (6, None, None, None, ["unreadable"], False),
        ],
    )


def test_outputs_without_a_destination_are_reported(spark):
    outputs = [
        plugin("console", type="file"),
        plugin("console", type="stdout"),
        plugin("topic", topic="t"),
    ]
    assert_rows(
        routing.unaddressed_outputs(parse_config_files(spark, config([], outputs))),
        [(1, "console", {"type": "file"})],
    )


def test_sampled_input_emits_envelope_even_if_all_devices_are_filtered_out(spark):
    inputs = [
        plugin("filesystem", include="([;vd.$"),
        plugin("interfaces", include=""),
        plugin("node"),
        plugin("page"),
    ]
    sample = {
        "sample_id": 7,
        "agent_id": 1,
        "sampled_at": at(0.9),
        "node": {"ncpus": 8},
        "cpu": {"idle": 1.0},
        "filesystem": [
            {"device_name": "tmpfs"},
            {"size": 1},
            {"device_name": "/dev/vda", "size": 2**60 + 1},
        ],
        "interfaces": [{"interface": "eth0"}],
    }
    envelopes_df = sampling.host_envelopes(
        make_df(spark, "host_samples", [sample]),
        parse_config_files(spark, config(inputs, [])),
    )

    def make_record(field, **tag):
        return {
            "time": "2025-06-30 12:07:30",
            "tag": {"node_ip": "local", "node_name": "unknown", **tag},
            "field": field,
        }

    assert {
        row["measurement"]: json.loads(row["body"]) for row in records(envelopes_df)
    } == {
        "node": {
            "name": "node",
            "version": 1,
            "data": [make_record({"heartbeat": 1}, ncpus=8)],
        },
        "filesystem": {
            "name": "filesystem",
            "version": 1,
            "data": [make_record({"size": 2**60 + 1}, device_name="/dev/vda")],
        },
        "interfaces": {"name": "interfaces", "version": 1, "data": []},
    }


def test_delivers_exactly_once_despite_repeated_failures(
    spark, awkward, tmp_path, monkeypatch
):
    counts = run_with_injected_failures(
        monkeypatch,
        lambda: agent.agent_run_end_to_end(spark, str(awkward), str(tmp_path)),
    )
    assert_tables_equal(counts, run_sql(AGENT_RUN_END_TO_END, awkward))
    totals = dict(counts.groupBy("output_name").sum("record_count").collect())
    messages_by_output = {
        name: message_log(spark, f"{tmp_path}/outputs/{name}").read()
        for name in ("console", "topic")
    }
    messages_by_output["archive"] = output_queue_table(
        spark, f"{tmp_path}/outputs/unregistered"
    ).read()
    for name, messages_df in messages_by_output.items():
        assert (
            envelopes.parse_envelopes(messages_df).agg(F.sum("record_count")).first()[0]
            == totals[name]
        )
    assert (
        document_store(spark, f"{tmp_path}/outputs/docstore").read().count()
        == totals["docstore"]
    )
    points = (
        point_store(spark, f"{tmp_path}/outputs/tsdb/points")
        .read()
        .select("message_id", "record_no", "instance")
    )
    assert points.count() == points.distinct().count() > totals["tsdb"]
    stopped_agents = spark.read.parquet(f"{tmp_path}/stopped_agents")
    assert (
        not stopped_agents.isEmpty()
        and stopped_agents.join(counts, "agent_id").isEmpty()
    )


def test_registered_plugins_get_their_settings_interval_and_routes(spark, tmp_path):
    def collect(agents):
        samples = agents.withColumn(
            "collected_at",
            F.explode(F.array(*[F.lit(at(second)) for second in (0, 5, 20)])),
        )
        return samples.selectExpr(
            "*",
            "map('unit', settings.unit, 'node_ip', 'forged') AS tags",
            "map('depth', 3D) AS fields",
        )

    received = []
    registry = Registry(
        Source("queue", collect, interval_seconds=10, settings={"unit": "jobs"}),
        Output(
            "pager",
            lambda deliveries, *_: received.extend(records(deliveries)),
            ["queue"],
            {"to": "ops"},
        ),
    )
    config_texts = [
        config([plugin("queue")], []),
        config(
            [plugin("queue", duration=30, unit="mails")],
            [
                plugin("pager", "queue", to="dev"),
                plugin("tsdb", "queue", address="a", db_name="d"),
            ],
        ),
        config([plugin("queue")], [plugin("pager", "queue", active=False)]),
        config([plugin("queue", active=False)], []),
        config(
            [plugin("queue")], [plugin("tsdb", "queue", address="no database named")]
        ),
        config([plugin("queue")], [{**plugin("archive"), "inputs": {"queue": False}}]),
    ]
    counts = run_fleet(
        make_df(spark, "agent_configs", agent_rows(*config_texts)),
        [],
        str(tmp_path),
        registry,
    )
    assert_rows(
        counts,
        [(1, "pager", "queue", 3), (2, "pager", "queue", 3), (2, "tsdb", "queue", 3)],
    )
    stopped_agents = spark.read.parquet(f"{tmp_path}/stopped_agents").select(
        "agent_id", "reasons"
    )
    assert_rows(stopped_agents, [(5, ["bad_setting"]), (6, ["dead_output"])])
    actual = [
        (
            r["agent_id"],
            r["published_at"],
            r["settings"]["to"],
            json.loads(r["body"])["data"][0]["tag"],
        )
        for r in received
    ]
    job_tags, mail_tags = (
        {"unit": unit, "node_ip": "local", "node_name": "unknown"}
        for unit in ("jobs", "mails")
    )
    assert sorted(actual) == [
        (1, at(10), "ops", job_tags),
        (1, at(30), "ops", job_tags),
        (2, at(30), "dev", mail_tags),
    ]


def test_large_custom_batch_is_split_across_envelopes_and_fully_aggregated(
    spark, tmp_path
):
    record_count = 3 * Source.records_per_envelope
    large_body = json.dumps(
        {"name": "spool", "data": [{"field": {"depth": 2}}] * record_count}
    )
    add_file(tmp_path, "agent_configs", agent_rows(config([plugin("spool")], [])))
    add_file(tmp_path, "envelopes", messages(large_body) * 2)
    assert_rows(
        agent.custom_plugin_run(spark, str(tmp_path), f"{tmp_path}/out"),
        [(1, "digest", "spool", record_count)],
    )
    assert envelope_queue(spark, f"{tmp_path}/out/queue").read().count() == 3
    digest = digest_table(spark, f"{tmp_path}/out/outputs/digest").read()
    assert_rows(
        digest,
        [("spool", "depth", 3600, at(-450), record_count, 2.0 * record_count, 2.0)],
    )


@pytest.mark.parametrize(
    "refused",
    [
        Source("cpu", print),
        Source("own", print),
        Source("a", print, 0),
        Output("tsdb", print),
        Output("../a", print),
    ],
)
def test_registry_rejects_duplicate_names_invalid_names_and_zero_intervals(refused):
    with pytest.raises(ValueError):
        Registry(Source("own", print), refused)


def test_run_delivers_to_healthy_outputs_before_failing(spark, tmp_path):
    def fail_delivery(deliveries, folder, batch_id):
        raise ConnectionError("made-up outage")

    tsdb_output = plugin("tsdb", "cpu", address="a", db_name="d")
    agent_configs = make_df(
        spark, "agent_configs", agent_rows(config([plugin("cpu")], [tsdb_output]))
    )
    samples = make_df(
        spark,
        "host_samples",
        [{"sample_id": 1, "agent_id": 1, "sampled_at": at(0), "cpu": {"idle": 1.0}}],
    )

    def run(send):
        registry = Registry(Output("own", send, inputs=["cpu"]))
        return run_fleet(
            agent_configs,
            [partial(sampling.host_envelopes, samples)],
            str(tmp_path),
            registry,
            resume=0,
        )

    with pytest.raises(DeliveryError, match="made-up outage"):
        run(fail_delivery)
    assert point_store(spark, f"{tmp_path}/outputs/tsdb/points").read().count() == 1
    assert_rows(run(forward), [(1, "own", "cpu", 1), (1, "tsdb", "cpu", 1)])


def cpu_sample(sample_id):
    return {
        "sample_id": sample_id,
        "agent_id": 1,
        "sampled_at": at(sample_id),
        "cpu": {"idle": float(sample_id)},
    }


def test_run_fleet_starts_new_run_per_call_and_partitions_unregistered_outputs(
    spark, tmp_path
):
    outputs = [plugin("archive", "cpu"), plugin("pager", "cpu")]
    agent_configs = make_df(
        spark, "agent_configs", agent_rows(config([plugin("cpu")], outputs))
    )
    for sample_id in (0, 1):
        inputs = [
            partial(
                sampling.host_envelopes,
                make_df(spark, "host_samples", [cpu_sample(sample_id)]),
            )
        ]
        counts = run_fleet(agent_configs, inputs, str(tmp_path))
    assert_rows(counts, [(1, "archive", "cpu", 2), (1, "pager", "cpu", 2)])
    partition_dirs = {
        path.name for path in tmp_path.glob("outputs/unregistered/*/output_name=*")
    }
    assert partition_dirs == {"output_name=archive", "output_name=pager"}
    with pytest.raises(ValueError, match="last run"):
        run_fleet(agent_configs, inputs, str(tmp_path), resume=0)
