"""Tests that downstream readers see no duplicates or data loss after late rows, repeated uploads and rewrites."""

import json
import os

import pytest

from tallyfleet.agent.outputs import Dispatcher
from tallyfleet.plans import agent, charts
from tallyfleet.sources.inputs import read_table
from tallyfleet.sources.stores import message_log
from tallyfleet.streaming.agent import AgentRun
from tests.compare import assert_rows
from tests.made_up import add_file, at, make_df
from tests.test_agent import config, cpu_sample, parse_config_files, plugin

INPUTS = [
    plugin("cpu", duration=30),
    plugin("application", duration=10, udp_address="u"),
]
OUTPUTS = [
    plugin(name, "cpu", "application", address="a", db_name="d")
    for name in ("tsdb", "docstore")
]
CONFIG = config(INPUTS, [*OUTPUTS, plugin("console", "cpu", type="stdout")])


def add_increment(data_dir, payload):
    if not (data_dir / "agent_configs.parquet").exists():
        add_file(data_dir, "agent_configs", [(1, "host", "a", CONFIG)])
        add_file(data_dir, "host_samples", [])
    add_file(data_dir, "datagrams", [(1, "a", "host", "udp", at(-15), payload)])


def get_chart_totals(spark, data_dir):
    return dict(
        charts.application_series(spark, str(data_dir))
        .dropna()
        .select("instance", "sum_value")
        .collect()
    )


def test_agent_buffers_interval_until_closed_and_replaces_it_on_late_data(
    spark, tmp_path
):
    job = AgentRun(spark, str(tmp_path), parse_config_files(spark, CONFIG))

    def process_and_read(batch_id, sample_ids, *payloads):
        samples = make_df(spark, "host_samples", list(map(cpu_sample, sample_ids)))
        datagrams = make_df(
            spark,
            "datagrams",
            [(1, None, None, "unix", at(0), payload) for payload in payloads],
        )
        job.process(job.inputs(samples, datagrams), batch_id)
        job.settle(caught_up=False)
        return read_point_values()

    def read_point_values():
        return sorted(
            row.point_value
            for row in read_table(spark, f"{tmp_path}/outputs/tsdb", "points").collect()
        )

    assert process_and_read(0, [1], "k|500") == []
    assert process_and_read(1, [2, 45], "k|700") == [2, 1200]
    assert process_and_read(2, [29, 30]) == [29, 1200]
    job.settle(caught_up=True)
    assert read_point_values() == process_and_read(3, [3, 60]) == [29, 45, 1200]
    console_envelopes = [
        json.loads(row.body)
        for row in message_log(spark, f"{tmp_path}/outputs/console").read().collect()
    ]
    first, correction, last = sorted(
        console_envelopes, key=lambda envelope: envelope["id"]
    )
    assert [envelope.get("replaces") for envelope in (first, correction, last)] == [
        None,
        first["id"],
        None,
    ]


def test_mtime_change_is_ignored_and_content_change_is_rejected(spark, tmp_path):
    add_increment(tmp_path, "k|5")
    (input_file,) = (tmp_path / "datagrams.parquet").iterdir()
    for mtime in (10**9, 2 * 10**9):
        os.utime(input_file, (mtime, mtime))
        counts = agent.agent_run_end_to_end(spark, str(tmp_path), f"{tmp_path}/out")
    assert_rows(counts.select("record_count"), [(1,), (1,)])
    assert get_chart_totals(spark, tmp_path / "out/outputs/tsdb") == {"k": 5}
    input_file.write_bytes(input_file.read_bytes() * 2)
    with pytest.raises(ValueError, match="has changed"):
        agent.agent_run_end_to_end(spark, str(tmp_path), f"{tmp_path}/out")


def test_batch_order_is_preserved_when_failed_batch_is_retried(spark, tmp_path):
    delivered_batch_ids, failing_batch_ids = [], {0}

    def send(deliveries, folder, batch_id):
        if batch_id in failing_batch_ids:
            raise OSError("a failure made up for the test")
        delivered_batch_ids.append(batch_id)

    dispatcher = Dispatcher(spark, str(tmp_path), {"own": send})
    for batch_id in range(2):
        dispatcher.dispatch(
            make_df(
                spark, "message_id BIGINT, output_name STRING", [(batch_id, "own")]
            ),
            batch_id,
        )
    failing_batch_ids.clear()
    dispatcher.resend()
    assert delivered_batch_ids == [0, 1] and dispatcher.delivered().count() == 2
