"""Tests that built-in and registered plugins interoperate in running agents. All configs are synthetic."""

import json

import pytest

from tallyfleet.agent.extras import (
    ParquetSink,
    ParquetQueueSource,
    digest_output,
    digest_table,
)
from tallyfleet.agent.outputs import (
    BUILT_IN_OUTPUTS,
    DeliveryError,
    forward,
    send_points,
)
from tallyfleet.agent.plugins import Output, Registry, Source
from tallyfleet.plans.agent import (
    run_outputs_independently,
    stream_agent_run,
    stream_plugin_agent_run,
)
from tallyfleet.sources.stores import document_store, message_log
from tallyfleet.streaming.plugins import FALLBACK_PLUGIN, StreamPlugins
from tests.compare import assert_rows
from tests.made_up import add_file, at
from tests.scans import new_session_with_conf
from tests.test_agent import agent_rows, config, plugin
from tests.test_corrections import add_increment, get_chart_totals
from tests.test_independent_outputs import (
    TWO_OUTPUT_CONFIG,
    add_messages,
    read_forwarded_ids,
)
from tests.test_samples_once import message, record


@pytest.fixture
def session(spark):
    return new_session_with_conf(spark, shuffle_partitions=1)


def test_registered_source_is_charted_exactly_once_when_store_fails_after_write(
    session, tmp_path
):
    def send_then_fail(*args):
        send_points(*args)
        raise OSError("a failure made up for the test")

    def run_job(**output_overrides):
        sources = {"application": ParquetQueueSource(f"{tmp_path}/envelopes.parquet")}
        plugins = StreamPlugins(
            sources,
            {**BUILT_IN_OUTPUTS, FALLBACK_PLUGIN: ParquetSink(), **output_overrides},
        )
        return stream_plugin_agent_run(
            session, str(tmp_path), f"{tmp_path}/out", plugins=plugins
        )

    output_names = ("tsdb", "docstore", "console", "archive")
    outputs_dir = tmp_path / "out/outputs"
    outputs = [
        plugin(name, "application", address="a", db_name="d", type="stdout")
        for name in output_names
    ]
    inputs = [plugin("application", duration=10, udp_address="u")]
    add_file(tmp_path, "agent_configs", agent_rows(config(inputs, outputs)))
    add_file(
        tmp_path,
        "envelopes",
        [message(hits, -15, record(-15, hits, node_ip="a")) for hits in (5, 7)],
    )
    with pytest.raises(DeliveryError):
        run_job(tsdb=send_then_fail)
    assert document_store(session, f"{outputs_dir}/docstore").read().count() == 2

    assert_rows(
        run_job().select("output_name", "message_ids"),
        [(name, [5, 7]) for name in output_names],
    )
    assert get_chart_totals(session, outputs_dir / "tsdb") == {"hits": 12}
    (console_message,) = message_log(session, f"{outputs_dir}/console").read().collect()
    assert len(json.loads(console_message.body)["data"]) == 2


def test_built_in_inputs_are_routed_to_registered_output(session, tmp_path):
    add_increment(tmp_path, "k|5")
    registry = Registry(digest_output("digest", inputs=["application"]))
    collected_df = stream_agent_run(
        session, str(tmp_path), f"{tmp_path}/out", registry=registry
    )
    assert_rows(collected_df.select("outputs"), [(["digest", "docstore", "tsdb"],)])
    digest_df = digest_table(session, f"{tmp_path}/out/outputs/digest").read()
    assert_rows(digest_df.select("instance", "sum_value"), [("k", 5.0)])


def test_late_registered_output_catches_up_without_double_counting(session, tmp_path):
    add_file(tmp_path, "agent_configs", agent_rows(TWO_OUTPUT_CONFIG))
    for message_id, registry in enumerate(
        [None, Registry(Output("slow", forward))], start=1
    ):
        add_messages(tmp_path, message_id)
        report_df = run_outputs_independently(
            session, str(tmp_path), f"{tmp_path}/out", paused="tsdb", registry=registry
        )
    expected = [
        (name, load_no, 1, 0) for name in ("quick", "slow") for load_no in (1, 2)
    ]
    assert_rows(
        report_df.select("output_name", "load_no", "delivered_count", "backlog_count"),
        expected,
    )
    assert read_forwarded_ids(session, tmp_path, "slow") == [1, 2]


@pytest.mark.parametrize("job", [stream_agent_run, run_outputs_independently])
def test_non_replayable_source_raises(spark, tmp_path, job):
    add_file(tmp_path, "agent_configs", [])
    with pytest.raises(ValueError, match="StreamSource"):
        job(spark, str(tmp_path), registry=Registry(Source("own", print)))
