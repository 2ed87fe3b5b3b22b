"""Tests that a blocked, paused or failing output does not delay others and catches up without loss or duplicates."""

import json
from threading import Event

import pytest

from tallyfleet.agent.outputs import DeliveryError, forward, output_queue_table
from tallyfleet.plans.agent import run_outputs_independently
from tallyfleet.plans.agent_sql import STREAM_ROUTE_ENVELOPES
from tallyfleet.sources.inputs import Intake, read_stream, read_table
from tallyfleet.sources.stores import document_store, envelope_queue, message_log
from tallyfleet.streaming.outputs import IndependentOutputs
from tests.compare import assert_rows, run_sql, to_sorted_tuples
from tests.made_up import add_file, at
from tests.stops import run_with_injected_failures
from tests.test_agent import config, parse_config_files, plugin

TWO_OUTPUT_CONFIG = config(
    [plugin("cpu")], [plugin("quick", "cpu"), plugin("slow", "cpu")]
)


def add_messages(base_dir, *message_ids):
    bodies = {
        message_id: json.dumps(
            {"name": "cpu", "data": [{"field": {"idle": 1}}] * message_id}
        )
        for message_id in message_ids
    }
    add_file(
        base_dir,
        "envelopes",
        [
            (message_id, 1, at(message_id), bodies[message_id])
            for message_id in message_ids
        ],
    )


def read_forwarded_ids(spark, base_dir, output_name):
    return sorted(
        row.message_id
        for row in envelope_queue(spark, f"{base_dir}/out/outputs/{output_name}")
        .read()
        .collect()
    )


def test_blocked_output_does_not_delay_queue_or_other_outputs(spark, tmp_path):
    release_event = Event()
    intake = Intake(interval="100 milliseconds")

    def wait_then_send(*args):
        assert release_event.wait(300)
        forward(*args)

    job = IndependentOutputs(
        spark,
        f"{tmp_path}/out",
        parse_config_files(spark, TWO_OUTPUT_CONFIG),
        {"quick": forward, "slow": wait_then_send},
    )
    add_messages(tmp_path)
    enqueue_query = job.start(
        read_stream(spark, str(tmp_path), "envelopes", intake), intake
    )
    quick_query = job.resume("quick", intake)
    slow_query = job.resume("slow", intake)
    try:
        for message_ids in ([1, 2], [2, 3]):
            add_messages(tmp_path, *message_ids)
            enqueue_query.processAllAvailable()
            quick_query.processAllAvailable()
        assert (
            read_forwarded_ids(spark, tmp_path, "quick"),
            read_forwarded_ids(spark, tmp_path, "slow"),
        ) == ([1, 2, 3], [])
        assert_rows(
            job.progress(),
            [(1, "quick", 3, 3, 6, 0, None), (1, "slow", 3, 0, 0, 3, at(1))],
        )
        release_event.set()
        slow_query.processAllAvailable()
        assert read_forwarded_ids(spark, tmp_path, "slow") == [1, 2, 3]
    finally:
        release_event.set()
        for query in (enqueue_query, quick_query, slow_query):
            query.stop()


def test_output_failing_after_write_catches_up_without_duplicates(spark, tmp_path):
    def send_then_fail(*args):
        forward(*args)
        raise OSError("a failure made up for the test")

    def run_job(send):
        job = IndependentOutputs(
            spark,
            f"{tmp_path}/out",
            parse_config_files(spark, TWO_OUTPUT_CONFIG),
            {"quick": forward, "slow": send},
        )
        return job.run(read_stream(spark, str(tmp_path), "envelopes"))

    add_messages(tmp_path, 1, 2)
    with pytest.raises(DeliveryError, match="slow"):
        run_job(send_then_fail)
    assert_rows(
        run_job(forward).drop("agent_id"),
        [
            ("quick", 1, 2, 2, 3, 0, None),
            ("quick", 2, 0, 0, 0, 0, None),
            ("slow", 1, 2, 0, 0, 2, at(1)),
            ("slow", 2, 0, 2, 3, 0, None),
        ],
    )
    assert read_forwarded_ids(spark, tmp_path, "slow") == [1, 2]


def test_built_in_outputs_match_report_after_pauses_and_failures(
    spark, awkward, tmp_path, monkeypatch
):
    def run_job(paused=""):
        return run_outputs_independently(
            spark, str(awkward), str(tmp_path), Intake(max_files=2), paused
        )

    paused_report_df = run_with_injected_failures(
        monkeypatch, lambda: run_job("docstore,tsdb")
    )
    assert {
        row.output_name
        for row in paused_report_df.filter("delivered_count > 0").collect()
    }.isdisjoint({"docstore", "tsdb"})
    report_df = (
        run_job().groupBy("output_name").sum("delivered_count", "delivered_records")
    )
    totals_sql = f"SELECT output_name, count(*), sum(record_count)::BIGINT FROM ({STREAM_ROUTE_ENVELOPES}) GROUP BY ALL"
    assert_rows(report_df, to_sorted_tuples(run_sql(totals_sql, awkward)))

    counts_by_output = {
        name: (count, n_records)
        for name, count, n_records in to_sorted_tuples(report_df)
    }
    outputs_dir = tmp_path / "outputs"
    assert (
        document_store(spark, f"{outputs_dir}/docstore").read().count()
        == counts_by_output.pop("docstore")[1]
    )
    assert (
        counts_by_output.pop("tsdb")
        and read_table(spark, f"{outputs_dir}/tsdb", "points").count()
    )
    for name in ("console", "topic"):
        assert (
            message_log(spark, f"{outputs_dir}/{name}").read().count()
            == counts_by_output.pop(name)[0]
        )
    assert output_queue_table(
        spark, f"{outputs_dir}/unregistered"
    ).read().count() == sum(n for n, _ in counts_by_output.values())


def test_pausing_unknown_output_raises(spark, awkward):
    with pytest.raises(ValueError, match="tsbd"):
        run_outputs_independently(spark, str(awkward), paused="tsbd")
