"""Clock skew: future-dated rows are accounted for and do not cause other senders' rows to be treated as late."""

from decimal import Decimal

import pytest

from tallyfleet.agent.extras import ParquetSink, ParquetQueueSource
from tallyfleet.functions.clock import DAY, HOUR
from tallyfleet.plans.agent import flush_counter_windows
from tallyfleet.plans.health import stream_silence_events
from tallyfleet.sources.inputs import Intake
from tallyfleet.streaming.plugins import FALLBACK_PLUGIN, PluginAgent, StreamPlugins
from tallyfleet.streaming.silence import SilenceEvents
from tallyfleet.streaming.windows import WindowedFlushes
from tests.compare import assert_rows
from tests.made_up import add_file, at, offset_from_now
from tests.scans import new_session_with_conf
from tests.test_agent import parse_config_files
from tests.test_samples_once import record
from tests.test_silence import add_heartbeats
from tests.test_stream_plugins import CONFIG, body
from tests.test_windows import SINGLE_FILE_INTAKE, add_datagrams


@pytest.fixture
def session(spark):
    return new_session_with_conf(spark, shuffle_partitions=1)


def test_future_dated_datagram_does_not_close_windows(session, tmp_path):
    add_datagrams(
        tmp_path,
        (0, "k|5"),
        (offset_from_now(8 * HOUR), "zone|1"),
        (offset_from_now(400 * DAY), "year|1"),
    )
    add_datagrams(tmp_path, (1, "k|7"), (70, "k|1"))
    flushed_df = flush_counter_windows(
        session, str(tmp_path), f"{tmp_path}/out", SINGLE_FILE_INTAKE
    )
    assert_rows(
        flushed_df.select("flush_time", "total", "late_count"),
        [(at(10), Decimal(12), 0)],
    )
    job = WindowedFlushes(session, f"{tmp_path}/out")
    assert_rows(job.remembered().select("key.counter_key"), [("k",), ("zone",)])
    assert_rows(
        job.quarantine.read().select("payload", "status"), [("year|1", "ahead")]
    )


def test_future_dated_heartbeat_neither_triggers_nor_suppresses_silence_events(
    session, tmp_path
):
    future_offset = offset_from_now(DAY)
    add_heartbeats(tmp_path, steady=[0, 50], wrong=[0, future_offset])
    add_heartbeats(tmp_path, steady=[100])
    events = stream_silence_events(
        session,
        str(tmp_path),
        f"{tmp_path}/out",
        SINGLE_FILE_INTAKE,
        max_ahead_seconds=60,
    )
    assert_rows(events, [("wrong", at(60), "silent", at(0))])
    assert_rows(
        SilenceEvents(session, f"{tmp_path}/out").ahead.read().drop("point_id"),
        [("wrong", at(future_offset))],
    )


def test_running_agent_buffers_future_dated_messages_until_due(session, tmp_path):
    time_offsets = [0, offset_from_now(HOUR), offset_from_now(400 * DAY)]
    add_file(
        tmp_path,
        "envelopes",
        [
            (message_id, 1, at(second), body("jobs", 1))
            for message_id, second in enumerate(time_offsets)
        ],
    )
    plugins = StreamPlugins(
        {FALLBACK_PLUGIN: ParquetQueueSource(f"{tmp_path}/envelopes.parquet")},
        {FALLBACK_PLUGIN: ParquetSink()},
    )
    job = PluginAgent(
        session, f"{tmp_path}/out", parse_config_files(session, CONFIG), plugins
    )
    query = job.start(job.inputs(), Intake(interval="100 milliseconds"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.sent.read().select("message_ids"), [([0],)])
    assert job.remembered().count() == 2


@pytest.mark.parametrize("job", [WindowedFlushes, SilenceEvents])
def test_negative_max_ahead_seconds_is_rejected(spark, tmp_path, job):
    with pytest.raises(ValueError):
        job(spark, str(tmp_path), max_ahead_seconds=-1)
