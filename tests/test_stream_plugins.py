"""Source and sink plugins deliver each record exactly once across restarts, task failures and batch replays."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyfleet.agent.connectors import (
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    SourcePartition,
    SinkWriter,
    SourceReader,
    StreamSink,
    StreamSource,
)
from tallyfleet.agent.extras import ParquetSink, ParquetQueueSource
from tallyfleet.agent.outputs import DeliveryError
from tallyfleet.plans.agent import stream_plugin_agent_run
from tallyfleet.sources.inputs import Intake
from tallyfleet.sources.tables import load
from tallyfleet.streaming.plugins import FALLBACK_PLUGIN, PluginAgent, StreamPlugins
from tests.cluster import with_retries
from tests.compare import assert_rows, records, to_sorted_tuples
from tests.made_up import add_file, at
from tests.scans import new_session_with_conf
from tests.stops import eventually
from tests.test_agent import config, parse_config_files, plugin

INPUTS = [plugin("jobs", duration=30, queue="mail"), plugin("cpu", duration=0)]
CONFIG = config(
    INPUTS, [plugin("pager", "jobs", team="ops"), plugin("archive", "jobs", "cpu")]
)


class SpoolSource(StreamSource):
    """Source that reads messages for agent 1 from text files, one "message id,second,queue" entry per message."""

    def __init__(self, folder: Path):
        self.folder = folder

    def parts(self):
        return [
            SourcePartition(file.name) for file in sorted(self.folder.glob("*.txt"))
        ]

    def read(self, name):
        lines = [line.split(",") for line in (self.folder / name).read_text().split()]
        rows = [
            (int(message_id), 1, at(int(second)), body("jobs", queue))
            for message_id, second, queue in lines
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(MESSAGE_SCHEMA.names, row)) for row in rows], MESSAGE_SCHEMA
        )

    def collect(self, message):
        is_match = message["body"].contains(message["settings"]["queue"]) & (
            message["node_ip"] == "10.0.0.9"
        )
        return F.when(is_match, message["body"])


class JsonLinesSink(StreamSink):
    """Sink that writes JSON Lines, then raises if the `switch` file contains "fail"."""

    def __init__(self, switch: Path):
        self.switch = switch

    def write(self, deliveries, file):
        for batch in deliveries:
            for row in batch.to_pylist(maps_as_pydicts="strict"):
                file.write(
                    f"{json.dumps(row, default=lambda timestamp: timestamp.isoformat())}\n".encode()
                )
        if self.switch.exists() and self.switch.read_text() == "fail":
            raise OSError("a failure made up for the test")

    def read(self, spark, folder):
        return spark.read.json(folder, DELIVERY_SCHEMA, recursiveFileLookup=True)


class FlakySpoolSource(SpoolSource):
    def read(self, name):
        yield from super().read(name)
        fail_on_first_attempt(self.folder)


class FlakyJsonLinesSink(JsonLinesSink):
    def write(self, deliveries, file):
        super().write(deliveries, file)
        fail_on_first_attempt(self.switch.parent)


def fail_on_first_attempt(folder):
    if (task := TaskContext.get()).attemptNumber() == 0:
        (folder / f"failed-{task.taskAttemptId()}").touch()
        raise OSError("a failure made up for the test")


def run_flaky_plugins(spark, folder):
    plugins = StreamPlugins(
        {"jobs": FlakySpoolSource(folder)},
        {"pager": FlakyJsonLinesSink(folder / "switch")},
    )
    return to_sorted_tuples(
        stream_plugin_agent_run(spark, str(folder), now=at(60), plugins=plugins).select(
            "message_ids"
        )
    )


def body(name, *values):
    return json.dumps(
        {"name": name, "data": [{"field": {"v": value}} for value in values]}, indent=1
    )


@pytest.fixture
def session(spark, tmp_path):
    add_file(
        tmp_path,
        "agent_configs",
        [(1, "host", "10.0.0.9", CONFIG), (2, "other", None, "{}")],
    )
    return new_session_with_conf(spark, shuffle_partitions=2)


def test_interval_is_delivered_in_full_on_close_and_never_updated(session, tmp_path):
    def run(now, *rows):
        add_file(
            tmp_path,
            "envelopes",
            [
                (message_id, 1, at(second), payload)
                for message_id, second, payload in rows
            ],
        )
        deliveries = stream_plugin_agent_run(
            session, str(tmp_path), f"{tmp_path}/out", now=at(now)
        )
        return deliveries.filter("output_name = 'archive'").select(
            "collected_at", "message_ids", "record_count"
        )

    duplicate_message = (7, 0, body("jobs", 1, 2))
    pending_message = (4, 29.000001, body("cpu"))
    expected = [(at(29), [3], 1)]
    undelivered = [pending_message, (8, 1, "["), (9, 1, body("unwanted"))]
    assert_rows(
        run(
            29,
            duplicate_message,
            duplicate_message,
            (3, 29, body("cpu", 5)),
            *undelivered,
        ),
        expected,
    )
    expected += [(at(29.000001), [4], 0), (at(30), [2, 5, 7], 3)]
    assert_rows(
        run(
            59,
            (5, 29.5, body("jobs", 3)),
            (2, 3, body("jobs")),
            (6, 30, body("jobs", 4)),
        ),
        expected,
    )
    expected += [(at(0), [11], 1), (at(60), [6], 1)]
    assert_rows(
        run(60, duplicate_message, (10, 5, body("jobs", 9)), (11, -5, body("jobs", 8))),
        expected,
    )

    plugins = StreamPlugins(
        {FALLBACK_PLUGIN: ParquetQueueSource(str(tmp_path))},
        {FALLBACK_PLUGIN: ParquetSink()},
    )
    assert_rows(
        load(session, f"{tmp_path}/out/stopped_agents"),
        [(2, ["no_input", "no_output"])],
    )
    job = PluginAgent(
        session, f"{tmp_path}/out", parse_config_files(session, CONFIG), plugins
    )
    sink_df = ParquetSink().read(session, job.folder_of(FALLBACK_PLUGIN))
    (delivery,) = records(sink_df.filter("record_count = 3 AND size(settings) = 1"))
    assert json.loads(delivery["body"]) == {
        "version": 1,
        **json.loads(body("jobs", 3, 1, 2)),
    }
    assert (delivery["output_name"], delivery["settings"], delivery["node_ip"]) == (
        "pager",
        {"team": "ops"},
        "10.0.0.9",
    )
    assert_rows(job.late.read().select("message_id"), [(10,)])
    assert_rows(job.quarantine.read().select("message_id"), [(8,)])
    assert job.remembered().count() == 0


def test_custom_plugins_recover_on_restart_and_sink_failures_are_isolated(
    session, tmp_path
):
    sources = {
        "jobs": SpoolSource(tmp_path),
        FALLBACK_PLUGIN: ParquetQueueSource(f"{tmp_path}/envelopes.parquet"),
    }
    plugins = StreamPlugins(
        sources,
        {"pager": JsonLinesSink(tmp_path / "switch"), FALLBACK_PLUGIN: ParquetSink()},
    )

    def run(now):
        deliveries = stream_plugin_agent_run(
            session,
            str(tmp_path),
            f"{tmp_path}/out",
            Intake(max_files=1),
            at(now),
            plugins,
        )
        return deliveries.select("output_name", "message_ids")

    add_file(
        tmp_path,
        "envelopes",
        [(50, 1, at(35), body("cpu", 1)), (51, 1, at(2), body("jobs", "mail"))],
    )
    (tmp_path / "1.txt").write_text("1,0,mail 2,1,print")
    (tmp_path / "2.txt").write_text("3,29,mail 4,31,mail")
    (tmp_path / "switch").write_text("fail")
    with pytest.raises(DeliveryError):
        run(40)
    assert (
        ParquetSink().read(session, f"{tmp_path}/out/outputs/{FALLBACK_PLUGIN}").count()
        == 2
    )
    assert not [
        path for path in (tmp_path / "out/outputs/pager").rglob("*") if path.is_file()
    ]

    (tmp_path / "switch").write_text("work")
    (tmp_path / "3.txt").write_text("5,45,mail")
    os.utime(tmp_path / "envelopes.parquet/part-000.parquet")
    expected_in_both_sinks = [
        (name, ids) for name in ("pager", "archive") for ids in ([1, 3], [4, 5])
    ]
    assert_rows(run(60), [*expected_in_both_sinks, ("archive", [50])])


def test_task_retries_deliver_each_record_exactly_once(session, tmp_path):
    (tmp_path / "1.txt").write_text("1,0,mail 2,1,mail 3,30,mail")
    assert with_retries(run_flaky_plugins, tmp_path / "shared", tmp_path) == [
        ([1, 2],),
        ([3],),
    ]
    assert len(list(tmp_path.glob("failed-*"))) >= 2


def test_long_running_agent_closes_intervals_by_event_time(session, tmp_path):
    def read_deliveries():
        folder = tmp_path / "out/outputs" / FALLBACK_PLUGIN
        return folder.exists() and records(
            ParquetSink().read(session, str(folder)).select("message_ids")
        )

    add_file(
        tmp_path,
        "envelopes",
        [(1, 1, at(1000), body("jobs", 1)), (2, 1, at(1020), body("jobs", 2))],
    )
    with ThreadPoolExecutor(1) as pool:
        args = (
            session,
            str(tmp_path),
            f"{tmp_path}/out",
            Intake(interval="200 milliseconds"),
        )
        future = pool.submit(stream_plugin_agent_run, *args)
        try:
            assert (
                eventually(
                    lambda: future.done() and future.result() or read_deliveries()
                )
                == [{"message_ids": [1]}] * 2
            )
        finally:
            for query in session.streams.active:
                query.stop()
        assert future.result().count() == 2


def test_offsets_are_stable_across_restarts_and_track_backlog(tmp_path):
    for second in (20, 0, 10):
        add_file(tmp_path, "envelopes", [(second, 1, at(second), "{}")])

    def make_reader():
        return SourceReader(
            ParquetQueueSource(f"{tmp_path}/envelopes.parquet"),
            f"{tmp_path}/journal",
            max_parts=2,
        )

    def read_offset_range(start, end):
        batches = [
            batch
            for partition in make_reader().partitions(start, end)
            for batch in make_reader().read(partition)
        ]
        return [
            (row["message_id"], row["waiting_from_us"])
            for batch in batches
            for row in batch.to_pylist()
        ]

    offsets = [
        make_reader().initialOffset(),
        *(make_reader().latestOffset() for _ in range(3)),
    ]
    backlog_start_us = at(20).timestamp() * 1e6
    assert read_offset_range(*offsets[:2]) == [
        (0, backlog_start_us),
        (10, backlog_start_us),
    ]
    assert read_offset_range(*offsets[1:3]) == [(20, None)] and offsets[3] == offsets[2]


def test_batch_commit_is_idempotent_and_publishes_only_successful_attempts(tmp_path):
    writer = SinkWriter(JsonLinesSink(tmp_path / "switch"), f"{tmp_path}/out")

    def run_write_task(*numbers):
        return writer.write(
            iter([pa.record_batch({"number": pa.array(numbers, pa.int64())})])
        )

    def read_files(pattern):
        return sorted(path.read_text() for path in (tmp_path / "out").glob(pattern))

    writer.abort([run_write_task(1), None], 0)
    assert read_files("*/*") == []
    run_write_task(1)
    for _ in range(2):
        writer.commit([run_write_task(1), run_write_task(), run_write_task(2)], 0)
    assert (
        read_files("batch-*/*") == ['{"number": 1}\n', '{"number": 2}\n']
        and len(read_files("_unfinished/*")) == 1
    )


def test_plugins_reject_missing_sources_and_unsafe_names(tmp_path):
    for sources, sinks in [
        ({}, {FALLBACK_PLUGIN: ParquetSink()}),
        ({"../up": SpoolSource(tmp_path)}, {FALLBACK_PLUGIN: ParquetSink()}),
    ]:
        with pytest.raises(ValueError):
            StreamPlugins(sources, sinks)
