"""Silence events are emitted exactly once, with microsecond precision, even if the node sends no further points."""

import json
from itertools import batched

from tallyfleet.plans.health import stream_silence_events
from tallyfleet.plans.health_sql import STREAM_SILENCE_EVENTS
from tallyfleet.sources.inputs import Intake, read_stream, read_table
from tallyfleet.streaming.silence import SilenceEvents
from tests.compare import assert_rows, assert_tables_equal, records, run_sql
from tests.made_up import add_file, at, points
from tests.scans import new_session_with_conf
from tests.stops import run_with_injected_failures


def add_heartbeats(folder, **seconds_by_node):
    heartbeats = [
        (node, second)
        for node, seconds in seconds_by_node.items()
        for second in seconds
    ]
    rows = [
        {"measurement": "node", "node_ip": node, "ingest_time": at(second)}
        for node, second in heartbeats
    ]
    add_file(
        folder,
        "points",
        points(*rows, {"node_ip": "no heartbeat", "ingest_time": at(10**6)}),
    )


def test_silence_and_recovery_are_emitted_once_across_restarts(spark, tmp_path):
    session = new_session_with_conf(spark, shuffle_partitions=2)

    def run(**heartbeats):
        add_heartbeats(tmp_path, **heartbeats)
        return stream_silence_events(session, str(tmp_path), f"{tmp_path}/out")

    silence_event = ("a", at(70), "silent", at(10))
    recovery_event = ("a", at(125), "back", at(10))
    assert_rows(run(a=[10, 0, 10], b=[10, 70]), [])
    assert_rows(run(b=[70.000001]), [silence_event])
    assert_rows(run(b=[120]), [silence_event])
    assert_rows(run(a=[125, 130]), [silence_event, recovery_event])
    assert SilenceEvents(session, f"{tmp_path}/out").remembered().count() == 2


def test_running_stream_emits_immediately_and_accepts_late_heartbeats(spark, tmp_path):
    session = new_session_with_conf(spark, shuffle_partitions=2)
    intake = Intake(interval="100 milliseconds")
    add_heartbeats(tmp_path, steady=[0, 5], slow=[0], gone=[0])
    job = SilenceEvents(session, f"{tmp_path}/out", silence_seconds=5)
    query = job.start(read_stream(session, str(tmp_path), "points", intake), intake)
    try:
        query.processAllAvailable()
        for heartbeats in [{"steady": [8], "slow": [4]}, {"gone": [3]}]:
            add_heartbeats(tmp_path, **heartbeats)
            query.processAllAvailable()
            assert_rows(job.result(), [("gone", at(5), "silent", at(0))])
    finally:
        query.stop()


def test_state_has_one_row_per_node_regardless_of_history_length(spark, tmp_path):
    session = new_session_with_conf(spark, shuffle_partitions=1)
    intake = Intake(max_files=1)
    for batch in range(20):
        add_heartbeats(
            tmp_path,
            steady=range(100 * batch, 100 * batch + 100),
            flapping=[100 * batch],
        )
    job = SilenceEvents(session, f"{tmp_path}/out")
    query = job.start(read_stream(session, str(tmp_path), "points", intake))
    query.awaitTermination()
    assert {
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    } == {2}
    counts = job.result().groupBy("node_ip", "event").count()
    assert_rows(counts, [("flapping", "silent", 20), ("flapping", "back", 19)])


def test_batch_boundaries_and_failures_do_not_affect_results(
    spark, awkward, tmp_path, monkeypatch
):
    sorted_points = sorted(
        records(read_table(spark, str(awkward), "points")),
        key=lambda row: row["ingest_time"],
    )
    for rows in batched(sorted_points, 900):
        add_file(tmp_path, "points", list(rows))
    events = run_with_injected_failures(
        monkeypatch,
        lambda: stream_silence_events(
            spark, str(tmp_path), f"{tmp_path}/out", Intake(max_files=1)
        ),
    )
    assert_tables_equal(events, run_sql(STREAM_SILENCE_EVENTS, awkward))
