"""Resent samples are deduplicated across messages, regardless of how late they arrive."""

import json
from tallyfleet.sources.inputs import Intake, read_stream, read_table
from tallyfleet.streaming.samples import SampleDeduplicator
from tests.made_up import add_file, at
from tests.scans import new_session_with_conf

LINEAGE_COLUMNS = ["message_id", "ingest_time"]


def record(seconds, value=1, **tags):
    return {
        "time": f"{at(seconds):%Y-%m-%d %H:%M:%S}",
        "tag": tags,
        "field": {"hits": value},
    }


def message(message_id, seconds, *data):
    return message_id, 1, at(seconds), json.dumps({"name": "application", "data": data})


def test_state_size_is_bounded_when_every_sample_is_resent(spark, tmp_path):
    session = new_session_with_conf(spark, shuffle_partitions=1)
    for batch in range(16):
        data = [
            record(60 * minute, node_ip=str(node))
            for minute in (batch - 1, batch)
            for node in range(10)
        ]
        add_file(tmp_path, "envelopes", [message(batch, 60 * batch, *data)])
    job = SampleDeduplicator(session, f"{tmp_path}/out", check_seconds=60)
    query = job.start(
        read_stream(session, str(tmp_path), "envelopes", Intake(max_files=1))
    )
    query.awaitTermination()
    assert {
        progress.stateOperators[0].numRowsTotal
        for progress in query.recentProgress[6:16]
    } == {60}
    assert job.result().count() == 17 * 10
