"""One job's `out_dir` is the next job's data folder. The envelopes are made up for the tests."""

import json

from tallyfleet.plans import tree
from tests.compare import assert_rows
from tests.made_up import add_file, at


def message(message_id, name, field, time="2025-06-30 12:07:00", published=0, **tags):
    record = {"time": time, "tag": {"node_ip": "a", **tags}, "field": field}
    return message_id, 1, at(published), json.dumps({"name": name, "data": [record]})


def test_downstream_job_reads_updated_tree_from_batch_and_streaming_output(
    spark, tmp_path
):
    add_file(
        tmp_path, "view_entries", [("project", "p", "", ""), ("service", "p", "s", "")]
    )
    add_file(tmp_path, "admin_commands", [(1, at(0), "delete", "project", "p")])
    for job in (tree.apply_view_commands, tree.stream_view_commands):
        job(spark, str(tmp_path), f"{tmp_path}/{job.__name__}")
        orphans = tree.orphan_view_entries(spark, f"{tmp_path}/{job.__name__}")
        assert_rows(orphans, [("service", "p", "s", "", True, False)])
