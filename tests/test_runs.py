"""Tests that a file backlog is split into bounded runs, with each file assigned to exactly one run."""

from tallyfleet.agent.runs import pending_runs
from tests.made_up import add_file, at


def test_backlog_is_split_into_runs_and_interrupted_run_retries_same_files(
    spark, tmp_path
):
    def iter_runs():
        pending = pending_runs(
            spark,
            str(tmp_path),
            f"{tmp_path}/out",
            "envelopes",
            "datagrams",
            max_files=2,
        )
        for run_no, tables in pending:
            yield run_no, *(sorted(row[0] for row in df.collect()) for df in tables)

    for message_id in range(6):
        add_file(tmp_path, "envelopes", [(message_id, 1, at(0), "{}")])
    add_file(tmp_path, "datagrams", [{"agent_id": 7}])
    interrupted_runs = iter_runs()
    assert [next(interrupted_runs), next(interrupted_runs)] == [
        (0, [0, 1], [7]),
        (1, [2, 3], []),
    ]
    add_file(tmp_path, "datagrams", [{"agent_id": 8}])
    assert list(iter_runs()) == [(1, [2, 3], []), (2, [4, 5], [8])]
    assert list(iter_runs()) == []


def test_job_without_input_tables_yields_one_run_per_invocation(spark, tmp_path):
    assert [
        list(pending_runs(spark, str(tmp_path), str(tmp_path))) for _ in range(2)
    ] == [[(0, [])], [(1, [])]]
