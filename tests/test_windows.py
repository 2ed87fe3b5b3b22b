"""Counter windows are emitted exactly once, account for every row, and are then evicted from the state store."""

from decimal import Decimal

import pytest

from tallyfleet.plans.agent import flush_counter_windows
from tallyfleet.plans.charts import application_series
from tallyfleet.sources.inputs import Intake, read_stream
from tallyfleet.streaming.windows import WindowedFlushes
from tests.compare import assert_rows
from tests.made_up import add_file, at
from tests.scans import new_session_with_conf
from tests.stops import run_with_injected_failures

SINGLE_FILE_INTAKE = Intake(max_files=1)


def add_datagrams(folder, *rows):
    add_file(
        folder,
        "datagrams",
        [(1, "a", None, "udp", at(seconds), payload) for seconds, payload in rows],
    )


def test_mid_write_failures_cause_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    for batch in range(3):
        add_datagrams(
            tmp_path, (100 * batch, "k|1"), (100 * batch + 1, "k|2"), (5, "k|4")
        )
    flushed_df = run_with_injected_failures(
        monkeypatch,
        lambda: flush_counter_windows(
            spark, str(tmp_path), f"{tmp_path}/out", SINGLE_FILE_INTAKE
        ),
    )
    expected = [(at(10), Decimal(11), 1), (at(110), Decimal(3), 0)]
    assert_rows(flushed_df.select("flush_time", "total", "late_count"), expected)
    assert WindowedFlushes(spark, f"{tmp_path}/out").queue.read().count() == 2


def test_state_size_is_bounded_and_row_counts_reconcile(spark, tmp_path):
    session = new_session_with_conf(spark, shuffle_partitions=1)
    for batch in range(50):
        add_datagrams(
            tmp_path,
            *[(10 * batch, f"key{key}|1") for key in range(20)],
            (10 * batch - 200, "old|1"),
        )
    job = WindowedFlushes(session, f"{tmp_path}/out")
    query = job.start(
        read_stream(session, str(tmp_path), "datagrams", SINGLE_FILE_INTAKE)
    )
    query.awaitTermination()
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert "rocksdbSstFileSize" in state_metrics[0].customMetrics
    assert {metrics.numRowsTotal for metrics in state_metrics[10:50]} == {8 * 20}
    assert_rows(
        job.result().groupBy().sum("datagram_count", "late_count"), [(43 * 20 + 1, 49)]
    )
    assert job.remembered().count() == 7 * 20


def test_pre_epoch_timestamp_is_late_in_first_batch(spark, tmp_path):
    add_datagrams(tmp_path, (-at(0).timestamp() - 100, "k|1"), (0, "k|1"))
    assert_rows(
        flush_counter_windows(spark, str(tmp_path)).select(
            "datagram_count", "late_count"
        ),
        [(0, 1)],
    )


def test_negative_lateness_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        WindowedFlushes(spark, str(tmp_path), lateness_seconds=-1)
