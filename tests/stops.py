"""Helpers for injecting write failures into a job and polling a job that runs in the background."""

import time
from collections.abc import Callable
from itertools import count

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

_FAILURE_MESSAGE = "made-up stop"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def run_with_injected_failures(
    monkeypatch: pytest.MonkeyPatch, run_job: Callable[[], DataFrame]
) -> DataFrame:
    """Retry a job through up to three injected write failures, then run it once more without failures.

    One failure leaves all data files without a success marker; the others occur just after a commit.
    """
    write_counter, failed_writes = count(1), []

    def inject_failures(save: Callable) -> Callable:
        def save_and_maybe_fail(writer: DataFrameWriter, *args, **kwargs) -> None:
            write_number = next(write_counter)
            save(
                writer.option(_SUCCESS_MARKER_OPTION, write_number != 2),
                *args,
                **kwargs,
            )
            if write_number in (2, 4, 8):
                failed_writes.append(write_number)
                raise RuntimeError(_FAILURE_MESSAGE)

        return save_and_maybe_fail

    with monkeypatch.context() as patched:
        for method in ("save", "saveAsTable"):
            patched.setattr(
                DataFrameWriter,
                method,
                inject_failures(getattr(DataFrameWriter, method)),
            )
        while True:
            try:
                run_job()
                break
            except Exception as error:
                if _FAILURE_MESSAGE not in f"{error} {error.__cause__}":
                    raise
    assert failed_writes
    return run_job()


def eventually[T](poll: Callable[[], T], timeout_seconds: int = 120) -> T:
    """Return the first truthy result of `poll`, or its last result if the timeout expires."""
    deadline = time.monotonic() + timeout_seconds
    while not (value := poll()) and time.monotonic() < deadline:
        time.sleep(0.5)
    return value
