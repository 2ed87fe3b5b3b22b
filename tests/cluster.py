"""Helpers that simulate cluster behaviour in a local session: task retries and loss of an executor's shuffle files."""

from collections.abc import Callable, Iterator
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from contextlib import contextmanager
from multiprocessing import get_context
from pathlib import Path
from threading import Event

from pyspark.sql import SparkSession

from tallyfleet.session import build_session


def with_retries[T](work: Callable[..., T], shared: Path, *arguments) -> T:
    """Return `work(spark, *arguments)`, run in a separate process whose session allows two attempts per task."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(_run_in_new_session, work, shared, *arguments).result()


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate executor loss by unregistering all shuffle output once during each job.

    On exit, the yielded list holds the IDs of the stages that were retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    stages_by_job = {}
    retried_stage_ids = []
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.005):
            for job_id in set(status_tracker.getActiveJobsIds()) - set(stages_by_job):
                map_output_tracker.removeOutputsOnExecutor("driver")
                stages_by_job[job_id] = list(status_tracker.getJobInfo(job_id).stageIds)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
        future.result()
    stage_infos = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for stage_ids in stages_by_job.values()
            for stage_id in stage_ids
        ),
    )
    retried_stage_ids.extend(
        stage.stageId for stage in stage_infos if stage.currentAttemptId
    )


def _run_in_new_session[T](work: Callable[..., T], shared: Path, *arguments) -> T:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(shared),
    }
    with build_session("local[4,2]", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        return work(spark, *arguments)
