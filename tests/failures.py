"""Simulate executor loss by removing shuffle output from running jobs."""

import threading
from contextlib import contextmanager
from uuid import uuid4


def has_retried_stage(spark, job_group: str) -> bool:
    status = spark.sparkContext.statusTracker()
    jobs = filter(None, map(status.getJobInfo, status.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (status.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return any(stage.currentAttemptId > 0 for stage in stages)


@contextmanager
def simulate_shuffle_loss(spark, times: int):
    """Unregister all shuffle output until a stage retries, then once a second for `times` rounds.

    Yields the job group to run jobs in and an event that is set once one of its stages is retried.
    """
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    job_group = uuid4().hex
    finished = threading.Event()
    retried = threading.Event()

    def remove_outputs_after(seconds: float) -> bool:
        if not finished.wait(seconds):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
        return not finished.is_set()

    def inject_failures():
        while remove_outputs_after(0.1) and not has_retried_stage(spark, job_group):
            pass
        if has_retried_stage(spark, job_group):
            retried.set()
        for _ in range(times):
            remove_outputs_after(1)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield job_group, retried
    finally:
        finished.set()
        thread.join()
