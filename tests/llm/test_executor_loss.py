"""Check that operators return the same rows after repeated loss of shuffle output."""

from __future__ import annotations

from tests.failures import simulate_shuffle_loss
from tests.support import assert_same_rows, collect_rows
from tripweave.llm import jobs

JOBS = (
    jobs.near_duplicates,
    jobs.deduplicated_passages,
    jobs.deduplicated_lines,
    jobs.source_mix,
    jobs.similar_vectors,
)


def test_shuffle_loss_does_not_change_results(shuffling_spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    expected = [collect_rows(job(shuffling_spark, dataset_dir)) for job in JOBS]
    with simulate_shuffle_loss(shuffling_spark, times=12) as (job_group, retried):
        shuffling_spark.sparkContext.setJobGroup(job_group, "corpus operators")
        for job, rows in zip(JOBS, expected):
            assert_same_rows(job(shuffling_spark, dataset_dir), rows)
    assert retried.is_set(), "no stage had to be run again"
