"""Helpers for collecting Spark stage I/O and shuffle metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_METRIC_NAMES = (
    "numTasks",
    "inputBytes",
    "inputRecords",
    "outputRecords",
    "shuffleWriteBytes",
    "shuffleWriteRecords",
)


@contextmanager
def measured_stages(spark: SparkSession) -> Iterator[list[dict[str, int]]]:
    """Yield a list that is populated on exit with metrics for each stage the block ran from this thread."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            stage = status_store.lastStageAttempt(stage_id)
            stage_metrics.append(
                {name: getattr(stage, name)() for name in _METRIC_NAMES}
            )


def total(stages: list[dict[str, int]], metric: str) -> int:
    return sum(stage[metric] for stage in stages)


def max_mean_per_task(stages: list[dict[str, int]], metric: str) -> float:
    """Return the highest per-task mean of the metric across stages."""
    return max(stage[metric] / stage["numTasks"] for stage in stages)
