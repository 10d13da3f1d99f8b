"""Shuffle and output metrics for a workload, read from Spark's status store."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class WorkloadMetrics(NamedTuple):
    shuffled_rows: int
    written_rows: int
    task_rows: int


def measure_workload(
    spark: SparkSession, workload: Callable[[], object]
) -> WorkloadMetrics:
    """Run `workload` and return its metrics. `task_rows` is the max shuffle rows read per task."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    workload()
    jvm_context.listenerBus().waitUntilEmpty()
    store = jvm_context.statusStore()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, skipped stages are the first to be evicted from the status store.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    task_lists = (
        store.taskList(stage.stageId(), stage.attemptId(), 10_000) for stage in stages
    )
    task_metrics = (
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    return WorkloadMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
        max(
            metrics.get().shuffleReadMetrics().recordsRead()
            for metrics in task_metrics
            if metrics.isDefined()
        ),
    )
