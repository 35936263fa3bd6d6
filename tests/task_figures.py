"""Capture metrics for the Spark stages that run within a block of test code."""

from contextlib import contextmanager
from typing import NamedTuple

from pyspark import TaskContext


class StageMetrics(NamedTuple):
    tasks: int
    rows_from_shuffle: int
    rows_to_shuffle: int
    rows_written: int
    memory: int


def _run_marker_stage(spark) -> int:
    """Run a single-task stage and return its ID, draining the listener bus so all earlier stages are recorded."""
    (stage_id,) = (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().stageId())
        .collect()
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return stage_id


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for each stage that ran in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_id = _run_marker_stage(spark) + 1
    yield stages
    for stage_id in range(first_id, _run_marker_stage(spark)):
        info = spark.sparkContext.statusTracker().getStageInfo(stage_id)
        if info and info.numCompletedTasks:
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            row_counts = (
                stage.shuffleReadRecords(),
                stage.shuffleWriteRecords(),
                stage.outputRecords(),
            )
            stages.append(
                StageMetrics(stage.numTasks(), *row_counts, stage.peakExecutionMemory())
            )
