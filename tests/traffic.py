"""Helpers for measuring how much data Spark jobs shuffle."""

import uuid
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError


@dataclass
class DataMovementMetrics:
    n_rows: int = 0
    n_bytes: int = 0


@contextmanager
def shuffled(spark):
    """Yield a ``DataMovementMetrics`` that is populated on exit with the shuffle write totals of the block's jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = DataMovementMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store, stages = jvm_sc.statusStore(), {}
    for job in map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    ):
        for stage_id in job.stageIds:
            # In long sessions Spark soon evicts skipped stages from the status store. All completed stages must be present.
            with suppress(Py4JJavaError):
                stages[stage_id] = status_store.lastStageAttempt(stage_id)
        completed_ids = [
            stage_id
            for stage_id in job.stageIds
            if stage_id in stages and stages[stage_id].status().name() == "COMPLETE"
        ]
        assert len(completed_ids) >= status_store.job(job.jobId).numCompletedStages()
    for stage in stages.values():
        metrics.n_rows += stage.shuffleWriteRecords()
        metrics.n_bytes += stage.shuffleWriteBytes()


@contextmanager
def broadcasts_up_to(spark, n_bytes):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(n_bytes))
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
