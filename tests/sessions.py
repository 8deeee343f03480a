"""Helpers for inspecting query plans and I/O metrics, and temporarily overriding Spark session settings."""

import time
import uuid
from collections import Counter
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError

from settlebook.operators.joins import BROADCAST_LIMIT_SETTING

# Simulate a book too large to broadcast dimension tables or coalesce shuffles into a single partition.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def with_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark):
    """Yield a list filled on exit with the physical plans of all queries run, including staging and checkpoints."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    start_time_ms = time.time() * 1000
    yield plans
    for execution in as_java(status_store.executionsList().reverse()):
        if execution.submissionTime() < start_time_ms:
            break
        plans.append(execution.physicalPlanDescription())


@contextmanager
def recorded_traffic(spark):
    """Yield a counter filled on exit with ``rows_read`` and bytes ``shuffled`` and ``written`` by the block's jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In long sessions, the status store evicts skipped stages first. They did no I/O, so they are safe to ignore.
        with suppress(Py4JJavaError):
            stage = scala_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), written=stage.outputBytes()
            )
            metrics.update(rows_read=stage.inputRecords())
