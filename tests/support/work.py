"""Helpers for collecting Spark input, shuffle and file listing metrics for an action."""

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_stage_metric(context: JavaObject, stage_id: int, metric: str) -> int:
    try:
        return getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
    except Py4JJavaError as error:
        # In long sessions the status store evicts skipped stages first, and those ran no tasks.
        if error.java_exception.getClass().getSimpleName() != "NoSuchElementException":
            raise
        return 0


def _measure_action_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    # Executed stages are evicted oldest first, so none is missing if the first is still retained.
    assert spark.sparkContext.statusTracker().getStageInfo(
        first_stage_id
    ), "too many stages to count"
    return sum(_get_stage_metric(context, stage_id, metric) for stage_id in stage_ids)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action, and return how many rows its tasks read from files."""
    return _measure_action_metric(spark, action, "inputRecords")


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action, and return how many rows its tasks wrote to shuffles."""
    return _measure_action_metric(spark, action, "shuffleWriteRecords")


def count_files_listed(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action, and return how many files Spark's batch and streaming readers listed."""
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    initial_count = metrics.METRIC_FILES_DISCOVERED().getCount()
    action()
    return metrics.METRIC_FILES_DISCOVERED().getCount() - initial_count
