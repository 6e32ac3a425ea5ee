"""Helpers for inspecting Spark query plans and execution metrics."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Use many partitions and disable broadcast joins and adaptive query execution (AQE).
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 30,
    "spark.sql.files.maxPartitionBytes": "1m",
}


def get_physical_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Return the formatted physical plan."""
    df.explain("formatted")
    return capsys.readouterr().out


def max_codegen_method_bytes(df: DataFrame, capsys: pytest.CaptureFixture) -> int:
    """Return the size in bytes of the largest generated method. Requires AQE to be disabled."""
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def most_common_value_share(df: DataFrame, column: str) -> float:
    """Return the fraction of rows that have the column's most common value."""
    return df.groupBy(column).count().agg(F.max("count") / F.sum("count")).first()[0]


def sum_operator_metric(df: DataFrame, metric: str, operator: str = "") -> int:
    """Sum a metric over operators matching a name prefix. Collect `df` first, with AQE disabled."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith(operator) and node.metrics().contains(metric):
            total += node.metrics().apply(metric).value()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


@contextmanager
def stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the metric's value for each stage in the block."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    metric_values = []
    context.addJobTag(tag)
    try:
        yield metric_values
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    for stage in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session Spark evicts skipped stages first, however recent. They did no work.
        if tracker.getStageInfo(stage) is None:
            metric_values.append(0)
        else:
            metric_values.append(
                getattr(jvm_context.statusStore().lastStageAttempt(stage), metric)()
            )
