"""Helpers for inspecting executed query plans."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    return _get_executed_plan(df).toString()


def collect_plan_metric(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each plan node whose description contains ``operator``."""
    nodes = [
        node
        for node in _walk_plan(_get_executed_plan(df))
        if operator in node.simpleString(100)
    ]
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.metrics().contains(metric)
    ]


def _get_executed_plan(df: DataFrame) -> JavaObject:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    plan = execution.executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))
