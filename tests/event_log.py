"""Collect execution metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

REPLANNING_EVENT = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
)


@dataclass
class Activity:
    """Spark execution metrics, populated when the `recorded` block exits."""

    jobs: int = 0
    rows_read: int = 0
    shuffled_rows: int = 0
    operators: dict[str | None, set[str]] = field(default_factory=dict)
    """Physical operators of all executed plans, keyed by job description."""
    batch_shuffle_rows: int = 0
    """Number of shuffle records written by streaming micro-batches."""


def _collect_operators(plan: dict) -> set[str]:
    return {plan["nodeName"]}.union(*map(_collect_operators, plan["children"]))


def _summarise_events(lines: Iterator[str], activity: Activity) -> None:
    batch_stage_ids = set()
    for line in lines:
        if "SQLExecutionStart" in line[:100]:
            event = json.loads(line)
            operators = activity.operators.setdefault(event["description"], set())
            operators |= _collect_operators(event["sparkPlanInfo"])
        elif "JobStart" in line[:40]:
            event, activity.jobs = json.loads(line), activity.jobs + 1
            if "streaming.sql.batchId" in event["Properties"]:
                batch_stage_ids.update(event["Stage IDs"])
        elif "TaskEnd" in line[:40] and "Task Metrics" in (event := json.loads(line)):
            metrics = event["Task Metrics"]
            activity.rows_read += metrics["Input Metrics"]["Records Read"]
            shuffle_records = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            activity.shuffled_rows += shuffle_records
            if event["Stage ID"] in batch_stage_ids:
                activity.batch_shuffle_rows += shuffle_records


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[Activity]:
    """Log Spark events to `folder` within the block and populate the yielded metrics on exit."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.conf().clone().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    conf.set("spark.eventLog.excludedPatterns", REPLANNING_EVENT)
    folder.mkdir(exist_ok=True)
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield (activity := Activity())
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as lines:
        _summarise_events(lines, activity)
