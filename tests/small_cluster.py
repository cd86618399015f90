"""Spark config that simulates a large cluster locally, and task skew metrics from its event log.

Automatic broadcast joins are disabled, and the skewed partition threshold is only a few kilobytes.
"""

import json
from collections import defaultdict
from pathlib import Path

SMALL_CLUSTER_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "3g",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.shuffle.compress": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.maxMetadataStringLength": "1000",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_max_task_shuffle_shares(event_log_path: Path) -> dict[str, float]:
    """Return, per job, the largest fraction of a stage's shuffle records read by a single task.

    Stages that read 2,000 shuffle records or fewer are ignored.
    """
    job_by_stage = {}
    reads_by_stage = defaultdict(list)
    with event_log_path.open(encoding="utf-8") as log:
        for event in map(json.loads, log):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                    "job.name"
                )
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                shuffle_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
                reads_by_stage[event["Stage ID"]].append(
                    shuffle_metrics["Total Records Read"]
                )
    shares_by_job = defaultdict(list)
    for stage, counts in reads_by_stage.items():
        if sum(counts) > 2000:
            shares_by_job[job_by_stage[stage]].append(max(counts) / sum(counts))
    return {job: max(shares) for job, shares in shares_by_job.items()}
