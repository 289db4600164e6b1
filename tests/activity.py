"""Collect scan and shuffle metrics for a block of code from the Spark event log."""

import json
import re
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class QueryMetrics:
    """The description and row count of each executed scan and shuffle."""

    scans: list[tuple[str, int]] = field(default_factory=list)
    shuffles: list[tuple[str, int]] = field(default_factory=list)

    def rows_read(self, path):
        return sum(
            row_count for location, row_count in self.scans if str(path) in location
        )

    def shuffled_by(self, *key_columns):
        """Return the row count of each shuffle partitioned by exactly these columns."""
        key_pattern = "".join(rf"{name}#\w+, " for name in key_columns)
        return [
            row_count
            for description, row_count in self.shuffles
            if re.search(rf"partitioning\({key_pattern}\d", description)
        ]


@contextmanager
def watch(spark):
    def get_log_size():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local*")
    query_metrics = QueryMetrics()
    start_offset = get_log_size()
    yield query_metrics
    with log_path.open("rb") as file:
        file.seek(start_offset)
        *lines, _ = file.read(get_log_size() - start_offset).split(b"\n")
    # A straggler task from another job can leave a partial line at either end.
    events = [json.loads(line) for line in lines if line.startswith(b'{"Event"')]

    tracked_accumulators, updates_by_id = {}, {}
    for event in events:
        pending_nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        while pending_nodes:
            node = pending_nodes.pop()
            pending_nodes += node["children"]
            accumulator_ids = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            if "Location" in node["metadata"]:
                tracked_accumulators[accumulator_ids["number of output rows"]] = (
                    query_metrics.scans,
                    node["metadata"]["Location"],
                )
            elif node["nodeName"] == "Exchange":
                tracked_accumulators[accumulator_ids["shuffle records written"]] = (
                    query_metrics.shuffles,
                    node["simpleString"],
                )
        if event["Event"] == "SparkListenerTaskEnd":
            for metric in event["Task Info"]["Accumulables"]:
                updates_by_id.setdefault(metric["ID"], []).append(metric["Update"])
    for accumulator_id, (entries, description) in tracked_accumulators.items():
        if accumulator_id in updates_by_id:
            entries.append((description, sum(map(int, updates_by_id[accumulator_id]))))
