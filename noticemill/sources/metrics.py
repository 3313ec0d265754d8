"""Report job run metrics, such as a model's accuracy."""

import json
import logging

from pyspark.sql import SparkSession

from noticemill.sources import files

log = logging.getLogger(__name__)


def report_metrics(
    spark: SparkSession, folder: str, metrics: dict[str, float | None]
) -> None:
    """Log the metrics and write them to ``metrics.json`` alongside the job's output."""
    log.info("%s: %s", folder, metrics)
    files.write_text(spark, f"{folder}/metrics.json", json.dumps(metrics))
