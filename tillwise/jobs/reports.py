"""Helpers for reporting job run metrics."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame

Report = dict[str, Any]

log = logging.getLogger("tillwise.jobs")


def report(job: str, **metrics: Any) -> Report:
    """Log a job's metrics as one JSON line and return them."""
    log.info("%s: %s", job, json.dumps(metrics, default=str))
    return metrics


def as_dicts(few_rows: DataFrame) -> list[dict]:
    """Collect a small DataFrame, such as a summary or sample, to the driver as a list of dicts."""
    return [row.asDict() for row in few_rows.collect()]
