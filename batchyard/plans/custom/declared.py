"""Config-driven aggregations defined in a JSON file, with no custom code required."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame

from batchyard.operators.aggregates import AggregateSpec, aggregate_by_spec


def run_declared_aggregates(rows: DataFrame, spec_file: str) -> DataFrame:
    """Compute all aggregates listed in a JSON spec file in a single job.

    Each entry has a ``name``, a ``type`` such as 'LongValueSum' or 'UniqValueCount', the SQL
    expressions ``id`` and ``value``, and optionally a ``cap``.
    """
    entries = json.loads(Path(spec_file).read_text(encoding="utf-8"))
    return aggregate_by_spec(rows, [AggregateSpec(**entry) for entry in entries])
