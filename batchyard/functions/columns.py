"""Helpers for building array literals and avoiding repeated expression evaluation."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_TYPES = {int: "bigint", float: "double", str: "string", bytes: "binary"}


def array_literal(values: Iterable) -> Column:
    """Build an array literal. Numbers, strings and bytes are sent to the JVM in a single call."""
    values = list(values)
    element_type = _JSON_TYPES.get(type(values[0])) if values else None
    if element_type is None:
        return F.lit(values)
    values_json = json.dumps(
        values, default=lambda data: base64.b64encode(data).decode()
    )
    return F.from_json(F.lit(values_json), f"array<{element_type}>")


def compute_once(expr: Column) -> Column:
    """Prevent re-evaluation of an expensive expression. Use it in its own ``withColumn`` call.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference.
    A filter on a generator's output cannot be pushed down, even if it generates a single row.
    """
    return F.explode(F.array(expr))
