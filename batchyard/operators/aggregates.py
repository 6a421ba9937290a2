"""Aggregations selected by type name, either in a declared spec or by per-row requests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.functions.text import substring_after, substring_before
from batchyard.operators.distributions import (
    HISTOGRAM_STATS,
    describe_counts,
    value_counts,
)
from batchyard.operators.rows import union_all
from batchyard.operators.skew import join_null_safe
from batchyard.operators.user_code import Aggregator, aggregate_with
from batchyard.runtime.workspace import materialize

# Aggregate types whose state is a single value.
SCALAR_TYPES: dict[str, Callable[[Column], Column]] = {
    "LongValueSum": lambda value: F.sum(value.cast("bigint")),
    "LongValueMin": lambda value: F.min(value.cast("bigint")),
    "LongValueMax": lambda value: F.max(value.cast("bigint")),
    "DoubleValueSum": lambda value: F.sum(value.cast("double")),
    "StringValueMin": lambda value: F.min(value.cast("string")),
    "StringValueMax": lambda value: F.max(value.cast("string")),
}
DISTINCT_COUNT = "UniqValueCount"
HISTOGRAM = "ValueHistogram"
TYPES = [*SCALAR_TYPES, DISTINCT_COUNT, HISTOGRAM]


@dataclass(frozen=True)
class AggregateSpec:
    """Spec for one output column: ``value`` aggregated by ``id``, both SQL expressions.

    ``type`` is one of ``TYPES`` or a user-defined ``Aggregator``. If ``cap`` is set, a distinct
    count is clamped to ``cap + 1``, which means "more than cap".
    """

    name: str
    type: str | Aggregator
    id: str
    value: str = "1"
    cap: int | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.type, Aggregator) and self.type not in TYPES:
            raise ValueError(
                f"unknown aggregate type {self.type!r}; choose from {TYPES}"
            )

    @property
    def is_built_in_scalar(self) -> bool:
        """Whether the result is a scalar that a single ``groupBy`` can compute."""
        return self.type in [*SCALAR_TYPES, DISTINCT_COUNT]


def aggregate_by_spec(
    df: DataFrame, specs: Sequence[AggregateSpec], id_name: str = "id"
) -> DataFrame:
    """Aggregate ``df`` into one row per id and one column per spec.

    Histograms and user-defined aggregates are returned as structs. All sum, min, max and distinct
    count aggregates are computed in one pass, even with different id expressions.
    """
    id_exprs = list(dict.fromkeys(spec.id for spec in specs))
    exploded = df.select(
        "*", F.posexplode(F.array(*map(F.expr, id_exprs))).alias("_id_no", "_id")
    )

    def build_scalar_agg(spec: AggregateSpec) -> Column:
        value = F.when(F.col("_id_no") == id_exprs.index(spec.id), F.expr(spec.value))
        if spec.type != DISTINCT_COUNT:
            return SCALAR_TYPES[spec.type](value)
        distinct_count = F.count_distinct(value)
        return (
            distinct_count
            if spec.cap is None
            else F.least(distinct_count, F.lit(spec.cap + 1))
        )

    scalar_aggs = [
        build_scalar_agg(spec).alias(spec.name)
        for spec in specs
        if spec.is_built_in_scalar
    ]
    result = (
        exploded.groupBy("_id").agg(*scalar_aggs)
        if scalar_aggs
        else exploded.select("_id").distinct()
    )
    for spec in specs:
        if not spec.is_built_in_scalar:
            aggregated = _compute_struct_aggregate(df, spec)
            struct_col = F.when(
                F.col("_reported"), F.struct(*aggregated.columns[1:])
            ).alias(spec.name)
            flagged = aggregated.withColumn("_reported", F.lit(True))
            result = join_null_safe(result, flagged, ["_id"], "left").select(
                result["*"], struct_col
            )
    return result.select(F.col("_id").alias(id_name), *(spec.name for spec in specs))


def _compute_struct_aggregate(df: DataFrame, spec: AggregateSpec) -> DataFrame:
    pairs = df.select(F.expr(spec.id).alias("_id"), F.expr(spec.value).alias("_value"))
    if spec.type == HISTOGRAM:
        return describe_counts(value_counts(pairs, ["_id"], "_value"), ["_id"])
    return aggregate_with(pairs, ["_id"], "_value", spec.type)


def aggregate_requests(lines: DataFrame) -> DataFrame:
    """Evaluate ``line`` requests of the form 'type:id TAB value'; an unknown type fails the job.

    A histogram's value may end in 'TAB count'. Returns ``agg_type``, ``agg_id`` and
    ``result_text``.
    """
    line = F.col("line")
    agg_type = F.col("agg_type")
    value = F.col("value")
    type_name = substring_before(substring_before(line, "\t"), ":")
    unknown_type_error = F.raise_error(
        F.concat(F.lit("unknown aggregate type: "), type_name)
    )
    requests = lines.select(
        F.when(type_name.isin(TYPES), type_name)
        .otherwise(unknown_type_error)
        .alias("agg_type"),
        substring_after(substring_before(line, "\t"), ":").alias("agg_id"),
        substring_after(line, "\t").alias("value"),
    )

    has_count = (agg_type == HISTOGRAM) & value.contains("\t")
    value_key = F.when(has_count, F.regexp_replace(value, r"\t[^\t]*\z", "")).when(
        agg_type.isin(DISTINCT_COUNT, HISTOGRAM), value
    )
    weight = F.when(
        has_count, F.substring_index(value, "\t", -1).cast("bigint")
    ).otherwise(1)
    scalar_aggs = [
        agg_fn(F.when(agg_type == name, value)).cast("string")
        for name, agg_fn in SCALAR_TYPES.items()
    ]
    group_cols = ["agg_type", "agg_id"]
    aggregated = materialize(
        requests.groupBy(*group_cols, value_key.alias("member")).agg(
            F.coalesce(*scalar_aggs).alias("result_text"),
            F.sum(weight).alias("occurrences"),
        ),
        "requests",
    )
    distinct_counts = (
        aggregated.filter(agg_type == DISTINCT_COUNT).groupBy(*group_cols).count()
    )
    histograms = describe_counts(aggregated.filter(agg_type == HISTOGRAM), group_cols)
    return union_all(
        [
            aggregated.filter(agg_type.isin(*SCALAR_TYPES)).select(
                *group_cols, "result_text"
            ),
            distinct_counts.select(
                *group_cols, F.col("count").cast("string").alias("result_text")
            ),
            histograms.select(
                *group_cols, F.concat_ws("\t", *HISTOGRAM_STATS).alias("result_text")
            ),
        ]
    )
