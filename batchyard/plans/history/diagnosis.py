"""Diagnose host failures, reducer skew and inefficient jobs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.functions.numbers import trunc_div
from batchyard.functions.text import pack_list
from batchyard.operators.running import Frame, total, with_running_aggregates
from batchyard.operators.skew import skew_join
from batchyard.plans.history import events as history
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import materialize

DEFAULT_RULES = str(Path(__file__).with_name("diagnosis_rules.json"))
# Severity is a rule's impact multiplied by its importance weight.
IMPORTANCE_WEIGHTS = {"high": 0.99, "medium": 0.66, "low": 0.33}
# Impact reaches 1 when a job reads twice its map input or spills three times its map output.
MAX_SIDE_READ_RATIO = 2
MAX_SPILL_RATIO = 3


def failures_by_host(events: DataFrame) -> DataFrame:
    """Count failed and killed attempts per job and node, with each node's totals across all jobs."""
    per_job = (
        history.attempts(events)
        .filter("outcome IN ('FAILED', 'KILLED')")
        .groupBy("job_id", "outcome", history.node_name("host_path").alias("node_name"))
        .agg(
            F.count("*").alias("attempts"),
            F.sort_array(F.collect_set("task_id")).alias("task_ids"),
        )
    )
    per_job = materialize(per_job, "failures")
    join_keys = ["outcome", "node_name"]
    per_node = per_job.groupBy(*join_keys).agg(F.sum("attempts").alias("node_attempts"))
    return skew_join(per_job, per_node, join_keys)


def packed_errors(
    events: DataFrame, separator: str = ",", escape: str = "\\"
) -> DataFrame:
    """Serialize each job's errors, in arrival order, into one delimited field for a flat report."""
    errors = events.select("job_id", "event_no", "error_text").dropna(
        subset="error_text"
    )
    ordered_errors = F.sort_array(F.collect_set(F.struct("event_no", "error_text")))[
        "error_text"
    ]
    per_job = errors.groupBy("job_id").agg(ordered_errors.alias("texts"))
    return per_job.select(
        "job_id",
        F.size("texts").cast("bigint").alias("item_count"),
        pack_list(F.col("texts"), separator, escape).alias("packed"),
    )


def tries_to_succeed(events: DataFrame) -> DataFrame:
    """Count each job's successful map attempts by 1-based attempt number.

    Attempts whose ID has no numeric suffix are counted under a null ``try_no``.
    """
    attempt_no = F.regexp_extract("attempt_id", r"_(\d{1,9})\z", 1).try_cast("int") + 1
    attempt_counts = (
        history.attempts(events)
        .filter("task_type = 'MAP' AND outcome = 'SUCCESS'")
        .groupBy("job_id", attempt_no.alias("try_no"))
        .agg(F.count("*").alias("maps"))
    )
    return attempt_counts.withColumn(
        "share", F.expr("maps / sum(maps) OVER (PARTITION BY job_id)")
    )


def _launched_jobs(events: DataFrame) -> DataFrame:
    launched = history.jobs(events).filter(F.isnotnull("launched"))
    return launched.select(
        "job_id", "launched.total_maps", "launched.total_reduces"
    ).fillna(0)


def reducer_skew(events: DataFrame, share: float = 0.9) -> DataFrame:
    """Find the minimum number of reducers that account for ``share`` of each job's records.

    ``impact`` is the fraction of the job's reducers outside that set.
    """
    input_records = F.greatest(history.counter_sum("REDUCE_INPUT_RECORDS"), F.lit(0))
    reducers = (
        history.task_finishes(events)
        .filter("task_type = 'REDUCE' AND outcome = 'SUCCESS'")
        .select("job_id", "task_id", input_records.alias("load"))
    )
    ranked = with_running_aggregates(
        materialize(reducers, "reducers").withColumn("lightness", -F.col("load")),
        order=["lightness", "task_id"],
        by=["job_id"],
        heavier=total("load", Frame.BEFORE),
        records=total("load", Frame.GROUP),
    )
    exact_share = Fraction(str(share))
    is_busy = F.col("heavier") < trunc_div(
        F.col("records") * exact_share.numerator, exact_share.denominator
    )
    busy_counts = ranked.groupBy("job_id").agg(
        F.sum("load").alias("records"),
        F.greatest(F.count_if(is_busy), F.lit(1)).alias("busy_reducers"),
    )
    idle_fraction = 1 - F.col("busy_reducers") / F.when(
        F.col("total_reduces") > 0, F.col("total_reduces")
    )
    return (
        _launched_jobs(events)
        .drop("total_maps")
        .join(busy_counts, "job_id", "left")
        .withColumn("impact", F.greatest(idle_fraction, F.lit(0.0)))
        .fillna(0)
    )


def _clamp_score(score: Column) -> Column:
    return F.when(score < 0, 0.0).when(score > 1, 1.0).otherwise(score)


def job_scores(events: DataFrame) -> DataFrame:
    """Score each job from 0 to 1 on map and reduce re-execution, side reads and map spill."""
    is_map = F.col("task_type") == "MAP"
    attempt_counts = (
        events.filter("event_type = 'ATTEMPT_STARTED' AND attempt_id IS NOT NULL")
        .select("job_id", "task_type", "attempt_id")
        .distinct()
        .groupBy("job_id")
        .agg(
            F.count_if(is_map).alias("maps"),
            F.count_if(F.col("task_type") == "REDUCE").alias("reduces"),
        )
    )
    io_totals = (
        history.task_finishes(events)
        .filter("outcome = 'SUCCESS'")
        .groupBy("job_id")
        .agg(
            F.sum(history.counter_sum("HDFS_BYTES_READ")).alias("read"),
            F.sum(history.counter_sum("MAP_INPUT_BYTES")).alias("map_input"),
            F.sum(history.counter_sum("MAP_OUTPUT_BYTES")).alias("map_output"),
            F.sum(F.when(is_map, history.counter_sum("FILE_BYTES_WRITTEN"))).alias(
                "written"
            ),
        )
    )

    def reexecution_ratio(task_type: str) -> Column:
        planned_tasks = F.col(f"total_{task_type}")
        return F.when(
            planned_tasks > 0, (F.col(task_type) - planned_tasks) / planned_tasks
        ).otherwise(0.0)

    bytes_read, map_input, map_output = map(F.col, ("read", "map_input", "map_output"))
    # In jobs with reducers, map output must be written to disk once. Only the excess counts as spill.
    bytes_spilled = F.col("written") - F.when(
        F.col("total_reduces") > 0, map_output
    ).otherwise(0)
    scores = {
        "map_redo": reexecution_ratio("maps"),
        "reduce_redo": reexecution_ratio("reduces"),
        "side_reads": F.when(bytes_read == 0, 0.0)
        .when(map_input == 0, 1.0)
        .otherwise(bytes_read / map_input / MAX_SIDE_READ_RATIO),
        "map_spill": F.try_divide(bytes_spilled, map_output) / MAX_SPILL_RATIO,
    }
    job_metrics = (
        _launched_jobs(events)
        .join(attempt_counts, "job_id", "left")
        .join(io_totals, "job_id", "left")
    )
    impact_cols = [_clamp_score(score).alias(name) for name, score in scores.items()]
    return job_metrics.fillna(0).select("job_id", *impact_cols)


@dataclass(frozen=True)
class Rule:
    """A diagnostic rule for one score. A job fails when its impact meets or exceeds the threshold."""

    score: str
    importance: str
    threshold: float
    advice: str

    def __post_init__(self) -> None:
        if self.importance not in IMPORTANCE_WEIGHTS or not 0 <= self.threshold <= 1:
            raise ValueError(
                f"{self} needs one of {list(IMPORTANCE_WEIGHTS)} and a threshold from 0 to 1"
            )


def load_rules(path: str) -> list[Rule]:
    """Load diagnostic rules from a JSON file."""
    return [
        Rule(**entry) for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def build_diagnosis_report(scores: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per job with a finding per rule: impact, severity, verdict and advice."""

    def evaluate_rule(rule: Rule) -> Column:
        impact = F.col(rule.score)
        is_violated = impact >= rule.threshold
        return F.struct(
            F.lit(rule.score).alias("rule"),
            F.lit(rule.importance).alias("importance"),
            impact.alias("impact"),
            (impact * IMPORTANCE_WEIGHTS[rule.importance]).alias("severity"),
            F.when(is_violated, "fail")
            .when(~is_violated, "pass")
            .otherwise("unknown")
            .alias("verdict"),
            F.when(is_violated, rule.advice).alias("advice"),
        )

    return scores.select(
        "job_id", F.array(*map(evaluate_rule, rules)).alias("findings")
    )


def store_diagnosis(
    events: DataFrame, output: str, rules_file: str = DEFAULT_RULES
) -> DataFrame:
    """Write each job's report as a JSON line and return the underlying scores."""
    rules = load_rules(rules_file)
    require_output_absent(events.sparkSession, output)
    scores = materialize(job_scores(events), "scores")
    build_diagnosis_report(scores, rules).write.json(output)
    return scores
