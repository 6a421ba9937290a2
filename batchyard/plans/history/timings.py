"""Timing statistics for job wait times, runtimes and task attempt phases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.functions.formatting import duration_text
from batchyard.functions.numbers import ceil_div, trunc_div
from batchyard.functions.text import comma_list, is_full_match
from batchyard.functions.times import duration_millis
from batchyard.operators.distributions import percentiles
from batchyard.operators.rows import get_first_per_group, top_k
from batchyard.operators.skew import skew_join
from batchyard.plans.history import events as history
from batchyard.runtime.workspace import materialize

STREAMING_JOB_NAME = r"streamjob[0-9]+\.jar"
SAME_NODE, SAME_RACK, OTHER_RACK, UNKNOWN_DISTANCE = range(4)
NUM_SLOWEST_TASKS = 10
AGE_BUCKET_BOUNDARIES = (
    timedelta(minutes=60),
    timedelta(minutes=300),
    timedelta(minutes=1440),
)


def _explode_durations(name: str, **durations: Column) -> Column:
    """Generate one row per duration, with its label in ``name`` and its value in ``millis``."""
    structs = [
        F.struct(F.lit(label).alias(name), ms.alias("millis"))
        for label, ms in durations.items()
    ]
    return F.inline(F.array(*structs))


def _finished_jobs(events: DataFrame) -> DataFrame:
    """Return jobs with submit, launch and finish events, adding ``outcome`` and ``job_type``."""
    is_streaming = is_full_match(
        F.col("submitted.job_info.job_name"), STREAMING_JOB_NAME
    )
    dimensions = {
        "outcome": F.when(F.col("finished.outcome") == "SUCCESS", "SUCCESS").otherwise(
            "FAILURE"
        ),
        "job_type": F.when(is_streaming, "STREAMING").otherwise("JAVA"),
    }
    complete_jobs = history.jobs(events).dropna(
        subset=["submitted", "launched", "finished"]
    )
    return complete_jobs.withColumns(dimensions)


def _percentiles_by_outcome_and_type(durations: DataFrame, name: str) -> DataFrame:
    """Compute percentiles 0 to 100 by ``name``, outcome and job type, with 'OVERALL' rollups."""
    dimensions = ["outcome", "job_type"]
    for dimension in dimensions:
        durations = durations.withColumn(
            dimension, F.explode(F.array(dimension, F.lit("OVERALL")))
        )
    return percentiles(durations, [name, *dimensions], "millis", range(101))


def runtime_distributions(events: DataFrame) -> DataFrame:
    """Compute percentiles 0 to 100 of job 'delay' and 'run' times by outcome, type and 'OVERALL'."""
    submit_time, launch_time, finish_time = (
        F.col(f"{event}.event_time") for event in ("submitted", "launched", "finished")
    )
    measures = {
        "delay": duration_millis(submit_time, launch_time),
        "run": duration_millis(launch_time, finish_time),
    }
    durations = _finished_jobs(events).select(
        "outcome", "job_type", _explode_durations("measure", **measures)
    )
    return _percentiles_by_outcome_and_type(durations, "measure").withColumnRenamed(
        "n", "jobs"
    )


def _locality_level(host: Column, split_hosts: Column) -> Column:
    """Return a host's locality level relative to the nearest replica of the task's input split."""

    def distance_to(replica_host: Column) -> Column:
        return (
            F.when(replica_host["node_name"] == host["node_name"], SAME_NODE)
            .when(replica_host["rack_name"] == host["rack_name"], SAME_RACK)
            .when(replica_host.isNotNull() & host.isNotNull(), OTHER_RACK)
        )

    replica_hosts = F.transform(comma_list(split_hosts), history.rack_and_node)
    return F.coalesce(
        F.array_min(F.transform(replica_hosts, distance_to)), F.lit(UNKNOWN_DISTANCE)
    )


def attempt_distributions(events: DataFrame) -> DataFrame:
    """Compute attempt duration percentiles in 5% steps by job, task type, outcome and locality."""
    is_successful_map = (F.col("task_type") == "MAP") & (F.col("outcome") == "SUCCESS")
    attempt_durations = (
        history.attempts(events)
        .filter("task_type IN ('MAP', 'REDUCE') AND outcome IN ('SUCCESS', 'FAILED')")
        .withColumn(
            "millis", duration_millis(F.col("start_time"), F.col("finish_time"))
        )
        .withColumn(
            "host", F.when(is_successful_map, history.rack_and_node(F.col("host_path")))
        )
        .select(
            "job_id", "attempt_id", "task_id", "task_type", "outcome", "host", "millis"
        )
    )
    input_splits = history.task_starts(events).select(
        "job_id", "task_id", "split_hosts"
    )
    with_locality = skew_join(
        materialize(attempt_durations, "attempts"),
        input_splits,
        ["job_id", "task_id"],
        "left",
    )
    with_locality = with_locality.withColumn(
        "distance", _locality_level(F.col("host"), F.col("split_hosts"))
    )
    group_cols = ["job_id", "task_type", "outcome", "distance"]
    return (
        percentiles(with_locality, group_cols, "millis", range(0, 101, 5))
        .groupBy(*group_cols)
        .agg(
            F.max("n").alias("attempts"),
            F.sort_array(F.collect_list("millis")).alias("cdf_ms"),
        )
    )


def _phase_durations(events: DataFrame) -> DataFrame:
    """Return the duration (``millis``) per ``phase`` of each task's first successful attempt."""
    start_time, shuffle_end, finish_time = map(
        F.col, ("start_time", "shuffle_end", "finish_time")
    )
    is_map, is_reduce = (
        F.col("task_type") == task_type for task_type in ("MAP", "REDUCE")
    )
    phases = _explode_durations(
        "phase",
        map=F.when(is_map, duration_millis(start_time, finish_time)),
        shuffle=F.when(is_reduce, duration_millis(start_time, shuffle_end)),
        reduce=F.when(is_reduce, duration_millis(shuffle_end, finish_time)),
    )
    successful_attempts = history.attempts(events).filter(
        "outcome = 'SUCCESS' AND task_id IS NOT NULL"
    )
    tasks = get_first_per_group(
        successful_attempts, ["job_id", "task_id"], "attempt_id"
    )
    return materialize(tasks.select("job_id", "task_id", phases).dropna(), "phases")


def phase_distributions(events: DataFrame) -> DataFrame:
    """Compute percentiles 0 to 100 of map, shuffle and reduce durations by job outcome and type."""
    jobs = _finished_jobs(events).select("job_id", "outcome", "job_type")
    durations = skew_join(_phase_durations(events), jobs, ["job_id"])
    return _percentiles_by_outcome_and_type(durations, "phase").withColumnRenamed(
        "n", "tasks"
    )


def phase_spreads(
    events: DataFrame, fast_pct: int = 10, slow_pct: int = 90
) -> DataFrame:
    """Compute the ratio of slow to fast task duration percentiles for each job and phase.

    For any task count n, the p-th percentile is the k-th shortest duration, where
    k = max(1, floor(p * n / 100)). ``spread`` is null if ``fast_ms`` is zero. The minimum and
    maximum are included because percentiles miss the slowest task in small samples. Phases with
    fewer than two tasks are excluded.
    """
    if not 0 <= fast_pct < slow_pct <= 100:
        raise ValueError("the percentiles must rise and lie between 0 and 100")

    def select_percentile(name: str, pct: int) -> Column:
        return F.max(F.when(F.col("pct") == pct, F.col("millis"))).alias(name)

    group_cols = ["job_id", "phase"]
    pct_by_col = {
        "least_ms": 0,
        "fast_ms": fast_pct,
        "slow_ms": slow_pct,
        "most_ms": 100,
    }
    return (
        percentiles(_phase_durations(events), group_cols, "millis", pct_by_col.values())
        .filter("n > 1")
        .groupBy(*group_cols, F.col("n").alias("tasks"))
        .agg(*(select_percentile(*item) for item in pct_by_col.items()))
        .withColumn("spread", F.try_divide("slow_ms", "fast_ms"))
    )


def phase_summary(events: DataFrame) -> DataFrame:
    """Return the average duration, fastest task and slowest tasks per successful job and phase."""
    durations = _phase_durations(events)
    group_cols = ["job_id", "phase"]
    phase_stats = durations.groupBy(*group_cols).agg(
        F.count("*").alias("tasks"),
        trunc_div(F.sum("millis"), F.count("*")).alias("avg_ms"),
        F.min(F.struct("millis", "task_id")).alias("best"),
    )
    slowest_tasks = (
        top_k(durations, group_cols, [F.desc("millis"), "task_id"], NUM_SLOWEST_TASKS)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(F.struct("rank", "task_id"))).alias("worst"))
    )
    successful_jobs = history.jobs(events).filter("finished.outcome = 'SUCCESS'")
    return (
        phase_stats.join(slowest_tasks, group_cols)
        .join(successful_jobs, "job_id", "left_semi")
        .select(
            *group_cols,
            "tasks",
            "avg_ms",
            duration_text(F.col("avg_ms")).alias("avg_text"),
            F.col("best.task_id").alias("best_task"),
            F.col("best.millis").alias("best_ms"),
            F.col("worst.task_id").alias("worst_tasks"),
        )
    )


def running_job_ages(
    events: DataFrame,
    first_check: datetime,
    last_check: datetime,
    every: timedelta = timedelta(hours=1),
    age_cuts: Sequence[timedelta] = AGE_BUCKET_BOUNDARIES,
) -> DataFrame:
    """Count running jobs by queue and age bucket at each check time.

    ``age_cuts`` are the exclusive upper bounds of the buckets. A job's time in a bucket is
    represented as a range of check indices, and identical ranges are aggregated before exploding.
    """
    microsecond = timedelta(microseconds=1)
    origin_micros = F.unix_micros(F.lit(first_check))
    step_micros = every // microsecond
    launch_micros = F.unix_micros("launched.event_time")

    def get_next_check_index(micros: Column) -> Column:
        return ceil_div(micros - origin_micros, step_micros)

    num_checks = F.lit((last_check - first_check) // every + 1)
    end_index = F.least(
        get_next_check_index(F.unix_micros("finished.event_time")), num_checks
    )
    bucket_starts = [
        get_next_check_index(launch_micros + age // microsecond)
        for age in (timedelta(0), *age_cuts)
    ]
    bucket_ranges = [
        F.struct(
            F.lit(bucket).alias("age_bucket"),
            F.greatest(start, F.lit(0)).alias("enters"),
            F.least(end, end_index).alias("leaves"),
        )
        for bucket, (start, end) in enumerate(
            zip(bucket_starts, [*bucket_starts[1:], end_index])
        )
    ]
    checked_at = F.timestamp_micros(origin_micros + F.col("check") * step_micros).alias(
        "checked_at"
    )
    return (
        history.jobs(events)
        .filter(launch_micros.isNotNull())
        .select("submitted.job_info.queue_name", F.inline(F.array(*bucket_ranges)))
        .filter("enters < leaves")
        .groupBy("queue_name", "age_bucket", "enters", "leaves")
        .count()
        .withColumn("check", F.explode(F.sequence("enters", F.col("leaves") - 1)))
        .groupBy(checked_at, "queue_name", "age_bucket")
        .agg(F.sum("count").alias("jobs"))
    )
