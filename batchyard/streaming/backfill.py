"""Backfill a streaming job by replaying a stored table through it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.operators.slicing import SliceBoundaries
from batchyard.runtime import storage
from batchyard.runtime.workspace import new_scratch_path
from batchyard.streaming.job import StreamJob, read_inbox_stream


def run_backfill(
    df: DataFrame, job: StreamJob, order: str, deliveries: int = 3
) -> DataFrame:
    """Backfill a job from a DataFrame and return the job's result.

    The input is range-partitioned on the ``order`` column into ``deliveries`` partitions of roughly
    equal size. These are moved into the job's input directory one at a time, and the job resumes
    from its checkpoint for each.
    """
    require_positive(deliveries=deliveries)
    spark = df.sparkSession
    base_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{base_dir}/pending"
    input_dir = f"{base_dir}/inbox"
    boundaries = SliceBoundaries.sample(df, F.col(order), deliveries)
    boundaries.assign(df, "delivery").write.parquet(staging_dir, partitionBy="delivery")
    for index in range(deliveries):
        if storage.exists(spark, f"{staging_dir}/delivery={index}"):
            storage.rename(
                spark,
                f"{staging_dir}/delivery={index}",
                f"{input_dir}/delivery-{index}",
            )
            job.start(read_inbox_stream(spark, input_dir, df.schema)).awaitTermination()
    return job.result()
