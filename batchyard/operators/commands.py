"""Run external commands as mapper, combiner and reducer, streaming lines over stdin and stdout."""

from __future__ import annotations

import os
import shlex
import subprocess
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.functions.text import substring_before
from batchyard.runtime.arrow import join_lines, stream_lines

# Default to the C locale so commands match Spark's bytewise ordering. Callers can override it.
DEFAULT_ENVIRONMENT = {"LC_ALL": "C"}


def _write_to_stdin(batches: Iterator[pa.RecordBatch], stdin: BinaryIO) -> None:
    # A command may close stdin early, as 'head' does. Its exit code determines success.
    with suppress(BrokenPipeError), stdin:
        for batch in batches:
            stdin.write(join_lines(batch.column(0)))
    for _ in batches:
        pass


def pipe(
    lines: DataFrame, command: str, environment: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream the ``line`` column through ``command``, using one subprocess per partition.

    The command is parsed with shell quoting rules but is not run in a shell. A non-zero exit code
    fails the task.
    """
    args = shlex.split(command)
    env_overrides = {**DEFAULT_ENVIRONMENT, **(environment or {})}

    def pipe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pipes = {"stdin": subprocess.PIPE, "stdout": subprocess.PIPE}
        with (
            subprocess.Popen(
                args, env={**os.environ, **env_overrides}, **pipes
            ) as process,
            ThreadPoolExecutor(1) as writer_pool,
        ):
            write_future = writer_pool.submit(_write_to_stdin, batches, process.stdin)
            try:
                for output_lines in stream_lines(process.stdout):
                    yield pa.record_batch([output_lines], ["line"])
                if process.wait():
                    raise subprocess.CalledProcessError(process.returncode, command)
                write_future.result()
            finally:
                process.kill()

    return lines.select("line").mapInArrow(pipe_partition, "line string")


def command_job(
    lines: DataFrame,
    mapper: str,
    reducer: str | None = None,
    combiner: str | None = None,
    separator: str = "\t",
    num_key_fields: int = 1,
    environment: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a MapReduce job with external commands. Without a reducer, the job is map-only.

    An output line's key is its first ``num_key_fields`` fields, or the whole line if it has fewer.
    The combiner and reducer receive lines unchanged and sorted by key. All lines for a key go to
    one reducer process, so pass a combiner if keys may be skewed: it runs on each mapper's output.
    """
    require_positive(key_fields=num_key_fields)
    key = substring_before(F.col("line"), separator, num_key_fields)
    mapped = pipe(lines, mapper, environment)
    if reducer is None:
        return mapped
    if combiner is not None:
        mapped = pipe(mapped.sortWithinPartitions(key), combiner, environment)
    return pipe(mapped.repartition(key).sortWithinPartitions(key), reducer, environment)
