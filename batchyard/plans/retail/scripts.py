"""Run user-supplied SQL scripts against the cleaned dataset."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from batchyard.functions.times import parse_timestamp_ntz
from batchyard.plans.retail.cleaning import read_cleaned
from batchyard.runtime.storage import require_input_exists, require_output_absent

# Matches one statement: the text up to the next semicolon outside quotes and comments.
_STATEMENT_PATTERN = re.compile(
    r"""(?: '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/ | [^;] )+""",
    re.VERBOSE | re.DOTALL,
)
_COMMENTS_ONLY_PATTERN = re.compile(r"(?:\s|--[^\n]*|/\*.*?\*/)*+", re.DOTALL)


def run_script(spark: SparkSession, script: str, **parameters: str) -> None:
    """Substitute ``$name`` placeholders from ``parameters`` and execute each SQL statement."""
    rendered_sql = re.sub(
        r"\$(\w+)", lambda match: parameters.get(match[1], match[0]), script
    )
    for statement in _STATEMENT_PATTERN.findall(rendered_sql):
        if not _COMMENTS_ONLY_PATTERN.fullmatch(statement):
            spark.sql(statement)


def run_scripts(spark: SparkSession, input: str, scripts: Sequence[str]) -> list[str]:
    """Run SQL script files against the cleaned dataset and return their output directories.

    In a script, ``$input`` is a view of the cleaned columns plus ``sold_at``, the local timestamp
    recorded at the point of sale. ``$output`` is the script's numbered directory next to the
    input. Each script runs in its own session to isolate temporary views and configuration.
    """
    sql_texts = [Path(script).read_text(encoding="utf-8") for script in scripts]
    output_paths = [
        f"{input.rstrip('/')}-script-{index}" for index in range(len(sql_texts))
    ]
    require_input_exists(spark, input)
    for output_path in output_paths:
        require_output_absent(spark, output_path)

    for sql_text, output_path in zip(sql_texts, output_paths):
        session = spark.newSession()
        sales = read_cleaned(session, input)
        sales.withColumn(
            "sold_at", parse_timestamp_ntz(F.col("date_text"))
        ).createTempView("sales")
        run_script(
            session,
            sql_text,
            input="sales",
            output=re.sub(r"['\\]", r"\\\g<0>", output_path),
        )
    return output_paths
