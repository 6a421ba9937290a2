"""Sort benchmark: generate 100-byte records, sort them globally and validate the output."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.columns import array_literal
from batchyard.functions.numbers import trunc_div
from batchyard.operators.rows import with_counters
from batchyard.plans.sorting.validation import fingerprint_aggregates, validate_sort
from batchyard.runtime.session import compute_task_count
from batchyard.runtime.storage import require_output_absent
from batchyard.sources.file_order import number_in_file_order
from batchyard.sources.text import read_lines, write_lines

# Keys come from a linear congruential generator (LCG) with seed 0 and three draws per row:
# x -> (MULTIPLIER * x + INCREMENT) mod 2^32.
MULTIPLIER = 3141592621
INCREMENT = 663896637
MODULUS = 1 << 32
KEY_LENGTH = ID_WIDTH = 10
FILLER_LENGTH = 78
LINE_BREAK = "\r\n"


def _to_signed_residue(value: int) -> int:
    """Return the signed 32-bit residue, so that its product with an LCG state fits in a long."""
    return (value + MODULUS // 2) % MODULUS - MODULUS // 2


def _lcg_jump_coefficients(steps: int) -> tuple[int, int]:
    """Return the multiplier and increment that advance the LCG by ``steps`` (geometric series)."""
    power = pow(MULTIPLIER, steps, MODULUS * (MULTIPLIER - 1))
    return (
        _to_signed_residue(power),
        (power - 1) // (MULTIPLIER - 1) * INCREMENT % MODULUS,
    )


def _advance_lcg(
    state: Column, multiplier: Column | int, increment: Column | int
) -> Column:
    return (state * multiplier + increment).bitwiseAND(MODULUS - 1)


def _lcg_state_before_row(row_id: Column) -> Column:
    """Compute the LCG state before a row, using one jump-ahead per byte of the row ID."""
    state = F.lit(0).cast("bigint")
    for shift in range(0, 32, 8):
        byte = F.shiftright(row_id, shift).bitwiseAND(255).cast("int")
        lookup_tables = zip(
            *(_lcg_jump_coefficients(3 * value << shift) for value in range(256))
        )
        state = _advance_lcg(
            state, *(F.get(array_literal(table), byte) for table in lookup_tables)
        )
    return state


def _build_filler(row_id: int) -> str:
    letters = (string.ascii_uppercase[(8 * row_id + block) % 26] for block in range(8))
    return "".join(letter * 10 for letter in letters)[:FILLER_LENGTH]


def generate_records(spark: SparkSession, rows: int) -> DataFrame:
    """Generate records whose ``sort_key`` and ``payload`` depend only on ``row_id``.

    The payload includes only the last ten digits of the ID, so record length is fixed at any scale.
    """
    row_id = F.col("id")
    draws = {
        f"draw_{n}": trunc_div(
            _advance_lcg(F.col("state"), *_lcg_jump_coefficients(n)), 52
        )
        for n in (1, 2, 3)
    }
    printable_chars = array_literal(map(chr, range(32, 127)))
    key_chars = [
        F.get(printable_chars, (trunc_div(F.col(draw), 95**exponent) % 95).cast("int"))
        for draw in draws
        for exponent in (3, 2, 1, 0)
    ]
    # The filler advances eight letters per row, so it repeats every 13 rows.
    filler = F.get(
        array_literal(map(_build_filler, range(13))), (row_id % 13).cast("int")
    )
    padded_id = F.lpad((row_id % 10**ID_WIDTH).cast("string"), ID_WIDTH, " ")
    return (
        spark.range(
            0, rows, 1, compute_task_count(spark, rows, least=20_000, most=5_000_000)
        )
        .withColumn("state", _lcg_state_before_row(row_id))
        .withColumns(draws)
        .select(
            row_id.alias("row_id"),
            F.concat(*key_chars[:KEY_LENGTH]).alias("sort_key"),
            F.concat(padded_id, filler).alias("payload"),
        )
    )


def _write_records(records: DataFrame, path: str) -> None:
    write_lines(records, F.concat("sort_key", "payload"), path, line_break=LINE_BREAK)


def _read_pairs(spark: SparkSession, path: str) -> DataFrame:
    key_value_cols = {
        "rec_key": F.substring("line", 1, KEY_LENGTH),
        "rec_value": F.substr("line", F.lit(KEY_LENGTH + 1)),
    }
    return read_lines(spark, path).withColumns(key_value_cols)


def run_generate(spark: SparkSession, rows: int, output: str) -> DataFrame:
    """Generate benchmark records and write each as key and payload, terminated by CRLF."""
    records = generate_records(spark, rows)
    _write_records(records, output)
    return records


def run_sort(spark: SparkSession, input: str, output: str) -> None:
    """Sort benchmark records by key. The right-aligned row ID following the key breaks ties."""
    lines = read_lines(spark, input).select("line")
    write_lines(lines.orderBy("line"), "line", output, line_break=LINE_BREAK)


def run_validate(
    spark: SparkSession, input: str, output: str, report: str
) -> DataFrame:
    """Validate the sorted part files' order and content, write a report and fail on any error."""
    return validate_sort(_read_pairs(spark, input), _read_pairs(spark, output), report)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``row_id``, ``sort_key`` and position in file order (``sort_pos``)."""
    fields = {
        "row_id": F.substring("line", KEY_LENGTH + 1, ID_WIDTH).try_cast("bigint"),
        "sort_key": F.substring("line", 1, KEY_LENGTH),
    }
    records = read_lines(spark, path).withColumns(fields).drop("line")
    return number_in_file_order(records, "sort_pos").select(*fields, "sort_pos")


def run_benchmark(spark: SparkSession, rows: int, base: str) -> str:
    """Generate, sort and validate in the new directory ``base``; return the sorted output path."""
    require_output_absent(spark, base)
    unsorted_path = f"{base}/generated"
    sorted_path = f"{base}/sorted"
    aggregates = fingerprint_aggregates("sort_key", "payload")
    records, write_metrics = with_counters(generate_records(spark, rows), **aggregates)
    _write_records(records, unsorted_path)
    run_sort(spark, unsorted_path, sorted_path)
    validate_sort(write_metrics.get, _read_pairs(spark, sorted_path), f"{base}/report")
    return sorted_path
