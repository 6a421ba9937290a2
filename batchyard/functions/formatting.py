"""Human-readable formatting of sizes, percentages, durations and text for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchyard.functions.numbers import bucketize, trunc_div

BYTE_UNITS = ["KB", "MB", "GB", "TB", "PB"]
# Applied in this order; the last entry stops browsers from collapsing consecutive spaces.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "  ": " &nbsp;"}


def _format_scaled(amount: Column, unit: Column, decimals: int) -> Column:
    """Format a non-negative ``amount / unit`` with half-even rounding and no trailing zeros."""
    scaled = amount.cast("decimal(20,0)") * 10**decimals
    quotient = trunc_div(scaled, unit)
    twice_remainder = scaled % unit * 2
    round_up = (twice_remainder > unit) | (
        (twice_remainder == unit) & (quotient % 2 == 1)
    )
    return F.regexp_replace(
        _format_fixed_point(quotient + round_up.cast("int"), decimals), r"\.?0+\z", ""
    )


def _format_fixed_point(digits: Column, decimals: int) -> Column:
    """Format a non-negative integer with a decimal point before its last ``decimals`` digits."""
    if decimals == 0:
        return digits.cast("string")
    fraction = F.lpad((digits % 10**decimals).cast("string"), decimals, "0")
    return F.concat(
        trunc_div(digits, 10**decimals).cast("string"), F.lit("."), fraction
    )


def byte_size_text(size: Column) -> Column:
    """Format a byte count in the largest binary unit that fits, at least KB: '1.5 GB', '0 KB'."""
    unit_index = bucketize(
        size, [1024**power for power in range(2, len(BYTE_UNITS) + 1)]
    )
    unit = F.pow(1024, unit_index + 1).cast("bigint")
    return F.concat(
        _format_scaled(size, unit, 2), F.lit(" "), F.get(F.lit(BYTE_UNITS), unit_index)
    )


def format_percent(amount: Column, total: Column, decimals: int = 2) -> Column:
    """Format a ratio as a truncated percentage, e.g. '7.30%'. A zero total gives zero percent."""
    scaled = amount.cast("decimal(20,0)") * 10 ** (decimals + 2)
    digits = F.when(total > 0, trunc_div(scaled, total)).otherwise(0)
    return F.concat(_format_fixed_point(digits, decimals), F.lit("%"))


def duration_text(millis: Column) -> Column:
    """A span like '1hrs, 2mins, 3sec'. Zero hours and zero minutes are left out."""
    seconds = trunc_div(millis, 1000)

    def format_if_nonzero(amount: Column, unit: str) -> Column:
        return F.when(amount != 0, F.concat(amount, F.lit(unit))).otherwise("")

    return F.concat(
        format_if_nonzero(trunc_div(seconds, 3600), "hrs, "),
        format_if_nonzero(trunc_div(seconds % 3600, 60), "mins, "),
        seconds % 60,
        F.lit("sec"),
    )


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    for literal, entity in HTML_ESCAPES.items():
        text = F.replace(text, F.lit(literal), F.lit(entity))
    return text
