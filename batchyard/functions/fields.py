"""Unix ``cut``-style field selection."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchyard.functions.text import split_on

_FIELD_RANGE_PATTERN = re.compile(r"(?P<only>\d+)|(?P<first>\d*)-(?P<last>\d*)")


def split_fields(line: Column, separator: str = "\t") -> Column:
    """Split a line into a zero-indexed array of fields, dropping trailing empty fields."""
    sep_regex = re.escape(separator)
    trimmed = F.regexp_replace(line, rf"(?<!{sep_regex})(?:{sep_regex})++\z", "")
    return F.coalesce(split_on(F.nullif(trimmed, F.lit("")), separator), F.array())


def _select_field_range(fields: Column, range_spec: str) -> Column:
    match = _FIELD_RANGE_PATTERN.fullmatch(range_spec)
    if not match:
        raise ValueError(f"not a field number or range: {range_spec!r}")
    first = int(match["only"] or match["first"] or 0)
    last = match["only"] or match["last"]
    if not last:
        return F.slice(fields, first + 1, F.size(fields))
    indices = range(first, int(last) + 1)
    return F.array(*(F.coalesce(F.get(fields, i), F.lit("")) for i in indices))


def select_fields(
    fields: Column, spec: str, separator: str = "\t"
) -> tuple[Column, Column]:
    """Build key and value columns from an array of fields using a spec like ``4,0:1-3,5-``.

    Key fields precede the colon and value fields follow it. ``1-3`` is an inclusive range and
    ``5-`` selects all existing fields from index 5; other missing fields default to ''. If no key
    fields are specified, the value fields form the key and the value is null.
    """

    def concat_fields(entries: str) -> Column:
        if not entries:
            return F.lit(None).cast("string")
        return F.concat_ws(
            separator,
            *(_select_field_range(fields, entry) for entry in entries.split(",")),
        )

    key_entries, _, value_entries = spec.partition(":")
    if not key_entries:
        key_entries, value_entries = value_entries, ""
    return concat_fields(key_entries), concat_fields(value_entries)
