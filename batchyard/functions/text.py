"""String splitting, matching, escaping and case conversion. Separators are literal, not regex."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_on(text: Column | str, separator: str, limit: int = -1) -> Column:
    """Split a string into at most ``limit`` fields, keeping empty fields."""
    return F.split(text, re.escape(separator), limit)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def split_part_or_null(text: Column | str, separator: str, index: int) -> Column:
    """Return the field at zero-based ``index``, or null if it is missing or empty."""
    return empty_as_null(F.get(split_on(text, separator, index + 2), index))


def substring_before(text: Column, separator: str, occurrence: int = 1) -> Column:
    """Return the substring before the nth separator, or the whole string if there is none."""
    return F.substring_index(text, separator, occurrence)


def substring_after(text: Column, separator: str, occurrence: int = 1) -> Column:
    """Return the substring after the nth separator, or '' if there is none."""
    prefix = substring_before(text, separator, occurrence)
    return F.substr(text, F.length(prefix) + (len(separator) + 1))


def split_key_value(
    line: Column, separator: str = "\t", num_key_fields: int = 1
) -> list[Column]:
    """Split a line into ``rec_key`` and ``rec_value``.

    If there are too few separators, the entire line becomes the key.
    """
    return [
        substring_before(line, separator, num_key_fields).alias("rec_key"),
        substring_after(line, separator, num_key_fields).alias("rec_value"),
    ]


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the regular expression matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def fields_to_map(text: Column, names: Sequence[str], separator: str = ",") -> Column:
    """Map ``names`` to delimited fields by position, ignoring extra fields or names."""
    fields = F.slice(split_on(text, separator), 1, len(names))
    return F.map_from_arrays(
        F.slice(F.lit(list(names)), 1, F.array_size(fields)), fields
    )


def comma_list(text: Column) -> Column:
    """Parse a comma-separated list, trimming spaces and dropping empty entries."""
    entries = F.transform(split_on(text, ","), lambda entry: F.trim(entry))
    return F.array_remove(entries, "")


def escape(text: Column, special: str = ",", mark: str = "\\") -> Column:
    """Prefix each character in ``special``, and the escape character itself, with ``mark``."""
    return F.regexp_replace(text, f"[{re.escape(mark + special)}]", rf"\{mark}$0")


def unescape(text: Column, mark: str = "\\") -> Column:
    """Remove each escape character, treating the following character as a literal."""
    return F.regexp_replace(text, f"(?s){re.escape(mark)}(.)", "$1")


def split_unescaped(text: Column, separator: str = ",", mark: str = "\\") -> Column:
    """Split on each unescaped separator character, dropping trailing empty fields."""
    sep_regex = re.escape(separator)
    mark = re.escape(mark)
    pattern = (
        rf"(?s)\G(?!{sep_regex}*+\z)((?:[^{mark}{sep_regex}]++|{mark}.?)*+){sep_regex}?"
    )
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def pack_list(items: Column, separator: str = ",", mark: str = "\\") -> Column:
    """Serialize a string array as a delimited string, escaping separators within the items."""
    _validate_separator_and_escape(separator, mark)
    return F.array_join(
        F.transform(items, lambda item: escape(item, separator, mark)), separator
    )


def unpack_list(packed: Column, separator: str = ",", mark: str = "\\") -> Column:
    """Deserialize the output of ``pack_list``, dropping trailing empty items.

    An escape character at the end or before an ordinary character fails the job.
    """
    _validate_separator_and_escape(separator, mark)
    sep_regex = re.escape(separator)
    escape_regex = re.escape(mark)
    is_valid = is_full_match(
        packed, f"(?:[^{escape_regex}]++|{escape_regex}[{escape_regex}{sep_regex}])*+"
    )
    error_message = F.concat(
        F.lit("misplaced escape character in: "), F.left(packed, F.lit(200))
    )
    items = F.transform(
        split_unescaped(packed, separator, mark), lambda item: unescape(item, mark)
    )
    return F.when(~is_valid, F.raise_error(error_message)).otherwise(items)


def _validate_separator_and_escape(separator: str, mark: str) -> None:
    if len(separator) != 1 or len(mark) != 1 or separator == mark:
        raise ValueError(
            "the separator and the escape must be two different single characters"
        )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def capitalize(text: Column) -> Column:
    """Uppercase the first character if it is an ASCII letter."""
    initial = F.translate(
        F.left(text, F.lit(1)), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.concat(initial, F.substr(text, F.lit(2)))


def camelize(text: Column) -> Column:
    """Convert snake_case to PascalCase, e.g. ``NIGHT_shift`` to ``NightShift``."""
    return F.array_join(F.transform(split_on(ascii_lower(text), "_"), capitalize), "")


def to_hex(data: Column) -> Column:
    """Encode bytes as a lowercase hex string; ``unhex`` is the inverse."""
    return F.translate(F.hex(data), "ABCDEF", "abcdef")


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
