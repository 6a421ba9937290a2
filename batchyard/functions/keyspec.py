"""Sort and partition keys in Unix ``sort`` syntax: ``-k2,2 -k3,3nr -k1.2,1.3``.

Field and byte positions are 1-based. Every key is encoded as a column to sort in ascending
order, so reverse and numeric keys need no special handling downstream.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchyard.functions.hashing import bytes_hash, partition_by_hash

_KEY_PATTERN = re.compile(
    r"-k(?P<first_field>[1-9]\d*)(?:\.(?P<first_byte>[1-9]\d*))?[nr]*"
    r"(?:,(?P<last_field>[1-9]\d*)(?:\.(?P<last_byte>\d+))?[nr]*)?"
)
_FLAGS_PATTERN = re.compile(r"-[nr]+")


@dataclass(frozen=True)
class KeyField:
    """A parsed key. ``last_field=0`` means end of line and ``last_byte=0`` means end of field."""

    first_field: int = 1
    first_byte: int = 1
    last_field: int = 0
    last_byte: int = 0
    numeric: bool = False
    reverse: bool = False

    def extract(self, line: Column, separator: str) -> Column:
        """Extract the key's bytes, or null if the line ends before the key begins."""

        def get_field_end(field: int) -> Column:
            return F.octet_length(F.substring_index(line, separator, field))

        def get_byte_position(field: int, byte: int) -> Column:
            if field == 1:
                return F.lit(byte)
            return get_field_end(field - 1) + (len(separator.encode()) + byte)

        start = get_byte_position(self.first_field, self.first_byte)
        if not self.last_field:
            end = F.octet_length(line)
        elif self.last_byte:
            end = get_byte_position(self.last_field, self.last_byte)
        else:
            end = get_field_end(self.last_field)
        key = F.substr(line.cast("binary"), start, end - start + 1)
        return F.when(start <= F.octet_length(line), key)

    def sort_key(self, line: Column, separator: str) -> Column:
        """Encode the key for an ascending sort. Missing keys sort first, or last if reversed."""
        key = self.extract(line, separator)
        if self.numeric:
            key = numeric_sort_key(F.decode(key, "ISO-8859-1"), self.reverse)
        elif self.reverse:
            key = _complement_digits(F.hex(key))
        return F.coalesce(key, F.lit("~~")) if self.reverse else key


def parse_key_spec(spec: str) -> list[KeyField]:
    """Parse a key spec. Global ``-n`` and ``-r`` flags apply to keys with no flags of their own."""
    keys, global_flags = [], ""
    for option in re.sub(r"-k\s+", "-k", spec).split():
        if _FLAGS_PATTERN.fullmatch(option):
            global_flags += option
        elif match := _KEY_PATTERN.fullmatch(option):
            positions = {
                name: int(text) for name, text in match.groupdict().items() if text
            }
            keys.append(
                KeyField(**positions, numeric="n" in option, reverse="r" in option)
            )
        else:
            raise ValueError(
                f"malformed key {option!r}; expected -kF[.C][nr][,F[.C][nr]]"
            )
    defaults = {"numeric": "n" in global_flags, "reverse": "r" in global_flags}
    return [
        key if key.numeric or key.reverse else replace(key, **defaults)
        for key in keys or [KeyField()]
    ]


def _complement_digits(digits: Column) -> Column:
    """Complement a hexadecimal or decimal digit string to reverse its sort order."""
    return F.concat(
        F.translate(digits, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("~")
    )


def numeric_sort_key(text: Column, reverse: bool = False) -> Column:
    """Encode the leading decimal number in ``text`` as a sortable string with arbitrary precision.

    '007.50' and '7.5kg' compare equal, and a string with no numeric prefix is treated as zero.
    """
    integer_part = F.regexp_extract(text, r"\A-?0*([0-9]*)", 1)
    fraction = F.regexp_extract(text, r"\A-?[0-9]*\.([0-9]*[1-9])", 1)
    magnitude = F.concat(
        F.lpad(F.hex(F.length(integer_part)), 8, "0"), integer_part, fraction
    )
    sorts_as_negative = text.startswith("-") != F.lit(reverse)
    return (
        F.when(magnitude == "0" * 8, "=")
        .when(sorts_as_negative, F.concat(F.lit("<"), _complement_digits(magnitude)))
        .otherwise(F.concat(F.lit(">"), magnitude))
    )


def build_sort_keys(line: Column, spec: str, separator: str = "\t") -> list[Column]:
    """Build the ascending sort columns that order lines according to ``spec``."""
    return [key.sort_key(line, separator) for key in parse_key_spec(spec)]


def partition_by_fields(
    key: Column, spec: str, num_partitions: int, separator: str = "\t"
) -> Column:
    """Compute a partition ID by hashing the key fields in ``spec``, skipping missing fields."""
    field_values = [
        F.coalesce(field.extract(key, separator), F.lit(b""))
        for field in parse_key_spec(spec)
    ]
    return partition_by_hash(
        bytes_hash(F.concat(*field_values), start=0), num_partitions
    )


def partition_by_bytes(
    key: Column, start: int, end: int, num_partitions: int
) -> Column:
    """Compute a partition ID by hashing bytes ``start`` to ``end``, clamped to the key's bounds.

    Offsets are zero-based and inclusive. Negative offsets count from the end of the key.
    """
    data = key.cast("binary")
    first = F.greatest(F.length(data) + start, F.lit(0)) if start < 0 else F.lit(start)
    last = F.length(data) + end if end < 0 else F.lit(end)
    return partition_by_hash(
        bytes_hash(F.substr(data, first + 1, last - first + 1)), num_partitions
    )
