"""Stable 32-bit hashes for IDs, partition assignment and checksums.

They compute ``h = 31 * h + unit`` over the input with signed 32-bit overflow, like Java's
``String.hashCode``. Unlike Spark's built-in ``hash``, this keeps IDs and partition assignments
compatible with other JVM tools.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from batchyard.errors import require_positive


def text_hash(text: Column) -> Column:
    """Hash a string's UTF-16 code units with initial value 0, e.g. 'hello' gives 99162322."""
    hash_code = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), text)
    return F.when(text.isNotNull(), hash_code.cast("int"))


def bytes_hash(data: Column, start: int = 1) -> Column:
    """Hash the signed bytes of a binary value or UTF-8 string with initial value ``start``.

    An initial value up to 127 is equivalent to a prefix byte, so ASCII input can use ``text_hash``
    directly. Other input is decoded as Latin-1, where each negative byte becomes a code unit that
    is 256 too high. The hash is linear, so this is corrected by subtracting the hash of a string
    with U+0100 for each negative byte and zero elsewhere.
    """
    text = data.cast("string")
    prefix = F.lit(chr(start))
    is_ascii = (F.length(text) == F.octet_length(text)) & F.is_valid_utf8(text)
    code_units = F.concat(prefix, F.decode(data.cast("binary"), "ISO-8859-1"))
    correction = F.regexp_replace(
        F.regexp_replace(code_units, r"[\x01-\x7f]", "\0"), r"[^\x00]", "\u0100"
    )
    hash_long = text_hash(code_units).cast("bigint") - text_hash(correction)
    hash_int = F.shiftright(F.shiftleft(hash_long, 32), 32).cast("int")
    return F.when(is_ascii, text_hash(F.concat(prefix, text))).otherwise(hash_int)


def bulk_bytes_hash(data: Column | str) -> Column:
    """Compute ``bytes_hash`` with ``start=1`` for non-null binary values using an Arrow UDF.

    This is several times faster on long values.
    """
    return F.arrow_udf(_hash_batch, IntegerType())(data)


def _hash_batch(values: pa.Array) -> pa.Array:
    """Hash a batch by weighting byte i by 31^-i, making each hash a difference of prefix sums."""
    _, offsets, data_buffer = (values := values.cast(pa.large_binary())).buffers()
    ends = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    signed_bytes = np.frombuffer(data_buffer, np.int8)[ends[0] : ends[-1]].astype(
        np.uint32
    )
    starts = ends[:-1] - ends[0]
    ends = ends[1:] - ends[0]

    def compute_powers(base: int) -> np.ndarray:
        factors = np.full(len(signed_bytes) + 1, base, np.uint32)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint32)

    inv_powers = compute_powers(pow(31, -1, 1 << 32))
    sums = np.insert(np.cumsum(signed_bytes * inv_powers[1:], dtype=np.uint32), 0, 0)
    return pa.array(
        (
            (inv_powers[starts] + sums[ends] - sums[starts]) * compute_powers(31)[ends]
        ).view(np.int32)
    )


def partition_by_hash(hash_code: Column, num_partitions: int) -> Column:
    """Return the partition ID for a hash: its low 31 bits modulo ``num_partitions``."""
    require_positive(parts=num_partitions)
    return hash_code.bitwiseAND(0x7FFFFFFF) % num_partitions


def md5_long(data: Column) -> Column:
    """Return the first eight bytes of the MD5 digest as a big-endian signed integer."""
    return F.conv(F.substring(F.md5(data), 1, 16), 16, -10).cast("bigint")
