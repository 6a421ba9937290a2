"""Mask host names, IP addresses and paths so that logs can be shared.

Tokens are unsalted MD5 digests. They hide values from a reader, but low-cardinality values such
as IP addresses can be recovered by brute force.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.text import split_on, substring_after
from batchyard.functions.times import timestamp_to_utc_ntz
from batchyard.plans.logs.events import parse_logs, read_log_files
from batchyard.sources.text import read_lines, write_lines

HOST_PREFIX = "_hn_"
ADDRESS_PREFIX = "_ip_"
PATH_PREFIX = "_fn_"

# Anonymization patterns. Each token is a digest of the pattern string, so these must not change.
HOST_PATTERN = r"(\S+\.)*{suffix}"
ADDRESS_PATTERN = r"(\d{1,3}\.){3}\d{1,3}"
PATH_PATTERN = r"\s+/(\S+/)*[^:\s]*"
URL_PATTERN = r"\s+hdfs://(\S+/)*[^:\s]*"

# Equivalent patterns used for the actual matching. They avoid nested quantifiers, which would
# cause catastrophic backtracking or a stack overflow on long lines.
_HOST_SEARCH = r"(?s)(?:(?:(?<!\S)|\G)\S+\.)?{suffix}"
_ADDRESS_SEARCH = r"\d\d{0,2}+\.\d{1,3}+\.\d{1,3}+\.\d{1,3}"
_PATH_SEARCH = r"(?<!\s)\s++/(?:\S+/)?[^:\s]*"
_URL_SEARCH = r"(?<!\s)\s++hdfs://(?:\S+/)?[^:\s]*"


def _token(prefix: str, value: Column | str) -> Column:
    return F.concat(F.lit(prefix), F.md5(value))


def _fixed_token(prefix: str, pattern: str) -> str:
    return prefix + hashlib.md5(pattern.encode(), usedforsecurity=False).hexdigest()


def _mask(events: DataFrame, prefilter: str, pattern: str, token: str) -> DataFrame:
    """Replace ``pattern`` with ``token`` in messages that match the much cheaper ``prefilter``."""
    message = F.col("message")
    masked = F.when(
        message.rlike(f"(?s){prefilter}"), F.regexp_replace(message, pattern, token)
    )
    return events.withColumn("message", masked.otherwise(message))


def anonymize(
    events: DataFrame,
    host_suffix: str,
    hosts: bool = True,
    addresses: bool = True,
    paths: bool = True,
) -> DataFrame:
    """Mask ``message`` with a fixed token per value type; ``host_token`` replaces ``host_name``.

    Only the event's own host gets a value-specific token. ``host_suffix`` is a regular expression.
    """
    host = F.col("host_name")
    events = events.withColumn(
        "host_token", _token(HOST_PREFIX, host) if hosts else host
    )
    if hosts:
        events = events.withColumn("message", F.replace("message", host, "host_token"))
        token = _fixed_token(HOST_PREFIX, HOST_PATTERN.format(suffix=host_suffix))
        events = _mask(
            events, host_suffix, _HOST_SEARCH.format(suffix=host_suffix), token
        )
    if addresses:
        token = _fixed_token(ADDRESS_PREFIX, ADDRESS_PATTERN)
        events = _mask(events, r"\.\d", _ADDRESS_SEARCH, token)
    if paths:
        events = _mask(
            events, "/", _PATH_SEARCH, _fixed_token(f" {PATH_PREFIX}", PATH_PATTERN)
        )
        token = _fixed_token(f" hdfs://{PATH_PREFIX}", URL_PATTERN)
        events = _mask(events, "hdfs://", _URL_SEARCH, token)
    return events.drop("host_name")


def store_anonymized(
    logs: DataFrame, output: str, host_suffix: str, **mask_flags: bool
) -> DataFrame:
    """Anonymize the parsable lines and write them as gzip-compressed 'field:value|' records.

    Returns ``line_id``, ``host_token`` and ``message``, read back from the output.
    """
    events_df = anonymize(parse_logs(logs).filter("matched"), host_suffix, **mask_flags)
    # The message comes last because it is the only field that may contain the delimiter.
    fields = {
        "timestamp": timestamp_to_utc_ntz(F.col("logged_at")),
        "hostname": "host_token",
        "type": "log_kind",
        "id": "line_id",
        "level": "log_level",
        "source": "log_source",
        "message": "message",
    }
    entries = [
        F.concat_ws("", F.lit(f"{name}:"), fields[name], F.lit("|")) for name in fields
    ]
    write_lines(events_df, F.concat(*entries), output, compression="gzip")

    record = F.left("line", F.length("line") - 1)
    stored_df = read_lines(logs.sparkSession, output).select(
        split_on(record, "|", len(fields))
    )
    parsed_fields = {
        name: substring_after(F.get("entries", i), ":") for i, name in enumerate(fields)
    }
    return stored_df.toDF("entries").select(
        parsed_fields["id"].cast("bigint").alias("line_id"),
        parsed_fields["hostname"].alias("host_token"),
        parsed_fields["message"].alias("message"),
    )


def run_anonymizer(
    spark: SparkSession,
    kind: str,
    input: str,
    output: str,
    host_suffix: str,
    hosts: bool = True,
    addresses: bool = True,
    paths: bool = True,
) -> DataFrame:
    """Anonymize a directory tree of 'daemon' or 'system' log files for sharing."""
    logs_df = read_log_files(spark, input, kind)
    mask_flags = {"hosts": hosts, "addresses": addresses, "paths": paths}
    return store_anonymized(logs_df, output, host_suffix, **mask_flags)


def pseudonymize(logs: DataFrame, domain: str) -> DataFrame:
    """Replace each path, ``domain`` host and IP address in ``line`` with a value-specific token.

    Tokens are deterministic, so masked logs can still be correlated.
    """
    label_char = "[A-Za-z0-9-]"
    path_pattern = r"(?<!\S)(?:hdfs://\S+|/[A-Za-z][^:\s]*)"
    host_pattern = rf"(?<!{label_char})(?<!{label_char}\.){label_char}(?:(?!\.\.)[A-Za-z0-9.-])*\.\Q{domain}\E"
    # Lines contain no LF, so wrapping each match in LFs puts matches at odd indexes after a split.
    delimited_line = F.regexp_replace(
        "line", f"{path_pattern}|{host_pattern}|{_ADDRESS_SEARCH}", "\n$0\n"
    )

    def mask_part(part: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, part)
            .when(part.contains("/"), _token(PATH_PREFIX, part))
            .when(part.endswith(domain), _token(HOST_PREFIX, part))
            .otherwise(_token(ADDRESS_PREFIX, part))
        )

    return logs.withColumn("pieces", F.split(delimited_line, "\n")).select(
        "line_id",
        _token(HOST_PREFIX, "host_name").alias("host_token"),
        F.array_join(F.transform("pieces", mask_part), "").alias("masked_line"),
        F.shiftright(F.size("pieces"), 1).alias("replaced"),
    )
