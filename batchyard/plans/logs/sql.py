"""DuckDB reference SQL for the log queries."""

EVENT_TABLE = r"""
WITH found AS (
    SELECT *,
        regexp_extract(if(log_kind = 'daemon', line, ''),
            '(?s)(\d{4}-\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}).{4}\s(\w*)\s\s*([\w+.?]+):\s+(.+)',
            ['date', 'time', 'level', 'source', 'message']) AS d,
        regexp_extract(if(log_kind = 'system', line, ''),
            '(?s)(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)'
            || '\s+(\d+)\s+(\d{2}:\d{2}:\d{2})\s+\S*\s:?\s*(.+)',
            ['month', 'day', 'time', 'message']) AS s
    FROM node_logs
), events AS (
    SELECT line_id, try_strptime(d.date || ' ' || d.time, '%Y-%m-%d %H:%M:%S') AS wall_time,
           d.level AS log_level, d.source AS log_source, d.message
    FROM found WHERE d.message <> ''
    UNION ALL
    SELECT line_id, try_strptime(concat_ws(' ', year(make_timestamp(epoch_us(collected_at))),
                                 s.month, try_cast(s.day AS INT), s.time), '%Y %b %d %H:%M:%S'),
           'Unknown', 'Unknown', s.message
    FROM found WHERE s.message <> ''
)
SELECT line_id, host_name, message IS NOT NULL AS matched,
       to_timestamp(epoch(wall_time)) AS logged_at, log_level, log_source, message
FROM node_logs LEFT JOIN events USING (line_id)
"""


def _mask_sql(sql_expr: str, *rules: tuple[str, str]) -> str:
    for pattern, prefix in rules:
        sql_expr = f"regexp_replace({sql_expr}, '{pattern}', '{prefix}' || md5('{pattern}'), 'g')"
    return sql_expr


_ANONYMIZED_MESSAGE = _mask_sql(
    "replace(message, host_name, host_token)",
    (r"(\S+\.)*grid.example", "_hn_"),
    (r"(\d{1,3}\.){3}\d{1,3}", "_ip_"),
    (r"\s+/(\S+/)*[^:\s]*", " _fn_"),
    (r"\s+hdfs://(\S+/)*[^:\s]*", " hdfs://_fn_"),
)
ANONYMIZED_EVENTS = f"""
SELECT line_id, '_hn_' || md5(host_name) AS host_token, {_ANONYMIZED_MESSAGE} AS message
FROM ({EVENT_TABLE}) WHERE matched
"""

ARCHIVED_FAILURES = """
SELECT line, sum(len(regexp_extract_all(line, 'failed|timeout')))::BIGINT AS hits,
       row_number() OVER (ORDER BY split_part(line, ' ', 3), split_part(line, ' ', 1),
                                   split_part(line, ' ', 2), line) AS sort_pos
FROM node_logs GROUP BY line HAVING hits > 0
"""

ROUTED_LINES = """
SELECT output_name, route, count(*) AS line_count, sum(strlen(line))::BIGINT AS line_bytes
FROM (SELECT 'copy' AS output_name, host_name || '/' || file_name AS route, line FROM node_logs
      UNION ALL
      SELECT 'alerts', split_part(line, ' ', 3) AS level, line FROM node_logs
      WHERE level IN ('WARN', 'ERROR', 'FATAL'))
GROUP BY ALL
"""
