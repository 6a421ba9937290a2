"""DuckDB reference queries for the final results of the streaming jobs."""

from batchyard.plans.index.sql import ACCEPTED_CHANGES
from batchyard.plans.retail.sql import CLEANED_TRANSACTIONS

INGESTED_SALES = f"""
SELECT nullif(split_part(store_code, '_', 2), '') AS state_code, product, count(*) AS transactions
FROM ({CLEANED_TRANSACTIONS}) GROUP BY ALL
"""

SLIDING_SALES = """
SELECT store_code, to_timestamp(start) AS window_start, to_timestamp(start + 86400) AS window_end,
       count(*) AS transactions
FROM (SELECT store_code, 3600 * (floor(epoch(sold_at) / 3600) - unnest(range(24))) AS start
      FROM purchases WHERE sold_at IS NOT NULL)
GROUP BY ALL
"""

ROLLING_TASK_COUNTERS = """
WITH finishes AS (
    SELECT DISTINCT event_no, string_split(host_path, '/')[-1] AS node_name, outcome,
           epoch(event_time) AS second
    FROM history_events
    WHERE event_type = 'ATTEMPT_FINISHED' AND event_time IS NOT NULL AND node_name <> ''
), windows AS (
    SELECT *, unnest(['minute', 'hour', 'day', 'week', 'since_start']) AS window_name,
           unnest([60, 3600, 86400, 604800, NULL]) AS length,
           unnest([10, 60, 3600, 3600, NULL]) AS step, (SELECT max(second) FROM finishes) AS latest
    FROM finishes
)
SELECT node_name, window_name, count(*) FILTER (covered) AS total_tasks,
       count(*) FILTER (covered AND outcome = 'SUCCESS') AS succeeded_tasks
FROM (SELECT *, coalesce(second >= (floor(latest / step) + 1) * step - length, true) AS covered
      FROM windows)
GROUP BY ALL
"""

EVENT_VERDICTS = """
SELECT event_no, job_id,
       CASE WHEN us IS NULL THEN 'no_time' WHEN behind > 600000 THEN 'late' ELSE 'accepted' END
           AS verdict,
       if(us IS NULL, NULL, greatest(0, behind)) AS behind_ms
FROM (SELECT *, (max(us) OVER (PARTITION BY job_id ORDER BY event_no) - us) // 1000 AS behind
      FROM (SELECT DISTINCT event_no, job_id, epoch_us(event_time) AS us FROM history_events))
"""

UPSERTED_DOCUMENTS = f"""
SELECT doc_id, op_no, deleted, if(deleted, NULL, content) AS content,
       count(*) OVER (PARTITION BY doc_id) AS ops_seen
FROM ({ACCEPTED_CHANGES})
QUALIFY op_no = max(op_no) OVER (PARTITION BY doc_id)
"""

COLLECTED_LOGS = """
SELECT host_name, file_name, count(*) AS stored_lines,
       sum(strlen(line) + 1)::BIGINT AS stored_bytes,
       sum(sent - 1)::BIGINT AS resent, count(*) FILTER (byte_pos = 0) AS generations
FROM (SELECT host_name, file_name, byte_pos, line, count(*) AS sent FROM node_logs GROUP BY ALL)
GROUP BY ALL
"""

# Valid as long as no event exceeds the job's allowed lateness.
HOURLY_ATTEMPTS = """
SELECT regexp_extract(host_path, '[^/]*$') AS node_name,
       outcome IS NOT DISTINCT FROM 'SUCCESS' AS succeeded,
       to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       count(DISTINCT event_no) AS attempts
FROM history_events
WHERE event_type = 'ATTEMPT_FINISHED' AND event_time IS NOT NULL AND node_name <> ''
GROUP BY ALL
"""
