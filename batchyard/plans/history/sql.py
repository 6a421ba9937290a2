"""DuckDB reference SQL defining the expected results of the job history queries."""

RECORD_ATTRIBUTES = r"""
WITH numbered AS (
    SELECT *, count(*) FILTER (ends_with(line, '" .')) OVER (
        PARTITION BY file_name ORDER BY line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM history_lines
), records AS (
    SELECT min(line_id) AS first_line_id, file_name,
           string_agg(line, chr(10) ORDER BY line_id) AS record
    FROM numbered GROUP BY file_name, record_no HAVING ends_with(record, '" .')
), pairs AS (
    SELECT *, unnest(found) AS pair, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(record, '(?s)\w+="(?:[^"\\]|\\.)*"') AS found FROM records)
)
SELECT first_line_id, split_part(pair, '=', 1) AS attr_key, file_name,
       split_part(record, ' ', 1) AS record_type,
       arg_max(pair, place).regexp_extract('(?s)="(.*)"', 1).regexp_replace('(?s)\\(.)', '\1', 'g')
           AS attr_value
FROM pairs GROUP BY 1, 2, 3, 4
"""

HOST_TOPOLOGY = f"""
WITH attributes AS ({RECORD_ATTRIBUTES}), hosts AS (
    SELECT attr_value AS host FROM attributes
    WHERE record_type IN ('MapAttempt', 'ReduceAttempt') AND attr_key = 'HOSTNAME'
    UNION
    SELECT trim(unnest(string_split(attr_value, ',')), ' ') FROM attributes
    WHERE record_type = 'Task' AND attr_key = 'SPLITS'
)
SELECT split_part(host, '/', 2) AS rack_name, split_part(host, '/', 3) AS node_name,
       count(*) OVER (PARTITION BY rack_name) AS rack_nodes
FROM hosts WHERE regexp_full_match(host, '/[^/]+/[^/]+')
"""

_TEXT = r"(?:[^)\\]|\\.)*"
_COUNTER = rf"\[\(({_TEXT})\)\({_TEXT}\)\((-?\d{{1,18}})\)\]"
_GROUP = rf"\{{\(({_TEXT})\)\({_TEXT}\)((?:{_COUNTER})*)\}}"
COUNTER_TABLE = rf"""
WITH last_values AS (
    SELECT file_name, attr_key, arg_max(attr_value, first_line_id) AS text
    FROM ({RECORD_ATTRIBUTES}) WHERE record_type = 'Job' GROUP BY ALL
), counter_groups AS (
    SELECT file_name, attr_key, unnest(found) AS grp, generate_subscripts(found, 1) AS group_at
    FROM (SELECT *, regexp_extract_all(text, '(?s){_GROUP}') AS found FROM last_values
          WHERE regexp_full_match(text, '(?s)(?:{_GROUP})*'))
), counters AS (
    SELECT *, unnest(found) AS counter, [group_at, generate_subscripts(found, 1)] AS place
    FROM (SELECT *, regexp_extract_all(regexp_extract(grp, '(?s){_GROUP}', 2), '(?s){_COUNTER}')
                 AS found FROM counter_groups)
), amounts AS (
    SELECT file_name, attr_key, place,
        regexp_replace(regexp_extract(grp, '(?s){_GROUP}', 1), '(?s)\\(.)', '\1', 'g')
            AS group_name,
        regexp_replace(regexp_extract(counter, '(?s){_COUNTER}', 1), '(?s)\\(.)', '\1', 'g')
            AS counter_name,
        regexp_extract(counter, '(?s){_COUNTER}', 2)::BIGINT AS amount
    FROM counters
)
SELECT file_name, group_name, counter_name,
       coalesce(arg_max(amount, place) FILTER (attr_key = 'MAP_COUNTERS'), 0) AS map_value,
       coalesce(arg_max(amount, place) FILTER (attr_key = 'REDUCE_COUNTERS'), 0) AS reduce_value,
       arg_max(amount, place) FILTER (attr_key = 'COUNTERS') AS total_value
FROM amounts GROUP BY ALL HAVING total_value IS NOT NULL
"""

TASK_SUMMARY = f"""
WITH attributes AS ({RECORD_ATTRIBUTES}), attempts AS (
    SELECT file_name,
           arg_max(attr_value, first_line_id) FILTER (attr_key = 'TASK_TYPE') AS task_type,
           arg_max(attr_value, first_line_id) FILTER (attr_key = 'TASK_STATUS') AS status,
           arg_max(attr_value, first_line_id) FILTER (attr_key = 'START_TIME') AS started,
           arg_max(attr_value, first_line_id) FILTER (attr_key = 'FINISH_TIME') AS finished
    FROM attributes
    JOIN (SELECT first_line_id, attr_value AS attempt_id FROM attributes
          WHERE attr_key = 'TASK_ATTEMPT_ID') USING (first_line_id)
    WHERE record_type IN ('MapAttempt', 'ReduceAttempt')
    GROUP BY file_name, attempt_id
)
SELECT file_name, task_type, count(*) AS attempts,
       count(*) FILTER (status = 'SUCCESS') AS successful,
       count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'KILLED') AS killed,
       to_timestamp(min(try_cast(regexp_extract(started, '^[0-9]{{1,14}}$') AS BIGINT)) / 1000)
           AS first_start,
       to_timestamp(max(try_cast(regexp_extract(finished, '^[0-9]{{1,14}}$') AS BIGINT)) / 1000)
           AS last_finish
FROM attempts GROUP BY ALL
"""


def _latest_event_sql(event_type: str, id_col: str = "job_id") -> str:
    return f"""(
    FROM history_events WHERE event_type = '{event_type}' AND {id_col} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id, {id_col} ORDER BY event_no DESC) = 1)"""


def _duration_ms_sql(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000)::BIGINT"


RUNTIME_DISTRIBUTIONS = rf"""
WITH spans AS (
    SELECT unnest(['delay', 'run']) AS measure,
           unnest([{_duration_ms_sql("s.event_time", "i.event_time")},
                   {_duration_ms_sql("i.event_time", "f.event_time")}]) AS ms,
           if(f.outcome = 'SUCCESS', 'SUCCESS', 'FAILURE') AS result,
           if(s.job_info.job_name SIMILAR TO 'streamjob\d+\.jar', 'STREAMING', 'JAVA') AS kind
    FROM {_latest_event_sql("JOB_SUBMITTED")} s JOIN {_latest_event_sql("JOB_INITED")} i USING (job_id)
    JOIN {_latest_event_sql("JOB_FINISHED")} f USING (job_id)
), sorted AS (
    SELECT measure, coalesce(result, 'OVERALL') AS outcome, coalesce(kind, 'OVERALL') AS job_type,
           count(*) AS jobs, list(ms ORDER BY ms) AS ms
    FROM spans WHERE ms >= 0 GROUP BY measure, CUBE (result, kind)
)
SELECT measure, outcome, job_type, pct::INT AS pct, jobs,
       ms[greatest(1, pct * jobs // 100)] AS millis
FROM (SELECT *, unnest(range(101)) AS pct FROM sorted)
"""

ATTEMPT_DISTRIBUTIONS = f"""
WITH spans AS (
    SELECT f.job_id, f.task_type, f.outcome, {_duration_ms_sql("s.event_time", "f.event_time")} AS ms,
           coalesce(list_min([
               CASE WHEN split_part(holder, '/', 3) = split_part(f.host_path, '/', 3) THEN 0
                    WHEN split_part(holder, '/', 2) = split_part(f.host_path, '/', 2) THEN 1
                    ELSE 2 END
               FOR holder IN [trim(entry, ' ') FOR entry IN string_split(t.split_hosts, ',')]
               IF f.task_type = 'MAP' AND f.outcome = 'SUCCESS'
                  AND regexp_full_match(holder, '/[^/]+/[^/]+')
                  AND regexp_full_match(f.host_path, '/[^/]+/[^/]+')]), 3) AS distance
    FROM {_latest_event_sql("ATTEMPT_FINISHED", "attempt_id")} f
    JOIN {_latest_event_sql("ATTEMPT_STARTED", "attempt_id")} s USING (job_id, attempt_id)
    LEFT JOIN {_latest_event_sql("TASK_STARTED", "task_id")} t ON t.job_id = f.job_id AND t.task_id = f.task_id
)
SELECT * EXCLUDE (ms), [ms[greatest(1, p * attempts // 100)] FOR p IN range(0, 101, 5)] AS cdf_ms
FROM (SELECT job_id, task_type, outcome, distance, count(*) AS attempts, list(ms ORDER BY ms) AS ms
      FROM spans
      WHERE ms >= 0 AND task_type IN ('MAP', 'REDUCE') AND outcome IN ('SUCCESS', 'FAILED')
      GROUP BY ALL)
"""

PHASE_SUMMARY = f"""
WITH winners AS (
    FROM {_latest_event_sql("ATTEMPT_FINISHED", "attempt_id")}
    WHERE outcome = 'SUCCESS' AND task_id IS NOT NULL
      AND job_id IN (SELECT job_id FROM {_latest_event_sql("JOB_FINISHED")} WHERE outcome = 'SUCCESS')
    QUALIFY row_number() OVER (PARTITION BY job_id, task_id ORDER BY attempt_id) = 1
), spans AS (
    SELECT job_id, f.task_id, unnest(['map', 'shuffle', 'reduce']) AS phase,
           unnest([if(f.task_type = 'MAP', {_duration_ms_sql("s.event_time", "f.event_time")}, NULL),
                   if(f.task_type = 'REDUCE', {_duration_ms_sql("s.event_time", "f.shuffle_end")}, NULL),
                   if(f.task_type = 'REDUCE', {_duration_ms_sql("f.shuffle_end", "f.event_time")}, NULL)
                  ]) AS ms
    FROM winners f LEFT JOIN {_latest_event_sql("ATTEMPT_STARTED", "attempt_id")} s USING (job_id, attempt_id)
)
SELECT job_id, phase, count(*) AS tasks, (sum(ms) // count(*))::BIGINT AS avg_ms,
       concat(nullif(avg_ms // 3600000, 0) || 'hrs, ', nullif(avg_ms // 60000 % 60, 0) || 'mins, ',
              avg_ms // 1000 % 60, 'sec') AS avg_text,
       first(task_id ORDER BY ms, task_id) AS best_task, min(ms) AS best_ms,
       list(task_id ORDER BY ms DESC, task_id)[:10] AS worst_tasks
FROM spans WHERE ms >= 0 GROUP BY job_id, phase
"""

RUNNING_JOB_AGES = f"""
WITH checks AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2025-03-01 00:00:00+00',
                                  TIMESTAMPTZ '2025-03-15 00:00:00+00',
                                  INTERVAL 1 HOUR)) AS checked_at
)
SELECT checked_at, s.job_info.queue_name,
       len([cut FOR cut IN [60, 300, 1440]
            IF epoch_us(checked_at) - epoch_us(i.event_time) >= cut * 60000000::BIGINT])::INT
           AS age_bucket,
       count(*) AS jobs
FROM {_latest_event_sql("JOB_INITED")} i
LEFT JOIN {_latest_event_sql("JOB_SUBMITTED")} s USING (job_id)
LEFT JOIN {_latest_event_sql("JOB_FINISHED")} f USING (job_id)
JOIN checks ON i.event_time <= checked_at
WHERE f.event_time IS NULL OR f.event_time > checked_at
GROUP BY 1, 2, 3
"""

FAILURES_BY_HOST = f"""
SELECT *, (sum(attempts) OVER (PARTITION BY outcome, node_name))::BIGINT AS node_attempts
FROM (SELECT job_id, outcome, nullif(string_split(host_path, '/')[-1], '') AS node_name,
             count(*) AS attempts, list_sort(list_distinct(list(task_id))) AS task_ids
      FROM {_latest_event_sql("ATTEMPT_FINISHED", "attempt_id")}
      WHERE outcome IN ('FAILED', 'KILLED') GROUP BY ALL)
"""

ATTEMPTS_TO_SUCCESS = f"""
SELECT job_id, try_cast(regexp_extract(attempt_id, '_([0-9]{{1,9}})$', 1) AS INT) + 1 AS try_no,
       count(*) AS maps, maps / sum(maps) OVER (PARTITION BY job_id) AS share
FROM {_latest_event_sql("ATTEMPT_FINISHED", "attempt_id")}
WHERE task_type = 'MAP' AND outcome = 'SUCCESS'
GROUP BY 1, 2
"""

TRACED_ATTEMPTS = f"""
WITH attempts AS (
    SELECT job_id, attempt_id, coalesce(f.task_id, s.task_id) AS task_id,
           coalesce(f.task_type, s.task_type) AS task_type, f.outcome, f.host_path,
           s.event_time AS start_time, f.shuffle_end, r.sort_end, f.event_time AS finish_time,
           r.counters
    FROM (SELECT DISTINCT job_id, attempt_id FROM history_events WHERE attempt_id IS NOT NULL)
    LEFT JOIN {_latest_event_sql("ATTEMPT_STARTED", "attempt_id")} s USING (job_id, attempt_id)
    LEFT JOIN {_latest_event_sql("ATTEMPT_FINISHED", "attempt_id")} f USING (job_id, attempt_id)
    LEFT JOIN (SELECT DISTINCT ON (job_id, attempt_id) * FROM attempt_reports
               ORDER BY report_no DESC) r USING (job_id, attempt_id)
), tasks AS (
    SELECT job_id, task_id, coalesce(f.task_type, s.task_type) AS task_type,
           [trim(host, ' ') FOR host IN string_split(s.split_hosts, ',') IF trim(host, ' ') <> '']
               AS preferred_hosts,
           f.outcome AS task_outcome, s.event_time AS task_start_time,
           f.event_time AS task_finish_time, f.counters AS task_counters
    FROM {_latest_event_sql("TASK_STARTED", "task_id")} s
    FULL JOIN {_latest_event_sql("TASK_FINISHED", "task_id")} f USING (job_id, task_id)
), below_jobs AS (
    SELECT job_id, task_id, coalesce(t.task_type, min(a.task_type) OVER (
               PARTITION BY job_id, task_id, if(task_id IS NULL, attempt_id, NULL))) AS task_type,
           t.* EXCLUDE (job_id, task_id, task_type), a.* EXCLUDE (job_id, task_id, task_type)
    FROM tasks t FULL JOIN attempts a USING (job_id, task_id)
)
SELECT job_id, j.job_info.user_name, coalesce(p.job_info.priority, j.job_info.priority) AS priority,
       j.event_time AS submit_time, l.job_info.total_reduces, b.* EXCLUDE (job_id)
FROM (SELECT DISTINCT job_id FROM history_events)
LEFT JOIN {_latest_event_sql("JOB_SUBMITTED")} j USING (job_id)
LEFT JOIN {_latest_event_sql("JOB_INITED")} l USING (job_id)
LEFT JOIN {_latest_event_sql("JOB_PRIORITY_CHANGED")} p USING (job_id)
LEFT JOIN below_jobs b USING (job_id)
"""


def _first_counter_sql(name: str) -> str:
    normalized_name = "upper(regexp_replace(c.counter_name, '[ .-]', '_', 'g'))"
    return f"[c.amount FOR c IN best.counters IF {normalized_name} = '{name}'][1]"


REPLAY_WORKLOAD = f"""
SELECT job_id, task_id, task_type, submit_time AS submitted_at, best.attempt_id,
       if(task_type = 'MAP', {_first_counter_sql("HDFS_BYTES_READ")},
          {_first_counter_sql("REDUCE_SHUFFLE_BYTES")}) AS input_bytes,
       if(task_type = 'MAP', {_first_counter_sql("MAP_INPUT_RECORDS")},
          {_first_counter_sql("REDUCE_INPUT_RECORDS")}) AS input_records,
       if(task_type = 'MAP' AND total_reduces > 0, {_first_counter_sql("MAP_OUTPUT_BYTES")},
          {_first_counter_sql("HDFS_BYTES_WRITTEN")}) AS output_bytes,
       if(task_type = 'MAP', {_first_counter_sql("MAP_OUTPUT_RECORDS")},
          {_first_counter_sql("REDUCE_OUTPUT_RECORDS")}) AS output_records,
       {_first_counter_sql("CPU_MILLISECONDS")} AS cpu_ms,
       {_first_counter_sql("PHYSICAL_MEMORY_BYTES")} AS physical_bytes,
       {_first_counter_sql("VIRTUAL_MEMORY_BYTES")} AS virtual_bytes,
       {_first_counter_sql("COMMITTED_HEAP_BYTES")} AS heap_bytes
FROM (SELECT job_id, task_id, if(task_id IS NULL, attempt_id, NULL), task_type, submit_time,
             total_reduces,
             arg_min(struct_pack(attempt_id, counters), attempt_id)
                 FILTER (outcome = 'SUCCESS') AS best
      FROM ({TRACED_ATTEMPTS}) WHERE task_type IN ('MAP', 'REDUCE') GROUP BY ALL)
"""

SERIALIZED_ERRORS = r"""
SELECT job_id, count(*) AS item_count,
       string_agg(replace(replace(error_text, '\', '\\'), ',', '\,'), ',' ORDER BY event_no)
           AS packed,
       coalesce(list(error_text ORDER BY event_no) FILTER (event_no <= last_text), []) AS items
FROM (SELECT *, max(event_no) FILTER (error_text <> '') OVER (PARTITION BY job_id) AS last_text
      FROM (SELECT DISTINCT job_id, event_no, error_text FROM history_events
            WHERE error_text IS NOT NULL))
GROUP BY job_id
"""


def _counter_sum_sql(name: str) -> str:
    return f"coalesce(list_sum([c.amount FOR c IN counters IF c.counter_name = '{name}']), 0)"


REDUCER_SKEW = f"""
WITH loads AS (
    SELECT job_id, list(n ORDER BY n DESC) AS sizes, sum(n)::BIGINT AS records
    FROM (SELECT job_id, greatest(0, {_counter_sum_sql("REDUCE_INPUT_RECORDS")}) AS n
          FROM {_latest_event_sql("TASK_FINISHED", "task_id")}
          WHERE task_type = 'REDUCE' AND outcome = 'SUCCESS')
    GROUP BY 1
), busy AS (
    SELECT *, [k FOR k IN range(1, len(sizes) + 1)
               IF list_sum(sizes[:k]) >= 9 * records // 10][1] AS n
    FROM loads
)
SELECT job_id, coalesce(job_info.total_reduces, 0) AS total_reduces,
       coalesce(records, 0) AS records, coalesce(n, 0) AS busy_reducers,
       if(n > 0 AND total_reduces > 0, greatest(0, 1 - n / total_reduces), 0) AS impact
FROM {_latest_event_sql("JOB_INITED")} LEFT JOIN busy USING (job_id)
"""

JOB_SCORES = f"""
WITH launches AS (
    SELECT job_id, count(DISTINCT attempt_id) FILTER (task_type = 'MAP') AS maps,
           count(DISTINCT attempt_id) FILTER (task_type = 'REDUCE') AS reduces
    FROM history_events WHERE event_type = 'ATTEMPT_STARTED' GROUP BY 1
), volumes AS (
    SELECT job_id, sum({_counter_sum_sql("HDFS_BYTES_READ")}) AS r, sum({_counter_sum_sql("MAP_INPUT_BYTES")}) AS i,
           sum({_counter_sum_sql("MAP_OUTPUT_BYTES")}) AS o,
           sum(if(task_type = 'MAP', {_counter_sum_sql("FILE_BYTES_WRITTEN")}, 0)) AS w
    FROM {_latest_event_sql("TASK_FINISHED", "task_id")} WHERE outcome = 'SUCCESS' GROUP BY 1
), raw AS (
    SELECT job_id,
           if(job_info.total_maps > 0, coalesce(maps, 0) / job_info.total_maps - 1, 0) AS map_redo,
           if(job_info.total_reduces > 0, coalesce(reduces, 0) / job_info.total_reduces - 1, 0)
               AS reduce_redo,
           CASE WHEN coalesce(r, 0) = 0 THEN 0 WHEN i = 0 THEN 1 ELSE r / i / 2 END AS side_reads,
           if(job_info.total_reduces > 0, w - o, w) / nullif(o, 0) / 3 AS map_spill
    FROM {_latest_event_sql("JOB_INITED")} LEFT JOIN launches USING (job_id) LEFT JOIN volumes USING (job_id)
)
SELECT job_id, least(1, greatest(0, map_redo)) AS map_redo,
       least(1, greatest(0, reduce_redo)) AS reduce_redo,
       least(1, greatest(0, side_reads)) AS side_reads,
       if(map_spill IS NULL, NULL, least(1, greatest(0, map_spill))) AS map_spill
FROM raw
"""

REORDERED_EVENTS = """
WITH timed AS (
    SELECT DISTINCT event_no, event_time FROM history_events WHERE event_time IS NOT NULL
), needs AS (
    SELECT e.event_no, e.event_time, count(other.event_no) AS needed_buffer
    FROM timed e
    LEFT JOIN timed other ON other.event_no < e.event_no AND other.event_time > e.event_time
    GROUP BY ALL
)
SELECT event_no, needed_buffer, needed_buffer <= 25 AS kept,
       if(kept, row_number() OVER (PARTITION BY kept ORDER BY event_time, event_no), NULL)
           AS out_pos
FROM needs
"""

_PHASE_DURATIONS = f"""
SELECT * FROM (
    SELECT job_id, unnest(['map', 'shuffle', 'reduce']) AS phase, unnest([
        if(task_type = 'MAP', {_duration_ms_sql("start_time", "event_time")}, NULL),
        if(task_type = 'REDUCE', {_duration_ms_sql("start_time", "shuffle_end")}, NULL),
        if(task_type = 'REDUCE', {_duration_ms_sql("shuffle_end", "event_time")}, NULL)]) AS ms
    FROM (SELECT f.*, s.event_time AS start_time
          FROM {_latest_event_sql("ATTEMPT_FINISHED", "attempt_id")} f
          LEFT JOIN {_latest_event_sql("ATTEMPT_STARTED", "attempt_id")} s USING (job_id, attempt_id)
          WHERE f.outcome = 'SUCCESS' AND f.task_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY f.job_id, f.task_id ORDER BY f.attempt_id) = 1)
) WHERE ms >= 0
"""

PHASE_DISTRIBUTIONS = rf"""
WITH jobs AS (
    SELECT job_id, if(f.outcome = 'SUCCESS', 'SUCCESS', 'FAILURE') AS result,
           if(s.job_info.job_name SIMILAR TO 'streamjob\d+\.jar', 'STREAMING', 'JAVA') AS kind
    FROM {_latest_event_sql("JOB_SUBMITTED")} s JOIN {_latest_event_sql("JOB_INITED")} i USING (job_id)
    JOIN {_latest_event_sql("JOB_FINISHED")} f USING (job_id)
), sorted AS (
    SELECT phase, coalesce(result, 'OVERALL') AS outcome, coalesce(kind, 'OVERALL') AS job_type,
           count(*) AS tasks, list(ms ORDER BY ms) AS ms
    FROM ({_PHASE_DURATIONS}) JOIN jobs USING (job_id) GROUP BY phase, CUBE (result, kind)
)
SELECT phase, outcome, job_type, pct::INT AS pct, tasks,
       ms[greatest(1, pct * tasks // 100)] AS millis
FROM (SELECT *, unnest(range(101)) AS pct FROM sorted)
"""

PHASE_SPREADS = f"""
SELECT job_id, phase, tasks, ms[1] AS least_ms, ms[greatest(1, tasks // 10)] AS fast_ms,
       ms[9 * tasks // 10] AS slow_ms, ms[-1] AS most_ms, slow_ms / nullif(fast_ms, 0) AS spread
FROM (SELECT job_id, phase, count(*) AS tasks, list(ms ORDER BY ms) AS ms
      FROM ({_PHASE_DURATIONS}) GROUP BY ALL)
WHERE tasks > 1
"""


def _parse_epoch_millis_sql(expr: str) -> str:
    return f"to_timestamp(try_cast(regexp_extract({expr}, '^[0-9]{{1,14}}$') AS BIGINT) / 1000)"


CONVERTED_EVENTS = rf"""
WITH records AS (
    SELECT first_line_id, file_name, map_from_entries(list((attr_key, attr_value))) AS a,
           CASE WHEN record_type IN ('Job', 'Task') THEN upper(record_type)
                WHEN record_type IN ('MapAttempt', 'ReduceAttempt') THEN 'ATTEMPT' END AS subject
    FROM ({RECORD_ATTRIBUTES}) GROUP BY ALL
), kinds(place, subject, verb, marker) AS (
    VALUES (0, 'JOB', 'SUBMITTED', 'SUBMIT_TIME'), (1, 'JOB', 'INITED', 'LAUNCH_TIME'),
           (2, 'JOB', 'FINISHED', 'FINISH_TIME'), (3, 'JOB', 'PRIORITY_CHANGED', 'JOB_PRIORITY'),
           (0, 'TASK', 'STARTED', 'START_TIME'), (1, 'TASK', 'FINISHED', 'FINISH_TIME'),
           (0, 'ATTEMPT', 'STARTED', 'START_TIME'), (1, 'ATTEMPT', 'FINISHED', 'FINISH_TIME')
), events AS (
    SELECT *, if(subject = 'JOB', a, NULL) AS job,
           if(regexp_full_match(a['COUNTERS'], '(?s)(?:{_GROUP})*'),
              flatten([regexp_extract_all(members, '(?s){_COUNTER}')
                       FOR members IN regexp_extract_all(a['COUNTERS'], '(?s){_GROUP}', 2)]),
              NULL) AS counters
    FROM records JOIN kinds USING (subject)
    WHERE a[marker] IS NOT NULL AND (place < 3 OR a['SUBMIT_TIME'] IS NULL)
)
SELECT first_line_id * 3 + row_number() OVER (PARTITION BY first_line_id ORDER BY place) - 1
           AS event_no,
       if(place < 3, {_parse_epoch_millis_sql("a[marker]")}, NULL) AS event_time,
       subject || '_' || verb AS event_type,
       coalesce(a['JOBID'],
                'job' || nullif(regexp_extract(a['TASKID'], '^task(_.+)_[mr]_\d+$', 1), ''),
                file_name) AS job_id,
       a['TASKID'] AS task_id, a['TASK_ATTEMPT_ID'] AS attempt_id, a['TASK_TYPE'] AS task_type,
       coalesce(a['TASK_STATUS'], a['JOB_STATUS']) AS outcome, a['HOSTNAME'] AS host_path,
       a['SPLITS'] AS split_hosts, {_parse_epoch_millis_sql("a['SHUFFLE_FINISHED']")} AS shuffle_end,
       a['ERROR'] AS error_text, job['JOBNAME'] AS job_name, job['USER'] AS user_name,
       job['JOB_QUEUE'] AS queue_name, job['JOB_PRIORITY'] AS priority,
       try_cast(regexp_extract(job['TOTAL_MAPS'], '^\d{{1,9}}$') AS INT) AS total_maps,
       try_cast(regexp_extract(job['TOTAL_REDUCES'], '^\d{{1,9}}$') AS INT) AS total_reduces,
       [regexp_replace(regexp_extract(counter, '(?s){_COUNTER}', 1), '(?s)\\(.)', '\1', 'g')
        FOR counter IN counters] AS counter_names,
       [regexp_extract(counter, '(?s){_COUNTER}', 2)::BIGINT FOR counter IN counters] AS amounts
FROM events
"""
