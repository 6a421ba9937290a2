"""DuckDB reference SQL for the sorting queries."""

from batchyard.plans.sql import bytes_hash_sql

PARTS_BY_SUPPLIER = """
SELECT first_no, row_number() OVER (PARTITION BY first_no ORDER BY second_no) AS group_pos,
       second_no
FROM (SELECT l_suppkey AS first_no, coalesce(l_partkey, 0) AS second_no FROM lineitem)
WHERE first_no IS NOT NULL
"""

ORDER_AUDIT = """
SELECT *, coalesce(first_key >= lag(last_key) OVER (PARTITION BY run_id, side ORDER BY file_no),
                   true) AS boundary_ok
FROM (SELECT run_id, side, file_no, count(*) AS records, arg_min(rec_key, record_id) AS first_key,
             arg_max(rec_key, record_id) AS last_key, count(*) FILTER (falls) AS misorders
      FROM (SELECT *, rec_key < lag(rec_key) OVER (
                PARTITION BY run_id, side, file_no ORDER BY record_id) AS falls FROM sort_dumps)
      GROUP BY ALL)
"""

DUMP_FINGERPRINTS = f"""
SELECT run_id, count(*) FILTER (side = 'input') AS records_in,
       count(*) FILTER (side = 'output') AS records_out,
       sum(if(side = 'input', size, 0))::BIGINT AS bytes_in,
       sum(if(side = 'output', size, 0))::BIGINT AS bytes_out,
       bit_xor(if(side = 'input', code, 0))::INT AS checksum_in,
       bit_xor(if(side = 'output', code, 0))::INT AS checksum_out,
       records_in = records_out AND bytes_in = bytes_out AND checksum_in = checksum_out AS intact
FROM (SELECT run_id, side, octet_length(rec_key) + octet_length(rec_value) AS size,
             xor({bytes_hash_sql("rec_key")}, {bytes_hash_sql("rec_value")}) AS code
      FROM sort_dumps)
GROUP BY run_id
"""

DUMP_DIFFERENCES = """
SELECT run_id, rec_key, rec_value, count(*) FILTER (side = 'input') AS copies_in,
       count(*) FILTER (side = 'output') AS copies_out
FROM sort_dumps GROUP BY ALL HAVING copies_in <> copies_out
"""

MERGED_RUNS = f"""
SELECT record_id, rec_key, row_number() OVER (ORDER BY rec_key, record_id) AS merged_pos
FROM sort_dumps JOIN ({ORDER_AUDIT}) USING (run_id, side, file_no) WHERE misorders = 0
"""

RANGE_PARTS = """
WITH sampled AS (
    SELECT list(rec_key ORDER BY rec_key) AS keys, count(*) AS m
    FROM (FROM sort_records
          QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY record_id) % 10 = 1)
), cuts AS (
    SELECT NULL::BLOB AS cut
    UNION
    SELECT unnest([keys[1 + least(m - 1, floor(m * i / 64 + 0.5)::BIGINT)] FOR i IN range(1, 64)])
    FROM sampled
), parts AS (
    SELECT (row_number() OVER ascending - 1)::INT AS part_no, cut AS lower_cut,
           lead(cut) OVER ascending AS upper_cut
    FROM cuts WINDOW ascending AS (ORDER BY cut NULLS FIRST)
)
SELECT part_no, lower_cut,
       (SELECT count(*) FROM sort_records WHERE coalesce(rec_key >= lower_cut, true)
        AND coalesce(rec_key < upper_cut, true)) AS rows_equal_up,
       (SELECT count(*) FROM sort_records WHERE coalesce(rec_key > lower_cut, true)
        AND coalesce(rec_key <= upper_cut, true)) AS rows_equal_down
FROM parts
"""

SYSTEMATIC_KEY_SAMPLES = """
SELECT 'first' AS sampler, record_id, rec_key FROM sort_records
QUALIFY dense_rank() OVER (ORDER BY file_name) <= 10
    AND row_number() OVER (PARTITION BY file_name ORDER BY record_id)
        <= 10000 // (SELECT least(10, count(DISTINCT file_name)) FROM sort_records)
UNION ALL
SELECT 'interval', record_id, rec_key FROM sort_records
QUALIFY row_number() OVER (ORDER BY file_name, record_id) % 10 = 1
"""

VALIDATED_PARTS = f"""
SELECT (({bytes_hash_sql("rec_key")} & 2147483647) % 64)::INT AS file_no, count(*) AS records,
       min(rec_key) AS first_key, max(rec_key) AS last_key, 0::BIGINT AS misorders
FROM sort_records GROUP BY 1
"""

HASH_SORTED_RECORDS = f"""
SELECT *, row_number() OVER (PARTITION BY part_no ORDER BY rec_key, record_id) AS part_pos
FROM (SELECT record_id, rec_key, (({bytes_hash_sql("rec_key")} & 2147483647) % 64)::INT AS part_no
      FROM sort_records)
"""

TOTAL_ORDER = """
SELECT record_id, rec_key, row_number() OVER (ORDER BY rec_key, record_id) AS sort_pos
FROM sort_records
"""
