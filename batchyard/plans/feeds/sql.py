"""DuckDB reference SQL for the feed queries."""

from batchyard.plans.sql import bytes_hash_sql

_PAIRS = r"""pairs AS (
    SELECT *, split_part(line, chr(9), 1) AS rec_key,
           regexp_replace(line, '^[^\t]*\t?', '') AS rec_value
    FROM feed_lines
), f0 AS (SELECT rec_key, rec_value AS value_0 FROM pairs WHERE feed_no = 0
), f1 AS (SELECT rec_key, rec_value AS value_1 FROM pairs WHERE feed_no = 1
), f2 AS (SELECT rec_key, rec_value AS value_2 FROM pairs WHERE feed_no = 2)"""

INNER_JOIN = f"WITH {_PAIRS} FROM f0 JOIN f1 USING (rec_key) JOIN f2 USING (rec_key)"

OUTER_JOIN = f"""
WITH {_PAIRS}
SELECT rec_key, value_0 IS NOT NULL AS has_0, value_1 IS NOT NULL AS has_1,
       value_2 IS NOT NULL AS has_2, value_0, value_1, value_2
FROM f0 FULL JOIN f1 USING (rec_key) FULL JOIN f2 USING (rec_key)
"""

OVERLAID_FEEDS = f"""
WITH {_PAIRS}
SELECT line_id, rec_key, feed_no, rec_value FROM pairs
QUALIFY feed_no = max(feed_no) OVER (PARTITION BY rec_key)
"""

NESTED_JOIN = f"""
WITH {_PAIRS}
SELECT rec_key, value_0 IS NOT NULL AS has_pair, value_0, value_1, greatest_value
FROM (FROM f0 JOIN f1 USING (rec_key))
FULL JOIN (SELECT rec_key, max(rec_value) AS greatest_value FROM pairs SEMI JOIN f2 USING (rec_key)
           WHERE feed_no IN (1, 2) GROUP BY 1) USING (rec_key)
"""

_COMBINATIONS = f"""{_PAIRS}, kept AS (
    SELECT *, dense_rank() OVER (PARTITION BY rec_key ORDER BY feed_no) AS slot,
           count(DISTINCT feed_no) OVER (PARTITION BY rec_key) AS slots
    FROM (FROM pairs WHERE rec_key <> ''
          QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY line_id) <= 100)
), growing AS (
    SELECT rec_key, slots, [feed_no] AS tags, rec_value AS joined FROM kept WHERE slot = 1
    UNION ALL
    SELECT rec_key, kept.slots, tags || [feed_no], joined || chr(9) || rec_value
    FROM growing JOIN kept USING (rec_key) WHERE slot = len(tags) + 1
), combinations AS (SELECT rec_key, tags, joined FROM growing WHERE len(tags) = slots)"""

CAPPED_JOIN = f"WITH RECURSIVE {_COMBINATIONS} FROM combinations WHERE len(tags) >= 2"

CAPPED_JOIN_COUNTERS = f"""
WITH RECURSIVE {_COMBINATIONS}
SELECT count(*) AS total_lines, count(*) FILTER (line = '') AS discarded,
       count(*) FILTER (line <> '' AND rec_key = '') AS keyless,
       count(*) FILTER (rec_key <> '') AS keyed,
       count(*) FILTER (rec_key <> '') - (SELECT count(*) FROM kept) AS over_cap,
       count(DISTINCT nullif(rec_key, '')) AS key_groups,
       coalesce(max(lines) FILTER (rec_key <> ''), 0) AS largest_group,
       (SELECT count(*) FROM combinations) AS combinations,
       (SELECT count(*) FROM combinations WHERE len(tags) >= 2) AS joined_rows
FROM (SELECT *, count(*) OVER (PARTITION BY rec_key) AS lines FROM pairs)
"""

KEY_PRESENCE = f"""
WITH {_PAIRS}
SELECT rec_key, concat(sign(a), sign(b), sign(c)) AS presence,
       CASE presence WHEN '100' THEN 0 WHEN '010' THEN 1 WHEN '001' THEN 2 END AS only_in,
       least(a, b, c) AS common_copies, greatest(b - a, 0) AS surplus_1_over_0
FROM (SELECT rec_key, count(*) FILTER (feed_no = 0) AS a, count(*) FILTER (feed_no = 1) AS b,
             count(*) FILTER (feed_no = 2) AS c
      FROM pairs WHERE feed_no IN (0, 1, 2) GROUP BY 1)
"""

CORRECTED_LINES = f"""
WITH {_PAIRS}
SELECT line_id, rec_key, rec_key IN (SELECT rec_key FROM f2) AS found FROM pairs WHERE feed_no <> 2
"""

CLOSEST_MASTER_KEYS = f"""
WITH {_PAIRS}, store AS (
    SELECT rec_key, arg_min(rec_value, line_id) AS rec_value FROM pairs WHERE feed_no = 0 GROUP BY 1
)
SELECT probe_key, same.rec_value, above.rec_key AS next_key, below.rec_key AS previous_key
FROM (SELECT DISTINCT rec_key AS probe_key FROM pairs WHERE feed_no <> 0)
LEFT JOIN store same ON probe_key = same.rec_key
ASOF LEFT JOIN store above ON probe_key <= above.rec_key
ASOF LEFT JOIN store below ON probe_key >= below.rec_key
"""

SELECTED_FIELDS = """
SELECT line_id, array_to_string([coalesce(f[i], '') FOR i IN [5, 4, 1, 2]], chr(9)) AS out_key,
       array_to_string([coalesce(f[i], '') FOR i IN [7, 2, 3, 4]] || f[6:], chr(9)) AS out_value,
       array_to_string([coalesce(f[i], '') FOR i IN [2, 1]] || f[4:], chr(9)) AS keyless_key
FROM (SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM feed_lines)
"""

SORTED_LINES = r"""
SELECT line_id, row_number() OVER (ORDER BY
    f[2] NULLS FIRST,
    f[3] IS NULL,
    coalesce(try_cast(regexp_extract(f[3], '^-?[0-9]*(\.[0-9]*)?') AS DECIMAL(38, 12)), 0) DESC,
    encode(line)[2:3], line_id) AS sort_pos
FROM (SELECT *, string_split(regexp_replace(line, '\t$', ''), chr(9)) AS f FROM feed_lines)
"""

_ZONE_AND_BIN = "encode(split_part(rec_key, '.', 1) || split_part(rec_key, '.', 2))"
_LAST_BYTES = "unhex(right(hex(encode(rec_key)), 8))"
PARTITIONED_LINES = f"""
WITH {_PAIRS}
SELECT line_id, (({bytes_hash_sql(_ZONE_AND_BIN, 0)} & 2147483647) % 64)::INT AS field_part,
       (({bytes_hash_sql(_LAST_BYTES)} & 2147483647) % 64)::INT AS byte_part
FROM pairs
"""

FILTERED_LINES = rf"""
WITH {_PAIRS}
SELECT 'regex' AS filter_name, line_id, rec_key FROM pairs
WHERE regexp_full_match(rec_key, 'z0[0-3]\.b1[0-9]\.[0-9]+')
UNION ALL
SELECT 'every', line_id, rec_key FROM pairs
QUALIFY row_number() OVER (PARTITION BY feed_no ORDER BY line_id) % 10 = 1
UNION ALL
SELECT 'md5', line_id, rec_key
FROM (SELECT *, ('0x' || md5(rec_key)[:16])::UBIGINT::HUGEINT AS unsigned FROM pairs)
WHERE (unsigned - (unsigned >> 63 << 64)) % 10 = 0
UNION ALL
SELECT 'user', line_id, rec_key FROM pairs WHERE ends_with(rec_key, '7')
"""
