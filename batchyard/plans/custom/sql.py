"""DuckDB reference SQL for the user-code queries."""

import string

BIN_TOTALS = rf"""
SELECT rec_key, count(*) AS line_count,
       sum(greatest(0, strlen(line) - strlen(rec_key) - 1))::BIGINT AS value_bytes
FROM (SELECT line, regexp_extract(
          translate(line, '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
          '^[^.]*(\.[^.]*)?') AS rec_key
      FROM feed_lines)
GROUP BY rec_key
"""

REQUESTED_AGGREGATES = """
SELECT unnest(['LongValueSum', 'LongValueMax', 'UniqValueCount', 'StringValueMin']) AS agg_type,
       f[2] AS agg_id,
       unnest([sum(f[4]::BIGINT)::TEXT, max(f[4]::BIGINT)::TEXT, count(DISTINCT f[1])::TEXT,
               min(f[1])]) AS result_text
FROM (SELECT string_split(line, chr(9)) AS f FROM feed_lines)
WHERE regexp_full_match(f[4], '[0-9]{1,9}')
GROUP BY f[2]
"""

TOP_PRICES = """
SELECT product, list(price ORDER BY price DESC)[:3] AS top_prices,
       list(n ORDER BY price DESC)[:3] AS top_counts
FROM (SELECT product, price + 0.0 AS price, count(*) AS n FROM purchases
      WHERE product IS NOT NULL AND isfinite(price) GROUP BY 1, 2)
GROUP BY product
"""

REPEAT_VISITS = """
SELECT store_code, first_name, last_name, row_number() OVER visits AS visit_no,
       to_timestamp(second) AS visit_at, count(*) AS item_count, min(product) AS first_product,
       second - lag(second) OVER visits AS gap_seconds
FROM (SELECT *, floor(epoch_us(sold_at) / 1000000)::BIGINT AS second FROM purchases
      WHERE store_code || first_name || last_name || product IS NOT NULL AND sold_at IS NOT NULL)
GROUP BY store_code, first_name, last_name, second
WINDOW visits AS (PARTITION BY store_code, first_name, last_name ORDER BY second)
QUALIFY visit_no > 1
"""

RECORD_DIGESTS = (
    "SELECT record_id, md5(rec_key || rec_value) AS digest_hex FROM sort_records"
)

QUANTITY_COUNTERS = """
WITH lines AS (
    SELECT *, try_cast(regexp_extract(string_split(line, chr(9))[4], '^[0-9]{1,9}$') AS BIGINT)
                  AS quantity
    FROM feed_lines)
SELECT 'job' AS group_name,
       unnest(['MAP_INPUT_RECORDS', 'MAP_INPUT_BYTES', 'MAP_SKIPPED_RECORDS', 'MAP_OUTPUT_RECORDS'])
           AS counter_name,
       unnest([count(*), coalesce(sum(strlen(line) + 1), 0), count(*) - count(quantity),
               count(quantity)]) AS amount
FROM lines
UNION ALL
SELECT unnest(['lines', 'quantity']), feed_no::VARCHAR, unnest([count(*), sum(quantity)])
FROM lines WHERE quantity IS NOT NULL GROUP BY feed_no
"""
