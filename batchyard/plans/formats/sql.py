"""DuckDB reference SQL defining the expected results of the file-format queries."""

TEXT_ROUND_TRIP = r"""
SELECT split_part(line, chr(9), 1) AS rec_key, regexp_replace(line, '^[^\t]*\t?', '') AS rec_value,
       count(*) AS copies
FROM (SELECT regexp_replace(concat_ws(chr(9), referrer, url), '[\r\n]', ' ', 'g') AS line
      FROM page_access)
GROUP BY ALL
"""

SEQUENCE_FILE_ROUND_TRIP = """
SELECT lower(hex(rec_key)) AS key_hex, rec_value, count(*) AS copies FROM sort_records GROUP BY ALL
"""

PAGE_PARAGRAPHS = """
SELECT page_id, generate_subscripts(found, 1)::INT AS record_no, unnest(found) AS record_text
FROM (SELECT page_id, regexp_extract_all(html, '(?s)<p>.*?</p>') AS found FROM pages)
"""

RECORDS_PER_FILE = """
SELECT coalesce(input, 'all') AS input_name, coalesce(file_name, '') AS file_name,
       count(*) AS record_count, coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM (SELECT 'till' AS input, file_name, strlen(line) AS size FROM till_lines
      UNION ALL
      SELECT 'history', file_name, strlen(line) FROM history_lines
      UNION ALL
      SELECT 'pairs', file_name, octet_length(rec_key || rec_value) FROM sort_records)
GROUP BY GROUPING SETS ((input, file_name), ())
"""

POS_CHUNKS = """
SELECT file_name, (line_no - 1) // 100 AS chunk_no, min(line_id) AS first_line_id,
       count(*)::INT AS line_count, min(through - size)::BIGINT AS start_byte,
       sum(size)::BIGINT AS byte_count
FROM (SELECT *, strlen(line) + 1 AS size, row_number() OVER in_file AS line_no,
             sum(strlen(line) + 1) OVER in_file AS through
      FROM till_lines WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id))
GROUP BY 1, 2
"""

POS_LINE_OFFSETS = """
SELECT file_name, line_id, (strlen(line) + 1)::INT AS byte_count,
       row_number() OVER so_far - 1 AS line_no,
       (sum(strlen(line) + 1) OVER so_far - byte_count)::BIGINT AS start_byte
FROM till_lines WINDOW so_far AS (PARTITION BY file_name ORDER BY line_id)
"""

CUSTOMER_METRICS = """
SELECT customer, count(*) AS sales, row_number() OVER (ORDER BY sales DESC, customer) AS sort_pos,
       sum(usable) AS revenue, max(usable)::FLOAT AS top_price
FROM (SELECT store_code || ',' || first_name || ',' || last_name AS customer,
             if(price > 0 AND price < 1e15, price, NULL) AS usable
      FROM purchases)
WHERE customer IS NOT NULL
GROUP BY customer
"""
