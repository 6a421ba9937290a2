"""DuckDB versions of the corpus queries that can be expressed in SQL. Not optimized for scale."""

_WHITESPACE = r"\x20\x09-\x0D"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_NORMALIZED_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(13, len(words)) AS size,
        unnest([words[i:i + 12] FOR i IN generate_series(1, greatest(1, len(words) - 12))]) AS run
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc_id, start, following[1:size] AS run
    FROM (SELECT doc_id, start,
              list(word) OVER (PARTITION BY doc_id ORDER BY start
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS following
          FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start
                FROM texts)),
        (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word_no
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

DEDUPLICATED_LINES_SQL = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, translate(regexp_replace(line, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g'),
                        '{_UPPER}', '{_LOWER}') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split)),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no)
                    FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM lines LEFT JOIN repeated USING (key)
GROUP BY doc_id
"""
