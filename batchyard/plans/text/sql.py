"""DuckDB SQL defining the expected results of the text queries."""

DOCUMENT_WORDS = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""

DOCUMENT_WORD_HISTOGRAM = r"""
WITH lines AS (
    SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)\z', ''), '\r\n|\n|\r'))
        AS line
    FROM documents WHERE text <> ''
), words AS (
    SELECT unnest(string_split(rtrim(replace(line, chr(9), ' '), ' '), ' ')) AS word
    FROM lines WHERE NOT regexp_full_match(line, '[ \t]+')
)
SELECT count(*) AS distinct_words, min(n) AS min_count,
       list(n ORDER BY n)[count(*) // 2 + 1] AS median_count, max(n) AS max_count,
       avg(n) AS mean_count, stddev_pop(n) AS sd_count
FROM (SELECT count(*) AS n FROM words GROUP BY word)
"""

LOG_WORDS = r"""
SELECT word, count(*) AS occurrences, count(DISTINCT (host_name, file_name)) AS files
FROM (SELECT *, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM node_logs)
WHERE (ends_with(file_name, '.log') OR starts_with(file_name, 'messages'))
  AND file_name[1] NOT IN ('_', '.') AND host_name[1] NOT IN ('_', '.')
GROUP BY word
"""

BLOCK_MENTIONS = """
SELECT match_text, count(*) AS hits, row_number() OVER (ORDER BY hits DESC, match_text) AS sort_pos
FROM (SELECT unnest(regexp_extract_all(line, 'blk_(-?[0-9]+)', 1)) AS match_text FROM node_logs)
GROUP BY match_text
"""
