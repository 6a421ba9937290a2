"""DuckDB reference SQL for the database queries."""

VIEWS_PER_PAGE = "SELECT url, count(*) AS page_views FROM page_access GROUP BY url"

REFERRER_HISTOGRAM = """
SELECT url, count(*) AS distinct_values, min(n) AS min_count,
       list(n ORDER BY n)[count(*) // 2 + 1] AS median_count, max(n) AS max_count,
       avg(n) AS mean_count, stddev_pop(n) AS sd_count
FROM (SELECT url, count(*) AS n FROM page_access GROUP BY url, referrer)
GROUP BY url
"""

LEDGER_SPLITS = """
WITH extent AS (
    SELECT min(txn_no) AS lo, max(txn_no) AS hi, greatest(1, (hi - lo) // 10) AS step FROM purchases
), splits AS (
    SELECT ((lower_bound - lo) // step)::INT AS split_no, lower_bound,
           least(lower_bound + step, hi) AS upper_bound, upper_bound = hi AS is_closed
    FROM (SELECT *, unnest(range(lo, greatest(hi, lo + 1), step)) AS lower_bound FROM extent)
)
SELECT *, (SELECT count(*) FROM purchases WHERE txn_no >= lower_bound
           AND (txn_no < upper_bound OR is_closed)) AS row_count
FROM splits
UNION ALL
SELECT -1, NULL, NULL, false, count(*) FROM purchases WHERE txn_no IS NULL HAVING count(*) > 0
"""

FOLLOWED_LINKS = """
SELECT referrer, url, count(*) AS visits FROM page_access WHERE referrer IS NOT NULL GROUP BY ALL
"""
