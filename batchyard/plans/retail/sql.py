"""DuckDB reference SQL defining the expected results of the retail queries."""

from batchyard.plans.sql import bytes_hash_sql, text_hash_sql

CLEANED_TRANSACTIONS = """
SELECT line_id, nullif(head[1], '') AS app, nullif(head[2], '') AS store_code,
       nullif(array_to_string(head[3:], ','), '') AS txn_text,
       nullif(details[1], '') AS first_name, nullif(details[2], '') AS last_name,
       nullif(details[3], '') AS date_text, nullif(details[4], '') AS price_text,
       nullif(array_to_string(details[5:], ','), '') AS product
FROM (SELECT line_id, string_split(split_part(line, chr(9), 1), ',') AS head,
             string_split(split_part(line, chr(9), 2), ',') AS details
      FROM till_lines)
"""

LINE_ITEMS = rf"""
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) '
                        || '[A-Z][a-z][a-z] \d\d \d\d:\d\d:[0-5]\d [^ ]+ \d\d\d\d')
                    AND right(date_text, 4) <> '0000'
              THEN try_strptime(date_text[5:20] || right(date_text, 4), '%b %d %H:%M:%S %Y')
              END AS wall_time
    FROM ({CLEANED_TRANSACTIONS}) JOIN till_lines USING (line_id)
), judged AS (
    SELECT *, CASE
        WHEN strlen(line) >= 1000 THEN 'too_long'
        WHEN NOT regexp_full_match(line, '([^,\t]+,){{2}}[^,\t]+\t([^,\t]+,){{4}}[^\t]+')
            THEN 'shape'
        WHEN NOT regexp_full_match(txn_text, '[0-9]{{1,18}}') THEN 'number'
        WHEN wall_time IS NULL THEN 'date'
        WHEN NOT regexp_full_match(price_text, '-?[0-9]{{1,9}}(\.[0-9]+)?') THEN 'price'
    END AS fault
    FROM timed
)
SELECT line_id, fault, store_code, try_cast(txn_text AS BIGINT) AS txn_no, first_name, last_name,
       wall_time, split_part(date_text, ' ', 5) AS zone_name,
       try_cast(price_text AS DOUBLE) AS price, product
FROM judged WHERE fault IS NULL
UNION ALL BY NAME
SELECT line_id, fault FROM judged WHERE fault IS NOT NULL
"""

SALES_STATISTICS = f"""
WITH cleaned AS ({CLEANED_TRANSACTIONS})
SELECT 'state' AS dimension, nullif(split_part(store_code, '_', 2), '') AS label,
       count(*) AS transactions
FROM cleaned GROUP BY ALL
UNION ALL
SELECT 'product', product, count(*) FROM cleaned GROUP BY ALL
"""

STATE_PRODUCT_SUMMARY = """
SELECT nullif(split_part(store_code, '_', 2), '') AS state_code, nullif(product, '') AS product,
       count(*) AS transactions
FROM purchases GROUP BY 1, 2
"""

SCRIPT_RESULTS = """
SELECT 0 AS script_no, store_code, product AS label, count(*) AS n FROM purchases GROUP BY ALL
UNION ALL
SELECT 1, store_code, strftime(make_timestamp(epoch_us(sold_at)), '%Y-%m'),
       count(DISTINCT (first_name, last_name))
           FILTER (first_name IS NOT NULL AND last_name IS NOT NULL)
FROM purchases GROUP BY ALL
"""

_WEIGHTS_CTE = f"""
weights AS (
    SELECT *, {bytes_hash_sql("encode(store_code || first_name || last_name)", 0)} AS user_id,
           {bytes_hash_sql("encode(product)", 0)} AS item_id
    FROM (SELECT store_code, first_name, last_name, product, count(*) AS weight FROM sales
          WHERE store_code || first_name || last_name || product IS NOT NULL GROUP BY ALL)
), ratings AS (
    SELECT user_id, item_id, sum(weight)::BIGINT AS weight FROM weights GROUP BY ALL
)"""

_CORRELATION_EXPR = """
(count(*) * sum(a.weight * b.weight) - sum(a.weight) * sum(b.weight)) / sqrt(nullif(
    (count(*) * sum(a.weight * a.weight) - sum(a.weight) * sum(a.weight))
    * (count(*) * sum(b.weight * b.weight) - sum(b.weight) * sum(b.weight)), 0))"""

_TOP_FOUR_CTE = """
best AS (
    SELECT user_id, row_number() OVER (
               PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rec_rank,
           item_id, score
    FROM scores ANTI JOIN ratings USING (user_id, item_id)
    QUALIFY rec_rank <= 4
)"""

_RECOMMENDATIONS_CTE = f"""{_WEIGHTS_CTE}, links AS (
    SELECT a.item_id, b.item_id AS candidate_id, {_CORRELATION_EXPR} AS similarity
    FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL HAVING similarity >= 1e-11
), scores AS (
    SELECT user_id, candidate_id AS item_id, sum(similarity * weight) / sum(similarity) AS score
    FROM ratings JOIN links USING (item_id) GROUP BY 1, 2
), {_TOP_FOUR_CTE}"""

_PAGES_CTE = f"""{_RECOMMENDATIONS_CTE}, picks AS (
    SELECT user_id, list(product ORDER BY rec_rank) AS products
    FROM best JOIN (SELECT item_id, min(product) AS product FROM weights GROUP BY 1) USING (item_id)
    GROUP BY 1
), pages AS (
    SELECT customers.*, coalesce(products, []) AS recommended
    FROM (SELECT store_code, first_name, last_name, user_id, sum(weight)::BIGINT AS purchase_count,
                 count(*) AS product_count
          FROM weights GROUP BY ALL) customers
    LEFT JOIN picks USING (user_id)
)"""

RATING_VIEW = f"WITH sales AS (FROM purchases), {_WEIGHTS_CTE} FROM ratings"
ITEM_RECOMMENDATIONS = (
    f"WITH sales AS (FROM purchases), {_RECOMMENDATIONS_CTE} FROM best"
)
CUSTOMER_PAGE_FIELDS = f"WITH sales AS (FROM purchases), {_PAGES_CTE} FROM pages"
PAGES_FROM_RAW_LINES = f"""
WITH sales AS ({CLEANED_TRANSACTIONS}), {_PAGES_CTE} SELECT * EXCLUDE (product_count) FROM pages
"""

USER_RECOMMENDATIONS = f"""
WITH sales AS (FROM purchases), {_WEIGHTS_CTE}, unit AS (
    SELECT user_id, item_id, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS x
    FROM ratings
), neighbours AS (
    SELECT a.user_id, b.user_id AS neighbour_id, sum(a.x * b.x) AS cosine
    FROM unit a JOIN unit b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY ALL
), scores AS (
    SELECT neighbours.user_id, item_id, sum(cosine * x) AS score
    FROM neighbours JOIN unit ON neighbour_id = unit.user_id GROUP BY ALL
), {_TOP_FOUR_CTE}
FROM best
"""

PRODUCT_SIMILARITY = f"""
WITH sales AS (FROM purchases), {_WEIGHTS_CTE}
SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers,
       {_CORRELATION_EXPR} AS similarity
FROM weights a JOIN weights b USING (store_code, first_name, last_name)
WHERE a.product < b.product
GROUP BY ALL HAVING similarity >= 1e-11
"""

NUMERIC_IDS = f"""
WITH labels AS (
    SELECT 'product' AS kind, product AS label FROM purchases
    UNION
    SELECT 'customer', regexp_replace(store_code, '^[^_]*_?', '') || '_' || first_name || ' '
                       || last_name
    FROM purchases
)
SELECT *, count(*) OVER (PARTITION BY kind, numeric_id) AS sharing
FROM (SELECT *, {text_hash_sql("label")} AS numeric_id FROM labels WHERE label IS NOT NULL)
"""

PRODUCT_MAP = r"""
SELECT state_code, transactions, nullif(split_part(site, ',', 2), '') AS city,
       try_cast(regexp_extract(split_part(site, ',', 4), '^-?\d{1,3}(\.\d+)?$') AS DOUBLE) AS lat,
       try_cast(regexp_extract(split_part(site, ',', 5), '^-?\d{1,3}(\.\d+)?$') AS DOUBLE) AS lon
FROM (SELECT split_part(store_code, '_', 2) AS state_code, count(*) AS transactions
      FROM purchases WHERE product = 'dog-kibble' GROUP BY 1)
LEFT JOIN stores USING (state_code)
WHERE state_code <> ''
"""
