"""DuckDB SQL reference implementations of the storage queries."""

SYNC_PLAN = """
WITH sides AS (
    SELECT rel_path, side, count(*) AS n, any_value(is_dir) AS is_dir,
           any_value(size_bytes) AS size, any_value(checksum) AS checksum
    FROM file_listings GROUP BY ALL
)
SELECT rel_path, CASE
           WHEN s.n > 1 OR t.n > 1 THEN 'duplicate'
           WHEN s.n IS NULL THEN 'delete'
           WHEN t.n IS NULL THEN if(s.is_dir, 'mkdir', 'copy')
           WHEN s.is_dir <> t.is_dir THEN 'conflict'
           WHEN NOT s.is_dir AND (s.size <> t.size OR s.checksum <> t.checksum) THEN 'update'
           ELSE 'skip' END AS action,
       if(action IN ('copy', 'update'), s.size, 0) AS bytes_to_copy
FROM (FROM sides WHERE side = 'source') s
FULL JOIN (FROM sides WHERE side = 'target') t USING (rel_path)
"""

COPY_BATCHES = """
WITH RECURSIVE placed AS (
    SELECT rel_path, size_bytes, row_number() OVER by_path AS n,
           sum(size_bytes) OVER by_path AS through, (sum(size_bytes) OVER () + 19) // 20 AS share
    FROM file_listings WHERE side = 'source' AND NOT is_dir
    WINDOW by_path AS (ORDER BY rel_path, root_dir)
), openers AS (
    SELECT 0 AS batch_no, 1::BIGINT AS n
    UNION ALL
    SELECT batch_no + 1, (SELECT min(later.n) FROM placed later WHERE later.n > opener.n
                          AND later.through - opener.through + opener.size_bytes > later.share)
    FROM openers JOIN placed opener USING (n)
)
SELECT batch_no, min(rel_path) AS first_path, max(rel_path) AS last_path, count(*) AS files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM placed ASOF JOIN openers ON placed.n >= openers.n
GROUP BY batch_no
"""

SIZE_DISTRIBUTION = """
SELECT side, least((size_bytes + 2097151) // 2097152, 65536)::INT AS size_bucket,
       size_bucket * 2097152::BIGINT AS upper_bytes, count(*) AS files,
       sum(coalesce(block_count, 0))::BIGINT AS blocks,
       sum(size_bytes * coalesce(replicas, 0))::BIGINT AS space_bytes, max(size_bytes) AS max_bytes
FROM file_listings WHERE NOT is_dir GROUP BY 1, 2
"""

USAGE_BY_OWNER = r"""
WITH owners AS (
    SELECT coalesce(owner_name, 'unknown') AS owner_name, sum(size_bytes) AS used,
           1 + len([p FOR p IN [2, 3, 4, 5] IF used >= 1::BIGINT << 10 * p]) AS power,
           coalesce(used * 10000 // nullif(sum(used) OVER (), 0), 0)::BIGINT AS share
    FROM file_listings WHERE NOT is_dir GROUP BY 1
)
SELECT owner_name, used::BIGINT AS total_bytes,
       regexp_replace(printf('%.2f', used / pow(1024, power)), '\.?0+$', '')
           || [' KB', ' MB', ' GB', ' TB', ' PB'][power] AS size_text,
       printf('%d.%02d%%', share // 100, share % 100) AS share_text,
       array_to_string([
           array_to_string([if(unicode(c) > 127, c, if(i = 1, upper(c), lower(c)))
                            FOR c, i IN regexp_extract_all(word, '(?s).')], '')
           FOR word IN string_split(owner_name, '_')], '') AS owner_label,
       owner_name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
           .replace('"', '&quot;').replace('  ', ' &nbsp;') AS owner_html
FROM owners
"""

OWNER_AGGREGATES = """
SELECT owner_name, count(*) AS record_count, sum(size_bytes)::BIGINT AS size_sum,
       min(size_bytes) AS size_min, max(size_bytes) AS size_max,
       sum(size_bytes / 1048576) AS mib_sum, min(rel_path) AS path_min, max(rel_path) AS path_max,
       count(DISTINCT checksum) AS checksums, least(checksums, 15) AS checksums_capped
FROM file_listings GROUP BY owner_name
"""

LOG_FILE_DIGESTS = """
SELECT rel_path, strlen(content) AS size_bytes, md5(content) AS md5_hex
FROM (SELECT host_name || '/' || file_name AS rel_path,
             string_agg(line || chr(10), '' ORDER BY line_id) AS content
      FROM node_logs GROUP BY 1)
"""

FOLDER_USAGE = """
SELECT side, root_dir, folder, count(*) FILTER (is_dir) AS folders,
       count(*) FILTER (NOT is_dir) AS files,
       coalesce(sum(size_bytes) FILTER (NOT is_dir), 0)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes * replicas) FILTER (NOT is_dir), 0)::BIGINT AS space_bytes
FROM (SELECT *, unnest(list_distinct([coalesce(array_to_string(names[:depth], '/'), '')
                                      FOR depth IN range(len(names) + is_dir::INT)])) AS folder
      FROM (SELECT *, string_split(rel_path, '/') AS names FROM file_listings))
GROUP BY ALL
"""

OWNERSHIP_PLAN = """
SELECT side, root_dir, rel_path, owner_name AS old_owner, home AS new_owner, home AS rule_path
FROM (SELECT *, split_part(rel_path, '/', 1) AS home FROM file_listings)
JOIN (SELECT side, root_dir, rel_path AS home FROM file_listings WHERE is_dir)
    USING (side, root_dir, home)
WHERE home <> '' AND owner_name IS DISTINCT FROM home
"""
