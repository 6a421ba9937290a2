"""DuckDB reference SQL for the document and index queries."""

from batchyard.plans.sql import bytes_hash_sql

ACCEPTED_CHANGES = """
SELECT op_no, batch_no, split_part(line, ' ', 1) AS doc_id, split_part(line, ' ', 2) AS op,
       op IN ('d', 'del', 'delete') AS deleted,
       regexp_replace(line, '^[^ ]* [^ ]* ?', '') AS content
FROM doc_ops WHERE contains(line, ' ') AND doc_id <> ''
"""

STORED_DOCUMENTS = f"""
SELECT doc_id, op_no, content FROM ({ACCEPTED_CHANGES})
QUALIFY op_no = max(op_no) OVER (PARTITION BY doc_id) AND NOT deleted
"""

_TERMS = r"[lower(run) FOR run IN regexp_extract_all(content, '[\p{L}\p{Nd}]+')]"
_SHARD = f"(abs({bytes_hash_sql('encode(doc_id)')}) % 8)::INT"

INDEX_POSTINGS = f"""
SELECT term, doc_id, shard_no, count(*) AS term_freq,
       count(*) OVER (PARTITION BY shard_no, term) AS doc_freq
FROM (SELECT unnest({_TERMS}) AS term, doc_id, {_SHARD} AS shard_no FROM ({STORED_DOCUMENTS}))
GROUP BY term, doc_id, shard_no
"""

INDEXED_COPIES = f"""
WITH changes AS ({ACCEPTED_CHANGES})
SELECT op_no, doc_id, batch_no, {_SHARD} AS shard_no, len(list_distinct({_TERMS})) AS terms
FROM changes added
WHERE NOT deleted AND NOT EXISTS (
    FROM changes later WHERE later.doc_id = added.doc_id AND later.batch_no > added.batch_no
    AND (later.deleted OR later.op IN ('u', 'upd', 'update')))
"""

ROUND_ROBIN_DOCUMENTS = f"""
SELECT doc_id, op_no, shard_no
FROM (SELECT op_no, ((row_number() OVER (ORDER BY op_no) - 1) % 8)::INT AS shard_no
      FROM ({ACCEPTED_CHANGES}) WHERE NOT deleted)
JOIN ({STORED_DOCUMENTS}) USING (op_no)
"""
