"""Reference SQL for the queries expressible in plain SQL. The tests run it in DuckDB."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DEDUP_SQL = f"""
WITH folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept,
       sha256(content) AS text_sha256
FROM folded
WINDOW equal AS (PARTITION BY content)
"""
