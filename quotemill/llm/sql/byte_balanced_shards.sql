WITH sized AS (
  SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents
),
placed AS (
  SELECT doc_id, size,
    ((2 * sum(size) OVER so_far - size) * 24 // (2 * sum(size) OVER ()))::INT AS shard
  FROM sized
  WINDOW so_far AS (ORDER BY doc_id ROWS UNBOUNDED PRECEDING)
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
