WITH last_edits AS (
  SELECT * FROM quote_edits
  WHERE edit_kind IN ('put', 'delete')
  QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited AS (
  SELECT author, quote_text FROM signed_records ANTI JOIN last_edits USING (quote_id)
  UNION ALL
  SELECT author, quote_text FROM last_edits WHERE edit_kind = 'put' AND author IS NOT NULL
)
SELECT author, word, count(*) AS n
FROM (SELECT author, unnest(WORDS_OF(quote_text)) AS word FROM edited)
GROUP BY ALL
