WITH saved AS (
  SELECT DISTINCT author, word, true AS was_used FROM saved_counts WHERE n > 0
)
SELECT author,
  count(*) FILTER (n > 0 AND was_used) AS n_kept,
  count(*) FILTER (was_used IS NULL) AS n_new,
  count(*) FILTER (n IS NULL) AS n_gone,
  n_kept / count(*) AS overlap
FROM author_word_counts FULL JOIN saved USING (author, word)
GROUP BY author
