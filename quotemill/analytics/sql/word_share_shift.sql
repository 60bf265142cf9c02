WITH sides AS (
  SELECT word, coalesce(n, 0) AS n_now, coalesce(total, 0)::BIGINT AS n_saved
  FROM word_counts
  FULL JOIN (SELECT word, sum(n) AS total FROM saved_counts GROUP BY word) USING (word)
)
SELECT *,
  ((n_now + 1) / (sum(n_now) OVER () + count(*) OVER ()))
    / ((n_saved + 1) / (sum(n_saved) OVER () + count(*) OVER ())) AS share_ratio
FROM sides
