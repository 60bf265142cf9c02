WITH dated AS (
  SELECT word, landed_at::DATE AS landed_day, min(landed_day) OVER (PARTITION BY word) AS first_day
  FROM occurrences
),
days AS (
  SELECT landed_day, count(*) AS n_words,
    count(DISTINCT word) FILTER (landed_day = first_day) AS n_new
  FROM dated
  GROUP BY landed_day
)
SELECT *,
  (sum(n_words) OVER (ORDER BY landed_day))::BIGINT AS words_so_far,
  (sum(n_new) OVER (ORDER BY landed_day))::BIGINT AS vocabulary_size
FROM days
