WITH weekly AS (
  SELECT date_trunc('week', posted_at)::DATE AS week_start, word, count(*) AS n
  FROM (SELECT posted_at, unnest(words) AS word FROM signed_records)
  WHERE posted_at IS NOT NULL
  GROUP BY ALL
),
shifted AS (
  SELECT week_start + 7 AS week_start, word, n AS n_earlier FROM weekly
),
compared AS (
  SELECT week_start, word, n, coalesce(n_earlier, 0) AS n_before, (n + 1) / (n_before + 1) AS growth
  FROM weekly LEFT JOIN shifted USING (week_start, word)
  WHERE week_start IN (SELECT week_start FROM shifted)
)
SELECT week_start, word,
  (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, n DESC, word))::INT
    AS word_rank,
  n, n_before, growth
FROM compared
QUALIFY word_rank <= 20
