WITH RECURSIVE held AS (
  SELECT DISTINCT line_id, word FROM occurrences
),
total AS (
  SELECT count(DISTINCT line_id) AS n_all, greatest(10, n_all / 500) AS threshold FROM held
),
common AS (
  SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY word) >= (SELECT threshold FROM total)
),
grown AS (
  SELECT line_id, word AS word_set, word AS last_word, 1 AS n_words FROM common
  UNION ALL
  SELECT line_id, word_set || ' ' || word, word, n_words + 1
  FROM grown JOIN common USING (line_id)
  WHERE word > last_word AND n_words < 4
  QUALIFY count(*) OVER (PARTITION BY word_set, word) >= (SELECT threshold FROM total)
)
SELECT word_set, n_words, count(*) AS n_quotes, count(*) / (SELECT n_all FROM total) AS support
FROM grown
WHERE n_words > 1
GROUP BY word_set, n_words
