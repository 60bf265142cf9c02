WITH terms AS (
  SELECT DISTINCT phrase_id, unnest(WORDS_OF(phrase_text)) AS word FROM watch_phrases
),
lengths AS (
  SELECT line_id, count(*) / avg(count(*)) OVER () AS relative_length, count(*) OVER () AS n_quotes
  FROM occurrences
  GROUP BY line_id
),
postings AS (
  SELECT word, line_id, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
  FROM occurrences
  GROUP BY word, line_id
),
scores AS (
  SELECT phrase_id, line_id,
    sum(
      ln(1 + (n_quotes - d + 0.5) / (d + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))
    ) AS score
  FROM terms JOIN postings USING (word) JOIN lengths USING (line_id)
  GROUP BY phrase_id, line_id
)
SELECT phrase_id, line_id,
  (row_number() OVER (PARTITION BY phrase_id ORDER BY round(score, 9) DESC, line_id))::INT
    AS hit_rank,
  score
FROM scores
QUALIFY hit_rank <= 10
