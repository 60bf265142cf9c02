WITH signed AS (
  SELECT author, words FROM signed_records WHERE len(words) > 0
),
candidates AS (
  SELECT author, count(*) / sum(count(*)) OVER () AS prior, sum(len(words)) AS n_words
  FROM signed
  GROUP BY author
  HAVING count(*) * 500 >= (SELECT count(*) FROM signed)
),
habits AS (
  SELECT author, word, count(*) AS n
  FROM (SELECT author, unnest(words) AS word FROM signed SEMI JOIN candidates USING (author))
  GROUP BY author, word
),
unsigned_words AS (
  SELECT quote_id, unnest(WORDS_OF(quote_text)) AS word
  FROM (SELECT DISTINCT * FROM quote_records WHERE author IS NULL)
),
scores AS (
  SELECT quote_id, author,
    ln(prior) + sum(
      CASE WHEN word IN (SELECT word FROM habits)
        THEN ln((coalesce(n, 0) + 1) / (n_words + (SELECT count(DISTINCT word) FROM habits)))
        ELSE 0
      END
    ) AS score
  FROM unsigned_words LEFT JOIN candidates ON true LEFT JOIN habits USING (author, word)
  GROUP BY quote_id, author, prior
)
SELECT quote_id, author AS predicted_author, score
FROM scores
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY round(score, 9) DESC, author) = 1
