WITH counted AS (
  SELECT author, word, count(*) AS n
  FROM (SELECT author, unnest(WORDS_OF(quote_text)) AS word FROM quote_records)
  WHERE author IS NOT NULL
  GROUP BY author, word
)
SELECT author, list({'word': word, 'n': n} ORDER BY word) AS words,
  count(*) AS n_distinct, sum(n)::BIGINT AS n_words
FROM counted
GROUP BY author
