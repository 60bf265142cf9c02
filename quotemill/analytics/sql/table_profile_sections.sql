WITH counted AS (
  SELECT source AS author, word, count(*) AS n
  FROM (SELECT source, unnest(WORDS_OF(text)) AS word FROM documents WHERE source IS NOT NULL)
  GROUP BY source, word
)
SELECT author, left(word, 2) AS section, list({'word': word, 'n': n} ORDER BY word) AS words,
  count(*) AS n_distinct, sum(n)::BIGINT AS n_words
FROM counted
GROUP BY author, section
