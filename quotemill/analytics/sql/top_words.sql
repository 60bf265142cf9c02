SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS word_rank, count(*) AS n,
  count(DISTINCT line_id) AS n_quotes, count(DISTINCT author) AS n_authors
FROM occurrences
GROUP BY word
QUALIFY word_rank <= 100
