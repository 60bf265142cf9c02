SELECT word, author,
  (row_number() OVER (PARTITION BY word ORDER BY n DESC, author))::INT AS author_rank, n,
  count(*) OVER (PARTITION BY word) AS n_authors,
  (sum(n) OVER (PARTITION BY word))::BIGINT AS word_total
FROM author_word_counts
QUALIFY author_rank <= 5
