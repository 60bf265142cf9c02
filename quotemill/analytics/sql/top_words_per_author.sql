SELECT author, word,
  (row_number() OVER (PARTITION BY author ORDER BY n DESC, word))::INT AS word_rank,
  n, n / sum(n) OVER (PARTITION BY author) AS word_share
FROM author_word_counts
QUALIFY word_rank <= 10
