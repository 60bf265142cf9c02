SELECT word, n,
  row_number() OVER by_use AS word_rank,
  (sum(n) OVER by_use)::BIGINT AS cumulative_n,
  sum(n) OVER by_use / sum(n) OVER () AS coverage
FROM word_counts
WINDOW by_use AS (ORDER BY n DESC, word)
