WITH by_quote AS (
  SELECT author, count(*) AS n_quotes, rank() OVER (ORDER BY count(*) DESC) AS quote_rank,
    count(*) FILTER (len(words) = 0) AS n_wordless
  FROM quotes
  GROUP BY author
),
by_word AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS n_authors FROM author_word_counts
)
SELECT author, n_quotes, quote_rank, n_wordless,
  coalesce(sum(n), 0)::BIGINT AS n_words,
  count(word) AS n_distinct,
  count(*) FILTER (n = 1) AS n_once,
  count(*) FILTER (n_authors = 1) AS n_exclusive,
  sum(n * length(word)) / sum(n) AS mean_word_length
FROM by_quote LEFT JOIN by_word USING (author)
GROUP BY author, n_quotes, quote_rank, n_wordless
