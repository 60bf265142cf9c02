WITH spread AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS n_authors FROM author_word_counts
),
scored AS (
  SELECT *, n * ln((SELECT count(DISTINCT author) FROM spread) / n_authors) AS score FROM spread
)
SELECT author, word,
  (row_number() OVER (PARTITION BY author ORDER BY round(score, 9) DESC, word))::INT AS word_rank,
  n, n_authors, score
FROM scored
QUALIFY word_rank <= 10
