WITH runs AS (
  SELECT author,
    word || ' ' || lead(word) OVER in_quote AS two,
    word || ' ' || lead(word) OVER in_quote || ' ' || lead(word, 2) OVER in_quote AS three
  FROM occurrences
  WINDOW in_quote AS (PARTITION BY line_id ORDER BY place)
)
SELECT phrase, n_words, count(*) AS n, count(DISTINCT author) AS n_authors
FROM (
  SELECT author, two AS phrase, 2 AS n_words FROM runs
  UNION ALL
  SELECT author, three, 3 FROM runs
)
WHERE phrase IS NOT NULL
GROUP BY phrase, n_words
HAVING count(*) >= 2
