WITH credits AS (
  SELECT array_to_string(words, ' ') AS wording, author, count(*) AS n
  FROM quotes
  WHERE len(words) >= 3
  GROUP BY ALL
)
SELECT wording, sum(n)::BIGINT AS n_lines, count(*) AS n_authors,
  first(author ORDER BY n DESC, author) AS main_author, max(n) AS n_main
FROM credits
GROUP BY wording
HAVING count(*) >= 2
