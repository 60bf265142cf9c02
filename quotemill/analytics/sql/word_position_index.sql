SELECT word, line_id, author, count(*)::INT AS n, list(place::INT ORDER BY place) AS positions
FROM occurrences
GROUP BY word, line_id, author
