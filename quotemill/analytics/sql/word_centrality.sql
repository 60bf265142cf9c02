WITH RECURSIVE steps AS (
  SELECT word, lead(word) OVER (PARTITION BY line_id ORDER BY place) AS other FROM occurrences
),
arcs AS (
  SELECT word, other, count(*) AS weight
  FROM (SELECT word, other FROM steps UNION ALL SELECT other, word FROM steps)
  WHERE word <> other
  GROUP BY word, other
),
nodes AS (
  SELECT word, count(*) AS n_neighbours, sum(weight)::BIGINT AS strength,
    count(*) OVER () AS n_nodes
  FROM arcs
  GROUP BY word
),
scores AS (
  SELECT 0 AS iteration, word, 1 / n_nodes AS score FROM nodes
  UNION ALL
  SELECT iteration + 1, other, 0.15 / n_nodes + 0.85 * sum(score * weight / strength)
  FROM scores JOIN nodes USING (word) JOIN arcs USING (word)
  WHERE iteration < 20
  GROUP BY iteration, other, n_nodes
)
SELECT word, n_neighbours, strength, score FROM nodes JOIN scores USING (word) WHERE iteration = 20
