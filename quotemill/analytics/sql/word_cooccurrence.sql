WITH reached AS (
  SELECT line_id, word, place + unnest([1, 2, 3, 4]) AS place FROM occurrences
),
pairs AS (
  SELECT least(x.word, y.word) AS word_a, greatest(x.word, y.word) AS word_b, count(*) AS n
  FROM reached x JOIN occurrences y USING (line_id, place)
  WHERE x.word <> y.word
  GROUP BY ALL
),
margins AS (
  SELECT word, sum(n) AS margin
  FROM (SELECT unnest([word_a, word_b]) AS word, n FROM pairs)
  GROUP BY word
)
SELECT word_a, word_b, n, 2 * (SELECT sum(n) FROM pairs) * n / (a.margin * b.margin) AS lift
FROM pairs JOIN margins a ON a.word = word_a JOIN margins b ON b.word = word_b
WHERE n >= 5
