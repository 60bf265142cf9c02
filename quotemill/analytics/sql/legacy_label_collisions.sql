WITH heads AS (
  SELECT author, count(*) AS n_words, split_part(author, chr(9), 1) AS head
  FROM occurrences
  GROUP BY author
),
labelled AS (
  SELECT author, n_words,
    CASE WHEN UTF16_LENGTH(head) >= 2 THEN regexp_replace(head, '(?s).$', '=>') END AS label
  FROM heads
)
SELECT *, CASE n_sharing WHEN 0 THEN 'lost' WHEN 1 THEN 'alone' ELSE 'shared' END AS outcome
FROM (SELECT *, count(label) OVER (PARTITION BY label) AS n_sharing FROM labelled)
