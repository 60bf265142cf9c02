SELECT word, count(*) AS n
FROM (SELECT unnest(WORDS_OF(text)) AS word FROM documents WHERE source IS NOT NULL)
GROUP BY word
