SELECT source AS author, word, count(*) AS n
FROM (SELECT source, unnest(WORDS_OF(text)) AS word FROM documents WHERE source IS NOT NULL)
GROUP BY source, word
