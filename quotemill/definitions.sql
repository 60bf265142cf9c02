WITH split_lines AS (
  SELECT *,
    regexp_extract(line_text, '(?s)^(.*)\t', 1) AS author,
    regexp_extract(line_text, '[^\t]*$') AS quote_text
  FROM quote_lines
),
judged_lines AS (
  SELECT *,
    CASE
      WHEN NOT contains(line_text, chr(9)) THEN 'no_tab'
      WHEN UTF16_LENGTH(author) < 2 THEN 'short_author'
      ELSE 'ok'
    END AS verdict
  FROM split_lines
),
quotes AS (
  SELECT *, WORDS_OF(quote_text) AS words FROM judged_lines WHERE verdict = 'ok'
),
occurrences AS (
  SELECT line_id, author, landed_at, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM quotes
),
word_counts AS (
  SELECT word, count(*) AS n FROM occurrences GROUP BY word
),
author_word_counts AS (
  SELECT author, word, count(*) AS n FROM occurrences GROUP BY author, word
),
signed_records AS (
  SELECT *, WORDS_OF(quote_text) AS words
  FROM (SELECT DISTINCT * FROM quote_records WHERE author IS NOT NULL)
),
saved_counts AS (
  SELECT run_id, byte_offset, part.author, part.word, part.digits, part.digits::BIGINT AS n
  FROM (
    SELECT *,
      regexp_extract(
        line_text, '(?s)^(.*)\t([a-z]+) : \t([0-9]{1,10})$', ['author', 'word', 'digits']
      ) AS part
    FROM saved_count_lines
  )
  WHERE part.word <> ''
)
