WITH parts AS (
  SELECT run_id, byte_offset,
    regexp_extract(line_text, '(?s)^(.*)\t([a-z]{4,})$', 1) AS author,
    regexp_extract(line_text, '(?s)^(.*)\t([a-z]{4,})$', 2) AS word
  FROM saved_word_lines
)
SELECT run_id, byte_offset, word IS NOT NULL AS is_valid, author, word
FROM saved_word_lines
LEFT JOIN (SELECT * FROM parts WHERE UTF16_LENGTH(author) >= 2) USING (run_id, byte_offset)
