SELECT
  regexp_replace(author, '[\r\n]', ' ', 'g') AS author,
  regexp_replace(coalesce(quote_text, ''), '[\t\r\n]', ' ', 'g') AS quote_text
FROM quote_records
WHERE UTF16_LENGTH(author) >= 2
