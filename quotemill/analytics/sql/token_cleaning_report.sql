SELECT token, count(*) AS n,
  lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS cleaned,
  (length(token) - length(cleaned))::INT AS n_deleted,
  length(cleaned) >= 4 AS kept
FROM (SELECT unnest(regexp_split_to_array(quote_text, '[ \t\n\r\f]')) AS token FROM quotes)
WHERE token <> ''
GROUP BY token
