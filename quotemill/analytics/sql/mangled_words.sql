WITH tokens AS (
  SELECT unnest(regexp_split_to_array(quote_text, '[ \t\n\r\f]')) AS token FROM quotes
),
sources AS (
  SELECT token, count(*) AS n,
    lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS word,
    len(regexp_extract_all(token, '[A-Za-z]+')) > 1 AS is_mangled
  FROM tokens
  GROUP BY token
)
SELECT word,
  sum(n)::BIGINT AS n,
  (sum(n) FILTER (is_mangled))::BIGINT AS n_mangled,
  first(token ORDER BY sources.n DESC, token) FILTER (is_mangled) AS usual_token
FROM sources
WHERE length(word) >= 4
GROUP BY word
HAVING bool_or(is_mangled)
