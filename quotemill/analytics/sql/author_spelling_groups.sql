WITH RECURSIVE names AS (
  SELECT author, count(*) AS n,
    translate(
      regexp_replace(author, '[^A-Za-z0-9\x{80}-\x{10FFFF}]', '', 'g'),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS form
  FROM quotes
  GROUP BY author
),
long_forms AS (
  SELECT DISTINCT form FROM names WHERE length(form) >= 8
),
shortened AS (
  SELECT form, place, substr(form, 1, place - 1) || substr(form, place + 1) AS rest
  FROM (SELECT form, unnest(generate_series(1, length(form))) AS place FROM long_forms)
),
links AS (
  SELECT x.form, y.form AS other FROM shortened x JOIN shortened y USING (place, rest)
  UNION
  SELECT form, rest FROM shortened WHERE rest IN (SELECT form FROM long_forms)
  UNION
  SELECT rest, form FROM shortened WHERE rest IN (SELECT form FROM long_forms)
),
reach AS (
  SELECT DISTINCT form AS origin, form FROM names
  UNION
  SELECT origin, other FROM reach JOIN links USING (form)
),
roots AS (
  SELECT origin AS form, min(form) AS root FROM reach GROUP BY origin
)
SELECT author, n,
  first_value(author) OVER (same_group ORDER BY n DESC, author) AS main_author,
  count(*) OVER same_group AS n_spellings,
  (sum(n) OVER same_group)::BIGINT AS n_group
FROM names JOIN roots USING (form)
WINDOW same_group AS (PARTITION BY root, CASE WHEN form = '' THEN author END)
