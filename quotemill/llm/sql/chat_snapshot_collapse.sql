WITH turns AS (
  SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
  FROM conversations
),
rendered AS (
  SELECT conv_id, role, text,
    row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, sha256(text)) AS place,
    (place - 1) // 4096 AS part,
    text || '<|im_end|>' || chr(10) AS body,
    '<|im_start|>' || role || chr(10) || body AS shown
  FROM turns
),
chats AS (
  SELECT said, min(conv_id) AS conv_id, count(*) AS n_copies
  FROM (SELECT conv_id, list([role, text] ORDER BY place) AS said FROM rendered GROUP BY conv_id)
  GROUP BY said
),
beginnings AS (
  SELECT said[:n] AS said FROM chats, unnest(range(1, len(said))) AS lengths(n)
),
measured AS (
  SELECT *, sum(length(shown)) OVER (PARTITION BY conv_id, part ORDER BY place) AS stop
  FROM rendered
)
SELECT kept.conv_id, part, count(*) AS n_turns, n_copies,
  string_agg(shown, '' ORDER BY place) AS text,
  coalesce(
    string_agg((stop - length(body)) || ':' || stop, ',' ORDER BY place) FILTER (role = 'assistant'),
    ''
  ) AS learned_spans
FROM (SELECT * FROM chats ANTI JOIN beginnings USING (said)) kept
JOIN measured ON kept.conv_id IS NOT DISTINCT FROM measured.conv_id
GROUP BY kept.conv_id, part, n_copies
