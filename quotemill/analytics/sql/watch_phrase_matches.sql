WITH phrases AS (
  SELECT phrase_id, WORDS_OF(phrase_text) AS wanted FROM watch_phrases
),
starts AS (
  SELECT phrase_id, wanted, line_id, place, place + len(wanted) AS beyond
  FROM phrases JOIN occurrences ON word = wanted[1]
)
SELECT phrase_id, line_id, place::INT AS word_position, author,
  coalesce(array_to_string(words[greatest(place - 3, 1):place - 1], ' '), '') AS words_before,
  coalesce(array_to_string(words[beyond:beyond + 2], ' '), '') AS words_after
FROM starts JOIN quotes USING (line_id)
WHERE words[place:beyond - 1] = wanted
