SELECT run_id,
  count(*) AS n_lines,
  count(*) - count(word) AS n_damaged,
  count(word) - count(DISTINCT author || chr(9) || word) AS n_repeated,
  count(DISTINCT author || chr(9) || word) AS n_pairs,
  coalesce(sum(n), 0)::BIGINT AS n_words
FROM saved_count_lines LEFT JOIN saved_counts USING (run_id, byte_offset)
GROUP BY run_id
