SELECT run_id, byte_offset, word IS NOT NULL AS is_valid, author, word, n
FROM saved_count_lines LEFT JOIN saved_counts USING (run_id, byte_offset)
