SELECT file_name,
  count(*) AS n_lines,
  count(*) FILTER (verdict = 'no_tab') AS n_no_tab,
  count(*) FILTER (verdict = 'short_author') AS n_short_author,
  count(*) FILTER (verdict = 'ok') AS n_kept,
  count(*) FILTER (verdict = 'ok' AND len(string_split(line_text, chr(9))) > 2) AS n_extra_tabs,
  count(*) FILTER (verdict = 'ok' AND len(WORDS_OF(quote_text)) = 0) AS n_wordless,
  count(DISTINCT author) FILTER (verdict = 'ok') AS n_authors
FROM judged_lines
GROUP BY file_name
