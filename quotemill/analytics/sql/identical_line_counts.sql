SELECT line_text, count(*) AS n, count(DISTINCT file_name) AS n_files
FROM quote_lines
GROUP BY line_text
