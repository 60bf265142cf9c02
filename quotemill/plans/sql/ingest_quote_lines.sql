SELECT line_id, verdict,
  CASE WHEN verdict = 'ok' THEN author END AS author,
  CASE WHEN verdict = 'ok' THEN quote_text END AS quote_text,
  CASE WHEN verdict <> 'ok' THEN line_text END AS rejected_text
FROM judged_lines
