SELECT posted_at::DATE AS posted_day, word, count(*) AS n,
  count(*) FILTER (received_at > posted_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT posted_at, received_at, unnest(words) AS word FROM signed_records)
WHERE posted_at IS NOT NULL
GROUP BY ALL
