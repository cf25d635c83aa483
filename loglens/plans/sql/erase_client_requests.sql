WITH {rows:log_lines}, asked AS (
  SELECT lower(regexp_replace(client, '^\s+|\s+$', '', 'g')) AS client, max(requested_at) AS asked_at FROM erasure_requests GROUP BY 1
)
SELECT ip, timestamp, method, path, status, size, event_time, load_month, is_parsed
FROM log_lines_rows r
WHERE NOT EXISTS (
  SELECT 1 FROM asked a
  WHERE a.client = lower(r.ip) AND a.client <> '' AND (r.event_time IS NULL OR timezone('UTC', r.event_time) <= a.asked_at)
)
