WITH {rows:log_lines}
SELECT date_trunc('hour', event_time) AS hour, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_rate
FROM log_lines_rows WHERE event_time IS NOT NULL GROUP BY 1
