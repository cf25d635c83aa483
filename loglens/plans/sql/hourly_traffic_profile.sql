WITH {rows:log_lines}
SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM log_lines_rows WHERE event_time IS NOT NULL GROUP BY 1
