WITH {rows:log_lines}
SELECT ip, date_trunc('hour', event_time) AS hour, count(*) AS requests
FROM log_lines_rows WHERE event_time IS NOT NULL AND ip <> '' GROUP BY 1, 2 HAVING count(*) >= 30
