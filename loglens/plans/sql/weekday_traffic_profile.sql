WITH {rows:log_lines}
SELECT weekday, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(DISTINCT log_date) AS days
FROM log_lines_rows_dated GROUP BY weekday
