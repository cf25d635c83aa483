WITH {rows:log_lines} SELECT weekday, count(*) AS error_count FROM log_lines_rows_dated WHERE status BETWEEN 400 AND 499 GROUP BY weekday
