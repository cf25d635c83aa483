WITH {rows:log_lines} SELECT method, count(*) AS requests, count(*) / (SELECT count(*) FROM log_lines_rows) AS share FROM log_lines_rows GROUP BY method
