WITH {rows:log_lines} SELECT log_date, count(*) AS requests, sum(size) AS bytes FROM log_lines_rows GROUP BY log_date
