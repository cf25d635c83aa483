WITH {rows:log_lines} SELECT log_date, count(DISTINCT ip) AS distinct_ips, count(*) AS requests FROM log_lines_rows WHERE log_date IS NOT NULL GROUP BY log_date
