WITH {rows:log_lines} SELECT load_month, count(*) AS requests, count(DISTINCT ip) AS distinct_ips, sum(size) AS bytes FROM log_lines_rows GROUP BY load_month
