WITH {rows:log_lines} SELECT ip, count(*) AS requests FROM log_lines_rows GROUP BY ip ORDER BY requests DESC, ip ASC NULLS LAST LIMIT 10
