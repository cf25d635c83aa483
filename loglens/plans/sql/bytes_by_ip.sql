WITH {rows:log_lines} SELECT ip, count(*) AS requests, sum(size) AS total_bytes, max(size) AS max_bytes FROM log_lines_rows GROUP BY ip
