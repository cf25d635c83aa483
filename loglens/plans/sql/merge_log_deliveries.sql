WITH {rows:log_lines}, {rows:reload_lines},
deliveries AS (
  SELECT *, 0 AS redelivered FROM log_lines_rows UNION ALL SELECT *, 1 FROM reload_lines_rows
)
SELECT log_file, line_no, ip, timestamp, method, path, status, size, event_time, load_month, is_parsed FROM deliveries
QUALIFY row_number() OVER (PARTITION BY log_file, line_no ORDER BY received_at DESC, redelivered DESC) = 1
