WITH {rows:log_lines}, {rows:reload_lines}
SELECT ip, timestamp, method, path, status, size, event_time, load_month, is_parsed FROM log_lines_rows WHERE load_month IS NULL OR load_month <> '2024-03'
UNION ALL
SELECT ip, timestamp, method, path, status, size, event_time, load_month, is_parsed FROM reload_lines_rows WHERE load_month = '2024-03'
