WITH {rows:log_lines} SELECT ip, timestamp, method, path, status, size, event_time, load_month, is_parsed FROM log_lines_rows
