WITH {rows:log_lines} SELECT log_file, line_no, timestamp, event_time FROM log_lines_rows
