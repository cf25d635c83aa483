WITH {rows:log_lines} SELECT log_file, line_no, event_time, load_month FROM log_lines_rows
