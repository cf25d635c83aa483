WITH {rows:log_lines} SELECT log_file, line_no, ip, timestamp, method, path, status_text AS status, size_text AS size, is_parsed FROM log_lines_rows
