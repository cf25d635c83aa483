WITH {rows:log_lines} SELECT log_file, line_no, size_text AS size, size AS size_bytes FROM log_lines_rows
