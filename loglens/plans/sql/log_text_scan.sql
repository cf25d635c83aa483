SELECT log_file, line_no, value FROM log_lines
