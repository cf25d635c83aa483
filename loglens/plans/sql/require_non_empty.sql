SELECT value FROM log_lines
