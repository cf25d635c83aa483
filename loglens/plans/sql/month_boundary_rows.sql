WITH {rows:log_lines}
SELECT log_file, line_no, timestamp, log_date, load_month FROM log_lines_rows
WHERE log_date IS NOT NULL AND event_time IS NOT NULL AND strftime(log_date, '%Y-%m') <> load_month
