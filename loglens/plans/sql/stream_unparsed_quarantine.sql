WITH {rows:log_lines}, flagged AS (
  SELECT log_file, line_no, received_at, value,
    CASE WHEN NOT is_parsed THEN 'unmatched' WHEN event_time IS NULL THEN 'bad_time' WHEN size IS NULL THEN 'bad_size' END AS problem
  FROM log_lines_rows
)
SELECT log_file, line_no, received_at, value, problem FROM flagged WHERE problem IS NOT NULL
