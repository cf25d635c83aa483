WITH {rows:log_lines}, flagged AS (
  SELECT log_file, line_no, received_at,
    CASE WHEN NOT is_parsed THEN 'unmatched' WHEN event_time IS NULL THEN 'bad_time' WHEN size IS NULL THEN 'bad_size' END AS problem
  FROM log_lines_rows
)
SELECT log_file, count(*) AS lines,
  count(*) FILTER (WHERE problem = 'unmatched') AS unmatched,
  count(*) FILTER (WHERE problem = 'bad_time') AS bad_time,
  count(*) FILTER (WHERE problem = 'bad_size') AS bad_size,
  count(*) - count(DISTINCT line_no) AS repeated,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM flagged GROUP BY log_file
