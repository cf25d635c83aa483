WITH {rows:log_lines}, {rows:july_lines}, timed AS (
  SELECT log_file, line_no, path, status, event_time FROM log_lines_rows WHERE event_time IS NOT NULL
  UNION ALL SELECT log_file, line_no, path, status, event_time FROM july_lines_rows WHERE event_time IS NOT NULL
), good AS (
  SELECT path, event_time FROM timed WHERE status BETWEEN 200 AND 399
)
SELECT e.log_file, e.line_no, e.path, e.event_time, g.event_time AS last_success,
  CAST(epoch(e.event_time) - epoch(g.event_time) AS BIGINT) AS seconds_since
FROM (SELECT * FROM timed WHERE status BETWEEN 500 AND 599) e ASOF LEFT JOIN good g ON e.path = g.path AND e.event_time > g.event_time
