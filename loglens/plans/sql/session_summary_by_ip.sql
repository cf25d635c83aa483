WITH {rows:log_lines}, usable AS (
  SELECT ip, event_time, log_file, line_no, path, size FROM log_lines_rows WHERE is_parsed AND ip <> '' AND event_time IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM usable WINDOW w AS (PARTITION BY ip ORDER BY event_time, log_file, line_no)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY event_time, log_file, line_no ROWS UNBOUNDED PRECEDING) AS visit FROM marked
), visits AS (
  SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
    count(DISTINCT path) AS distinct_paths, sum(size) AS bytes
  FROM numbered GROUP BY ip, visit
)
SELECT ip, count(*) AS sessions, avg(epoch(session_end) - epoch(session_start)) AS mean_session_seconds,
  max(requests) AS max_session_requests
FROM visits GROUP BY ip
