WITH {rows:log_lines}, {rows:july_lines}, timed AS (
  SELECT split_part(log_file, '/', 1) AS server, ip, path, status, event_time, CAST(floor(epoch(event_time) / 60) AS BIGINT) AS m FROM log_lines_rows WHERE event_time IS NOT NULL
  UNION ALL SELECT split_part(log_file, '/', 1), ip, path, status, event_time, CAST(floor(epoch(event_time) / 60) AS BIGINT) FROM july_lines_rows WHERE event_time IS NOT NULL
), minutes AS (
  SELECT server, m, count(*) AS errors FROM timed WHERE status BETWEEN 500 AND 599 GROUP BY server, m
), judged AS (
  SELECT a.server, a.m, a.errors, coalesce(sum(b.errors), 0) / 60 AS mean, coalesce(sum(b.errors * b.errors), 0) / 60 AS mean_square
  FROM minutes a LEFT JOIN minutes b ON a.server = b.server AND b.m BETWEEN a.m - 60 AND a.m - 1 GROUP BY a.server, a.m, a.errors
), burst_minutes AS (
  SELECT server, m, m - row_number() OVER (PARTITION BY server ORDER BY m) AS run FROM judged
  WHERE errors > mean + 3 * greatest(sqrt(greatest(mean_square - mean * mean, 0)), 1)
), bursts AS (
  SELECT server, to_timestamp(min(m) * 60) AS burst_start, to_timestamp(max(m) * 60 + 60) AS burst_end FROM burst_minutes GROUP BY server, run
)
SELECT b.server, burst_start, burst_end, ip, path, count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS errors
FROM bursts b JOIN timed t ON t.server = b.server AND t.event_time >= burst_start AND t.event_time < burst_end
GROUP BY ALL HAVING errors > 0
