WITH {rows:log_lines}, {rows:july_lines}, counts AS (
  SELECT path, CAST(floor(epoch(event_time) / 3600) AS BIGINT) AS h, count(*) AS n
  FROM (SELECT path, event_time, is_parsed FROM log_lines_rows UNION ALL SELECT path, event_time, is_parsed FROM july_lines_rows)
  WHERE is_parsed AND event_time IS NOT NULL GROUP BY ALL
), candidates AS (
  SELECT path, h FROM counts UNION SELECT path, h + 168 * w FROM counts, generate_series(1, 8) AS x(w)
), judged AS (
  SELECT c.path, c.h FROM candidates c WHERE c.h IN (SELECT h FROM counts)
    AND EXISTS (SELECT 1 FROM counts p WHERE p.path = c.path AND p.h BETWEEN c.h - 2688 AND c.h - 1344)
), weeks AS (
  SELECT j.path, j.h, w, coalesce(p.n, 0) AS n FROM judged j, generate_series(1, 8) AS x(w) LEFT JOIN counts p ON p.path = j.path AND p.h = j.h - 168 * w
), usual AS (
  SELECT path, h, avg(n) AS usual, stddev_pop(n) AS spread FROM weeks GROUP BY path, h
)
SELECT u.path, to_timestamp(u.h * 3600) AS hour, coalesce(c.n, 0) AS requests, usual
FROM usual u LEFT JOIN counts c ON c.path = u.path AND c.h = u.h
WHERE abs(coalesce(c.n, 0) - usual) > 3 * greatest(spread, 1)
