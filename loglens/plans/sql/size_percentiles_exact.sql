WITH {rows:log_lines}, sized AS (
  SELECT size, row_number() OVER (ORDER BY size) AS pos, count(*) OVER () AS n FROM log_lines_rows WHERE size IS NOT NULL
)
SELECT max(size) FILTER (WHERE pos = (50 * n + 99) // 100) AS p50,
       max(size) FILTER (WHERE pos = (95 * n + 99) // 100) AS p95,
       max(size) FILTER (WHERE pos = (99 * n + 99) // 100) AS p99
FROM sized
