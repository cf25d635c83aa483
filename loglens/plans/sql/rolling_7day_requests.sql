WITH {rows:log_lines}, daily AS (
  SELECT log_date AS day, count(*) AS requests FROM log_lines_rows WHERE log_date IS NOT NULL GROUP BY 1
), calendar AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
)
SELECT c.day, coalesce(d.requests, 0) AS requests,
  (SELECT coalesce(sum(requests), 0) FROM daily w WHERE w.day BETWEEN c.day - INTERVAL 6 DAY AND c.day) AS requests_7d
FROM calendar c LEFT JOIN daily d ON d.day = c.day
