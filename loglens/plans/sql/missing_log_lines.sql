WITH lines AS (
  SELECT log_file, line_no FROM log_lines UNION SELECT log_file, line_no FROM july_lines UNION SELECT log_file, line_no FROM august_lines
), files AS (
  SELECT log_file, max(line_no) AS last, split_part(log_file, '/', 1) AS server,
    CASE WHEN regexp_full_match(right(log_file, 8), '[0-9]{8}') THEN CAST(try_strptime(right(log_file, 8), '%Y%m%d') AS DATE) END AS day
  FROM lines GROUP BY log_file
), absent AS (
  SELECT log_file, server, day, n FROM files, unnest(generate_series(1, last)) AS x(n)
  WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.log_file = files.log_file AND l.line_no = n)
), spans AS (
  SELECT server, min(day) AS lo, max(day) AS hi FROM files WHERE day IS NOT NULL GROUP BY server
), every_day AS (
  SELECT server, CAST(d AS DATE) AS day FROM spans, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS x(d)
), absent_days AS (
  SELECT server, day FROM every_day EXCEPT SELECT server, day FROM files
)
SELECT server, log_file, day AS first_day, day AS last_day, min(n) AS first_line, max(n) AS last_line
FROM (SELECT *, n - row_number() OVER (PARTITION BY log_file ORDER BY n) AS stretch FROM absent)
GROUP BY server, log_file, day, stretch
UNION ALL
SELECT server, NULL, min(day), max(day), NULL, NULL
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY server ORDER BY day) AS INTEGER) AS stretch FROM absent_days)
GROUP BY server, stretch
